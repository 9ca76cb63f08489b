"""Hand-written test pages whose layouts differ from those of the synthetic training pages.

Every block that belongs to the article begins with KEEP.
"""

LONG_PARAGRAPH = (
    "KEEP The river rose all night, and by morning the lower town stood in water up to its window sills. "
    * 2
)
SHORT_PARAGRAPH = "KEEP Nobody was hurt."
COMMENT_TEXT = (
    "I have lived here for forty years and never saw anything like it, so thank you for this report. "
    * 3
)
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World", "Sport", "About us")
)

PAGES = {
    "html5": f"""<!doctype html><title>KEEP Flood - Gazette</title><body class="has-sidebar">
        <div id="cookie-banner"><p>We use cookies to improve your visit to this site.</p><button>OK</button></div>
        <header><h1><a href="/">Gazette</a></h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <main><article><header><h1>KEEP Flood</h1></header><p>{LONG_PARAGRAPH}<p>{SHORT_PARAGRAPH}
        <div class="ad-slot">Buy boots now, and get a second pair for half the price.</div>
        <h2>KEEP Damage</h2><ul><li>KEEP bridges<li>KEEP two farms</ul><blockquote><p>{LONG_PARAGRAPH}</blockquote><p>{LONG_PARAGRAPH}
        <footer>Filed under weather.</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{COMMENT_TEXT}</article><article><p>{COMMENT_TEXT}</article></section>
        </main><aside><h3>About</h3><p>{COMMENT_TEXT}</p></aside><footer><p>&copy; Gazette</p></footer>""",
    "class names": f"""<body><div id="wrap"><div id="topNav"><ul>{NAV_LINKS}</ul></div><div class="content-sidebar-wrap">
        <div class="post-body"><h2>KEEP Flood</h2><div>{LONG_PARAGRAPH}</div><div>{SHORT_PARAGRAPH}</div><div>{LONG_PARAGRAPH}</div></div>
        <div class="comment-list"><div class="comment"><p>{COMMENT_TEXT}</p></div></div>
        <div class="sidebar"><div class="widget"><p>{COMMENT_TEXT}</p></div></div></div>
        <div class="site-footer">All prices include tax. Terms and conditions apply to every order.</div></div>""",
    "no names": f"""<title>KEEP Flood</title><body><div class="a1"><ul>{NAV_LINKS}</ul></div>
        <div class="q"><p>This site stores small files on your device.</p></div>
        <div class="b2"><div class="c3"><h1>KEEP Flood</h1><p>{LONG_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p></div>
        <div class="d4"><h3>Replies</h3><div><div><a href="/u">ann</a></div><p>{COMMENT_TEXT}</p></div>
        <div><div><a href="/u">bo</a></div><p>{COMMENT_TEXT}</p></div></div></div>
        <div class="e5"><ul>{NAV_LINKS}</ul></div><div class="f6">&copy; 2024 Gazette. All rights reserved.</div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">Home</a> | <a href="/n">News</a><tr><td><ul>{NAV_LINKS}</ul>
        <td><h1>KEEP Flood</h1>{LONG_PARAGRAPH}<br><br>{LONG_PARAGRAPH}<br><br>{SHORT_PARAGRAPH}<tr><td colspan=2>&copy; Gazette</table>""",
    "form around all": f"""<form id="page"><div class="menu"><ul>{NAV_LINKS}</ul></div>
        <div id="content"><h1>KEEP Flood</h1><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p></div>
        <div class="footer">Gazette Ltd.</div></form>""",
    "one short paragraph": f"""<nav><ul>{NAV_LINKS}</ul></nav><div class="ad">{COMMENT_TEXT}</div>
        <article><h1>KEEP Flood</h1><p><b>KEEP<br></article><footer>{COMMENT_TEXT}</footer>""",
    "bare": f"<h1>KEEP Flood</h1><p>{LONG_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p>",
    "only text": LONG_PARAGRAPH,
    "one word": "<p>KEEP</p>",
    "no article": f"<nav><ul>{NAV_LINKS}</ul></nav><footer>&copy; Gazette</footer>",
}
