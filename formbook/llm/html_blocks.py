"""Split a web page into leaf blocks: runs of visible text not interrupted by a block element."""

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the tags it implicitly closes when they are the innermost open blocks. Any block closes a <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level HTML element."""

    tag: str
    names: str
    """Space-separated values of the element's `NAMING_ATTRIBUTES`."""
    parent: "Element | None"
    first: int
    end: int = 0
    """Exclusive end index: the element contains ``page.blocks[first:end]``."""


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


@dataclass(frozen=True)
class Page:
    title: str
    blocks: list[Block]
    elements: list[Element]
    """Elements in document order, starting with a synthetic root that contains all the others."""


def parse_page(html: str | None) -> Page:
    """Parse any text as HTML in linear time, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(html or "")
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._element = Element("", "", None, 0)
        self._elements, self._blocks = [self._element], []
        self._open_blocks: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._title = ""
        # The tag of the hidden element being skipped, and open-tag counts for that element and its descendants.
        self._unseen_tag: str | None = None
        self._open_unseen: Counter[str] = Counter()

    def finish(self) -> Page:
        self.close()
        self._end_block()
        while self._element.parent:
            self._leave_element()
        self._element.end = len(self._blocks)
        return Page(" ".join(self._title.split()), self._blocks, self._elements)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            self._unseen_tag
            and tag != "body"
            and not _implies_end(tag, self._unseen_tag)
        ):
            self._open_unseen[tag] += 1
            return
        self._unseen_tag = None
        attributes = dict(attrs)
        if tag in BLOCK_TAGS:
            self._end_block()
            while _implies_end(tag, self._element.tag):
                self._leave_element()
        if tag in VOID_TAGS:
            if tag == "br":
                self._line_break()
        elif tag in INVISIBLE_TAGS or (
            attributes and tag not in ("html", "body") and _is_hidden(attributes)
        ):
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        elif tag in BLOCK_TAGS:
            names = " ".join(filter(None, map(attributes.get, NAMING_ATTRIBUTES)))
            self._element = Element(tag, names, self._element, len(self._blocks))
            self._elements.append(self._element)
            self._open_blocks[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = None
        elif self._open_blocks[tag]:
            self._unseen_tag = None
            self._end_block()
            while self._leave_element() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._in_link:
                self._link_chars += len(data.strip())
        elif self._unseen_tag == "title" and not self._title:
            self._title = data

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self._blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._element)
                )
            self._pieces, self._link_chars = [], 0

    def _leave_element(self) -> str:
        closed, self._element = self._element, self._element.parent
        closed.end, self._in_link = len(self._blocks), False
        self._open_blocks[closed.tag] -= 1
        return closed.tag


def _implies_end(start_tag: str, current_tag: str) -> bool:
    if current_tag == "p":
        return start_tag in BLOCK_TAGS and start_tag != "button"
    return current_tag in IMPLIED_END_TAGS.get(start_tag, ())


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
