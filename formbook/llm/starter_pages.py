"""Generate labelled synthetic pages to bootstrap a main text extractor for unlabelled crawls.

Each page is an article of filler words surrounded by typical site boilerplate. Block features don't depend on the
specific words, so the model learns only the layout. Regions are marked by HTML5 tags, by class names, or not at all.
"""

import random
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from formbook.llm.block_features import REGION_WORDS

REGION_TAGS = {
    "article": "article",
    "main": "main",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "related": "aside",
    "footer": "footer",
}
SINGLE_CELL_TABLE = "<table><tr><td>{0}</td></tr></table>"
FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()


def generate_synthetic_pages(
    spark: SparkSession, count: int = 800, seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic pages with columns ``html, main_text``."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                generate_page(f"{seed}/{page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                list(map(list, zip(*pages))), names=["html", "main_text"]
            )

    return spark.range(count).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def generate_page(seed: str) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    site = _SyntheticSite(random.Random(seed))
    return site.page(), "\n".join(site.main_lines)


class _SyntheticSite:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.markup = rng.choice(["tags", "tags", "classes", "classes", "none", "none"])
        self.paragraph_tag = rng.choice(["p"] * 7 + ["div", "div", "br"])
        self.paragraph_frame = rng.choice(["{}"] * 7 + ["<div>{}</div>"])
        self.unnamed_frame = rng.choice(
            ['<div class="x{1}">{0}</div>'] * 3 + ["<div>{0}</div>", SINGLE_CELL_TABLE]
        )
        self.main_lines: list[str] = []

    def page(self) -> str:
        if self.chance.random() < 0.05:
            return "".join(self.paragraph() for _ in range(self.chance.randint(1, 3)))
        title = self.words(2, 10)
        main_column = (
            self.some(0.2, self.menu)
            + self.article(title)
            + self.some(0.4, self.related, self.comments)
        )
        if self.chance.random() < 0.5:
            main_column = self.region("main", main_column)
        columns = [main_column, self.some(0.6, self.sidebar)]
        self.chance.shuffle(columns)
        layout = self.chance.choice(
            ["{}{}", "{}{}", "<div>{}{}</div>", "<table><tr><td>{}<td>{}</table>"]
        )
        top_html = self.some(0.6, self.notice, self.header, self.menu, self.advert)
        bottom_html = (
            self.some(0.25, self.advert, self.form)
            + self.some(0.9, self.footer)
            + self.some(0.2, self.notice)
        )
        page_title = self.chance.choice(
            [title, f"{title} | {self.words(1, 2)}", self.words(1, 3)]
        )
        return f"<html><head><title>{page_title}</title></head><body>{top_html}{layout.format(*columns)}{bottom_html}</body></html>"

    def article(self, title: str) -> str:
        header = self.some(
            0.85,
            lambda: self.main_block(
                self.chance.choice(["h1", "h1", "h1", "h2"]), title
            ),
        )
        if self.markup != "none":
            header += self.some(0.3, lambda: self.region("share", self.words(2, 7)))
            header = (
                self.region("header", header) if self.chance.random() < 0.2 else header
            )
        if self.chance.random() < 0.2:
            tag = "section" if self.markup == "tags" else "div"
            class_attr = self.chance.choice(["", ' class="part"'])
            body = "".join(
                f"<{tag}{class_attr}>{self.passage()}</{tag}>"
                for _ in range(self.chance.randint(2, 4))
            )
        else:
            body = self.chance.choice(["{}", "{}", "<div>{}</div>"]).format(
                self.passage()
            )
        body += self.some(0.2, self.share, self.related)
        if self.markup != "none":
            body += self.some(0.15, self.footer, self.comments)
        return (
            header + self.region("article", body)
            if self.chance.random() < 0.15
            else self.region("article", header + body)
        )

    def passage(self) -> str:
        boilerplate_builders = [self.advert, self.related, self.form]
        if self.markup != "none":
            boilerplate_builders += [self.notice, self.sidebar]
        parts = [self.paragraph()]
        for _ in range(self.chance.choice([0, 1, 2, 4, 6, 10])):
            parts += [
                self.some(0.25, self.structure),
                self.some(0.12, self.chance.choice(boilerplate_builders)),
                self.paragraph(),
            ]
        return "".join(parts) + self.some(0.15, self.structure)

    def paragraph(self) -> str:
        text = (
            self.words(1, 40)
            if self.chance.random() < 0.15
            else self.sentences(self.chance.choice([1, 1, 3, 5, 8]))
        )
        return self.paragraph_frame.format(self.main_block(self.paragraph_tag, text))

    def structure(self) -> str:
        def build_elements(tag: str, max_words: int) -> str:
            return "".join(
                self.main_block(tag, self.words(1, max_words))
                for _ in range(self.chance.randint(2, 4))
            )

        return self.chance.choice(
            [
                lambda: self.main_block(
                    self.chance.choice(["h2", "h3", "h4"]), self.words(1, 7)
                ),
                lambda: self.main_block(
                    self.chance.choice(["pre", "blockquote"]), self.words(3, 30)
                ),
                lambda: f"<blockquote>{self.main_block('p', self.sentences(2))}</blockquote>",
                lambda: f"<figure><img src=x>{self.main_block('figcaption', self.sentences(1))}</figure>",
                lambda: "<{0}>{1}</{0}>".format(
                    self.chance.choice(["ul", "ol"]), build_elements("li", 14)
                ),
                lambda: f"<dl>{build_elements('dt', 3)}{build_elements('dd', 14)}</dl>",
                lambda: f"<table><tr>{build_elements('th', 2)}</tr><tr>{build_elements('td', 4)}</tr></table>",
            ]
        )()

    def main_block(self, tag: str, text: str) -> str:
        self.main_lines.append(text)
        words = text.split()
        if len(words) > 3 and self.chance.random() < 0.25:
            n_linked = self.chance.randint(1, min(8, len(words) // 2))
            text = " ".join([self.link(" ".join(words[:n_linked])), *words[n_linked:]])
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def header(self) -> str:
        site_name = "<{0}>{1}</{0}>".format(
            self.chance.choice(["div", "p", "h1"]), self.maybe_link(self.words(1, 3))
        )
        return self.region(
            "header",
            site_name
            + self.some(0.4, lambda: f"<p>{self.sentences(1)}</p>", self.menu),
        )

    def menu(self) -> str:
        return self.region("menu", self.links(2))

    def share(self) -> str:
        return self.region("share", self.links(2))

    def related(self) -> str:
        return self.region("related", self.some(0.6, self.heading) + self.links(9))

    def advert(self) -> str:
        text = self.sentences(self.chance.randint(1, 3))
        text = (
            self.link(text)
            if (self.markup, self.paragraph_tag) == ("none", "div")
            else self.maybe_link(text)
        )
        return self.region(
            "advert", self.chance.choice(["{}", "<p>{}</p>"]).format(text)
        )

    def notice(self) -> str:
        text = self.chance.choice(["{}", "<p>{}</p>"]).format(
            self.sentences(self.chance.randint(1, 3))
        )
        return self.region("notice", text + self.some(0.6, self.button))

    def form(self) -> str:
        intro = self.some(0.5, self.heading, lambda: f"<p>{self.sentences(1)}</p>")
        return f"<form>{intro}<label>{self.words(1, 3)}</label><input>{self.button()}</form>"

    def sidebar(self) -> str:
        def build_teaser() -> str:
            return self.region(
                "article",
                f"<h3>{self.link(self.words(3, 8))}</h3><p>{self.sentences(1)}</p>",
            )

        def build_about() -> str:
            return f"<div>{self.heading()}<p>{self.sentences(self.chance.randint(1, 4))}</p></div>"

        widgets = self.some(
            0.4, build_about, build_teaser, self.advert, self.heading
        ) + self.some(0.7, lambda: self.links(6))
        return self.region("sidebar", widgets)

    def comments(self) -> str:
        tag = self.chance.choice(
            ["div", "li", "article" if self.markup == "tags" else "div"]
        )
        has_authors = self.chance.random() < 0.6
        entries = [
            (f"<div>{self.maybe_link(self.words(1, 4))}</div>" if has_authors else "")
            + f"<p>{self.sentences(self.chance.randint(1, 5))}</p>"
            + self.some(0.3, lambda: self.link(self.words(1, 1)))
            for _ in range(self.chance.randint(1, 6))
        ]
        thread = "".join(f"<{tag}>{entry}</{tag}>" for entry in entries)
        return self.region(
            "comments",
            self.some(0.7, self.heading) + thread + self.some(0.3, self.form),
        )

    def footer(self) -> str:
        line = self.chance.choice(["&copy; ", ""]) + self.sentences(
            self.chance.randint(1, 2)
        )
        line = self.chance.choice(["{}", "<p>{}</p>"]).format(line)
        return self.region("footer", self.some(0.5, lambda: self.links(2)) + line)

    def region(self, name: str, inner_html: str) -> str:
        if self.markup == "tags" and name in REGION_TAGS:
            return f"<{REGION_TAGS[name]}>{inner_html}</{REGION_TAGS[name]}>"
        # Even sites with semantic markup use some class names that we don't recognize.
        if self.markup == "none" or (name != "share" and self.chance.random() < 0.1):
            return self.unnamed_frame.format(inner_html, self.chance.randrange(1000))
        return f'<div class="{self.chance.choice(REGION_WORDS[name].split())}">{inner_html}</div>'

    def links(self, max_words: int) -> str:
        links = [
            self.link(self.words(1, max_words))
            for _ in range(self.chance.randint(2, 6))
        ]
        if self.chance.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>"
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def heading(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self.chance.choice(["h2", "h3", "h4"]), self.words(1, 3)
        )

    def button(self) -> str:
        return f"<button>{self.words(1, 2)}</button>"

    def link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def maybe_link(self, text: str) -> str:
        return self.link(text) if self.chance.random() < 0.4 else text

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build() for build in builders if self.chance.random() < probability
        )

    def sentences(self, count: int) -> str:
        return " ".join(self.words(1, 18) + "." for _ in range(count))

    def words(self, min_words: int, max_words: int) -> str:
        """Generate filler text, prefixed with a random number to avoid duplicate blocks within a page."""
        filler = self.chance.choices(
            FILLER_WORDS, k=self.chance.randint(min_words, max_words) - 1
        )
        return " ".join([f"N{self.chance.randrange(10**6)}", *filler])
