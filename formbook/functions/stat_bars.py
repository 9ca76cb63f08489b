"""Parse the statistics block of a match page.

Assigning cells to bars requires tracking div nesting, which a regular expression cannot do, so each
page's tags are parsed in Python, one Arrow batch at a time.
"""

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.text import WHITE_SPACE

# Site-specific selectors: the stats block attribute, the bar class, and the classes of a bar's four cells.
BLOCK_ATTRIBUTE = "data-scheme"
BLOCK_VALUE = "stats"
BAR_CLASS = "progress-bar"
CELL_CLASSES = ("progress-title", "progress-home", "progress-draw", "progress-away")

_TAG_REST = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP = re.compile(
    rf"<(/?)div(?=[\s/>])({_TAG_REST})>?"
    r"|<!--.*?(?:-->|\Z)"
    r"|<(script|style)(?=[\s/>]).*?(?:</\3\s*>|\Z)"
    rf"|<[/!?]?[a-z]{_TAG_REST}>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# (closing slash, attributes, trailing text). The first two are None for any markup other than a div.
Tag = tuple[str | None, str | None, str]


class DivRole(NamedTuple):
    """Classification of a div as the stats block, a bar and/or bar cells."""

    is_block: bool
    is_bar: bool
    cells: tuple[str, ...]


def extract_stat_bars(html: Column | str) -> Column:
    """Extract a map of uppercase bar title to the bar's ``home``, ``draw`` and ``away`` text.

    Returns null if the page has no stats block, and an empty map if the block has no titled bars. Missing
    cells are null. For duplicate titles, the last bar is kept.
    """
    return F.arrow_udf(
        _parse_pages, "map<string,struct<home:string,draw:string,away:string>>"
    )(html)


def _parse_pages(pages: pa.Array) -> pa.Array:
    bar_type = pa.struct([(name, pa.string()) for name in ("home", "draw", "away")])
    # Cache classifications: pages share a template, so the same few tags recur.
    classify = lru_cache(maxsize=4096)(_classify_div)
    return pa.array(
        [_parse_page(page.as_py() or "", classify) for page in pages],
        pa.map_(pa.string(), bar_type),
    )


def _parse_page(
    html: str, classify: Callable[[str], DivRole]
) -> dict[str, tuple] | None:
    parts = _MARKUP.split(html)
    tags = zip(parts[1::4], parts[2::4], parts[4::4])
    if not any(
        slash == "" and classify(attributes).is_block for slash, attributes, _ in tags
    ):
        return None
    bar_texts = (
        map(_cell_text, map(bar.get, CELL_CLASSES))
        for bar in _parse_block(tags, classify)
    )
    return {
        title.upper(): (home, draw, away)
        for title, home, draw, away in bar_texts
        if title is not None
    }


def _parse_block(
    tags: Iterator[Tag], classify: Callable[[str], DivRole]
) -> list[dict[str, list[str]]]:
    """Consume `tags` to the end of the block and return a map of cell class to text fragments for each bar."""
    bars, open_bars, open_cells, stack = [], (), (), []
    for slash, attributes, text in tags:
        if slash:
            if not stack:
                break
            open_bars, open_cells = stack.pop()
        elif attributes is not None:
            stack.append((open_bars, open_cells))
            role = classify(attributes)
            for cell_class in role.cells:
                open_cells += tuple(
                    [
                        bar.setdefault(cell_class, [])
                        for bar in open_bars
                        if cell_class not in bar
                    ]
                )
            if role.is_bar:
                bars.append({})
                open_bars += (bars[-1],)
        for pieces in open_cells:
            pieces.append(unescape(text) if "&" in text else text)
    return bars


def _classify_div(attributes: str) -> DivRole:
    attribute_map = {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = attribute_map.get("class", "").split()
    cell_classes = tuple(name for name in CELL_CLASSES if name in classes)
    return DivRole(
        attribute_map.get(BLOCK_ATTRIBUTE) == BLOCK_VALUE,
        BAR_CLASS in classes,
        cell_classes,
    )


def _cell_text(pieces: list[str] | None) -> str | None:
    return None if pieces is None else "".join(pieces).strip(WHITE_SPACE)
