"""Naive reference implementations of logic SQL can't express, using the standard library's HTML and CSV parsers."""

import csv
import io
import json
import math
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

from formbook.functions.csv_text import NULL_TOKENS
from formbook.schema import DETAIL_COLUMNS, RAW_MATCH_COLUMNS, STAT_COLUMNS

SITE = "https://stats.example"


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def below(self, tag):
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag:
                    yield child
                yield from child.below(tag)

    def divs_of_class(self, class_name):
        return [
            div
            for div in self.below("div")
            if class_name in (div.attributes.get("class") or "").split()
        ]


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.open = [Element("page", {})]
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag in ("div", "script"):
            self.open[-1].children.append(element := Element(tag, dict(attrs)))
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag == self.open[-1].tag:
            self.open.pop()

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _extract_embedded_json(html, pattern, expected_type):
    for script in _HtmlTreeBuilder(html).open[0].below("script"):
        if match := re.search(pattern, script.text()):
            try:
                data = json.loads(
                    re.sub(
                        r"\\x([0-9a-fA-F]{2})",
                        lambda escape: chr(int(escape[1], 16)),
                        match[1],
                    )
                )
            except ValueError:
                break
            return data if isinstance(data, expected_type) else expected_type()
    return expected_type()


def teams_on(page):
    teams = _extract_embedded_json(
        page["html"], r"var\s+teamsData\s+=\s+JSON\.parse\('(.*)'\)", dict
    )
    titles = {
        key: team.get("title") if isinstance(team, dict) else None
        for key, team in teams.items()
    }
    names = {
        key: title.strip() if isinstance(title, str) else ""
        for key, title in titles.items()
    }
    return [
        (key, name, f"{SITE}/team/{name.replace(' ', '_')}/{page['season']}")
        for key, name in names.items()
    ]


def matches_on(page):
    entries = _extract_embedded_json(
        page["html"], r"(?s)var\s+datesData\s*=\s*JSON\.parse\('(.*)'\)", list
    )
    ids = [entry.get("id") if isinstance(entry, dict) else None for entry in entries]
    return [
        (pos, str(id_), f"{SITE}/match/{id_}")
        for pos, id_ in enumerate(ids, 1)
        if type(id_) in (str, int)
    ]


def bars_on(page):
    blocks = [
        div
        for div in _HtmlTreeBuilder(page["html"]).open[0].below("div")
        if div.attributes.get("data-scheme") == "stats"
    ]
    if not blocks:
        return None
    bars = {}
    for bar in blocks[0].divs_of_class("progress-bar"):
        cells = [
            bar.divs_of_class(f"progress-{part}")
            for part in ("title", "home", "draw", "away")
        ]
        title, home, draw, away = (
            divs[0].text().strip() if divs else None for divs in cells
        )
        if title is not None:
            bars[title.upper()] = {"home": home, "draw": draw, "away": away}
    return bars


def extract_stat_values(bars):
    columns = (name.rsplit("_", 1) for name in DETAIL_COLUMNS)
    return [
        bars.get(metric.upper().replace("_", " "), {}).get(side) or None
        for metric, side in columns
    ]


def latest_pages(pages):
    return {
        page["url"]: page for page in sorted(pages, key=lambda page: page["page_id"])
    }


def crawl_matches(league_pages, team_pages, match_pages):
    teams = latest_pages(team_pages)
    matches = latest_pages(match_pages)
    rows = set()
    for league in latest_pages(league_pages).values():
        for _, _, team_url in teams_on(league):
            for _, match_id, match_url in matches_on(
                teams.get(team_url, {"html": None})
            ):
                if (
                    bars := bars_on(matches.get(match_url, {"html": None}))
                ) is not None:
                    rows.add(
                        (
                            league["league"],
                            league["season"],
                            match_id,
                            *extract_stat_values(bars),
                        )
                    )
    return rows


@dataclass
class SeasonFile:
    name: str
    season: int
    headers: list
    records: list

    def cell(self, record, header):
        return record[self.headers.index(header)] if header in self.headers else None

    def standard(self, record):
        names = [header.replace(" ", "_") for header in self.headers]
        return {
            name: record[names.index(name)] if name in names else None
            for name in RAW_MATCH_COLUMNS
        }


def season_files(files):
    parsed = []
    for file in files:
        name = file["file_name"]
        name_match = re.search(
            r"[a-z][_-]?([0-9]{4})([_-]?matches)?[_-]?clean\.csv", name, re.IGNORECASE
        )
        if name_match and name.endswith(".csv"):
            buffer = io.StringIO(
                file["csv_text"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"),
                newline="",
            )
            header, *rows = [row for row in csv.reader(buffer) if row] or [[]]
            padded = [(row + [""] * len(header))[: len(header)] for row in rows]
            records = [
                tuple(None if cell in NULL_TOKENS else cell for cell in row)
                for row in padded
            ]
            parsed.append(
                SeasonFile(
                    name,
                    int(name_match[1]),
                    [cell.strip().lower() for cell in header],
                    records,
                )
            )
    return parsed


def merged_seasons(files):
    candidates = {}
    for file in season_files(files):
        for record_index, record in enumerate(map(file.standard, file.records)):
            if match_id := (record["match_id"] or "").strip():
                null_count = sum(record[name] is None for name in STAT_COLUMNS)
                row = (
                    match_id,
                    file.name,
                    file.season,
                    *[record[name] for name in DETAIL_COLUMNS],
                )
                candidates.setdefault(match_id, []).append(
                    ((null_count, file.name, record_index), row)
                )
    return [min(versions)[1] for versions in candidates.values()]


def decimal(text):
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", (text or "").strip()
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def fit_softmax(features, labels):
    """Fit softmax regression by gradient descent with momentum. Return coefficients with intercepts in the last row."""
    features = np.column_stack([features, np.ones(len(features))])
    sample_weights = (len(labels) / (3 * np.bincount(labels)))[labels, None]
    penalty_mask = (np.arange(features.shape[1]) < features.shape[1] - 1)[:, None]
    lipschitz = np.linalg.norm(features.T @ (sample_weights * features), 2) / 2 + 1
    weights = prev_weights = np.zeros((features.shape[1], 3))
    while True:
        lookahead = weights + (1 - 2 / math.sqrt(lipschitz)) * (weights - prev_weights)
        errors = softmax_probabilities(features[:, :-1], lookahead) - np.eye(3)[labels]
        gradient = features.T @ (sample_weights * errors) + penalty_mask * lookahead
        weights, prev_weights = lookahead - gradient / lipschitz, weights
        if np.abs(gradient).max() < 1e-8:
            return weights


def softmax_probabilities(features, weights):
    scores = np.exp(features @ weights[:-1] + weights[-1])
    return scores / scores.sum(axis=1, keepdims=True)
