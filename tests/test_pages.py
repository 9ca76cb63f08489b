"""Test page extraction against the standard library's HTML parser. The edge-case pages are synthetic."""

import csv
import json
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formbook.functions.embedded_json import extract_match_ids
from formbook.functions.stat_bars import extract_stat_bars
from formbook.jobs.extract import extract_matches
from formbook.plans import pages
from formbook.plans.incremental import stream_match_pages
from tests import brute_force
from tests.brute_force import SITE, bars_on, latest_pages, matches_on, teams_on
from tests.support import (
    assert_same_rows,
    make_table,
    read_report,
    read_rows,
    to_tuples,
)

TABLES = ("league_pages", "team_pages", "match_pages")


def script(variable, payload):
    return f"<script>var {variable} = JSON.parse('{payload}');</script>"


def make_stat_bar(title, home="1", away="2"):
    cells = f'<div class="progress-home">{home}</div><div class="progress-away">{away}</div>'
    return f'<div class="progress-bar"><div class="progress-title">{title}</div>{cells}</div>'


def make_stats_block(*bars):
    return f'<div data-scheme="stats">{"".join(bars)}</div>'


EDGE_CASE_LEAGUE_PAGES = [
    script(
        "teamsData",
        r'{"1": {"title": "Odd0"}, "2": {"title": " Odd1\x20"}, "3": {"title": "Not Fetched"}}',
    ),
    script(
        "teamsData",
        r'{"1": {"title": "x"}, "1": {"title": "Caf\xe9\xA0"}, "2": {"title": 5}, "3": [], "": {}}',
    ),
    script("teamsData", r'{"1": {"title": "a\x5Cx41"}}'),
    script(
        "teamsData",
        r'{"1": {"title": "\x5C\x5Cx41 \"q\" 100%+", "ground": {"title": "no"}}}',
    ),
    script("teamsData", '{"1": {}} trailing'),
    script("teamsData", '{"1":\n{}}'),
    script("teamsData", "[1]") + script("teamsData", '{"1": {}}'),
    "<!--"
    + script("teamsData", '{"hidden": {}}')
    + "-->"
    + script("teamsData", '{"shown": {}}').upper(),
    '<SCRIPT data-x=\'>\'>var teamsData\n=\tJSON.parse(\'{"9": {"title": "it\')s"}}\')</SCRIPT >',
    "<script>var teamsData=JSON.parse('{\"1\": {}}')</script>",
    "",
]
EDGE_CASE_TEAM_PAGES = [
    script(
        "datesData",
        '[{"id": "Odd0"}, {"id": "Odd1"},\n{"id": "Odd2"}, {"id": "Odd0"}, {"id": "Odd7"}]',
    ),
    script(
        "datesData",
        '[7, {"id": 1.0}, {"id": true}, {"id": -12}, {"h": {"id": 3}}, {"id": " 4"}, {"id": ""}]',
    ),
    script("datesData", '[{"id": 123456789012345678901234567890}, null]'),
    script("datesData", '{"id": 1}'),
    "<script>var datesData=JSON.parse('[{\"id\": 1}]'); show('x')</script>",
]
EDGE_CASE_MATCH_PAGES = [
    make_stats_block(
        make_stat_bar("Ball.poss`%", "60", ""),
        make_stat_bar("goals"),
        make_stat_bar("Goals", "3<!-- </div> -->4", "&amp;<b>lt;</b>&nbsp;"),
    ),
    make_stats_block(),
    make_stats_block(
        make_stat_bar("straße", "a < b", "&#x1F600;&eacute;&bogus;"),
        make_stat_bar(" "),
        '<div class="progress-bar-legend">x</div>',
    ),
    '<DIV title="a > b" DATA-SCHEME=stats>'
    + make_stat_bar("xG", "<div><div>1</div>.5</div>")
    + "</DIV>"
    + make_stat_bar("outside"),
    "<a title='<div data-scheme=\"stats\">'></a><div x-data-scheme='stats'>"
    + make_stat_bar("no")
    + "</div>"
    + make_stats_block(make_stat_bar("yes")),
    '<script>"<div data-scheme=stats>"</script>'
    + make_stats_block(
        '<div class="progress-bar">' + make_stat_bar("inner") + "</div>"
    ),
    make_stats_block(
        make_stat_bar("long", "x" * 200_000),
        make_stat_bar("deep", "<div>" * 200 + "9" + "</div>" * 200),
    ),
    "<!-- " + make_stats_block(make_stat_bar("hidden")) + " -->",
]


@pytest.fixture(scope="module")
def data_dir(medium_dir, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("pages")
    for name, edge_cases in zip(
        TABLES, (EDGE_CASE_LEAGUE_PAGES, EDGE_CASE_TEAM_PAGES, EDGE_CASE_MATCH_PAGES)
    ):
        base_table, kind = (
            pq.read_table(f"{medium_dir}/{name}.parquet"),
            name.split("_")[0],
        )
        common_fields = {
            "league": "odd/é",
            "season": 2020,
            "fetched_at": datetime(2020, 1, 1, 23, 59),
        }
        suffix = "" if kind == "match" else "/2020"
        edge_case_rows = [
            {
                "page_id": -i,
                "url": f"{SITE}/{kind}/Odd{i}{suffix}",
                "html": html,
                **common_fields,
            }
            for i, html in enumerate([*edge_cases, None])
        ]
        combined_table = pa.concat_tables(
            [base_table, pa.Table.from_pylist(edge_case_rows, base_table.schema)]
        )
        pq.write_table(combined_table, tmp_dir / f"{name}.parquet")
    return str(tmp_dir)


@pytest.fixture(scope="module")
def stored(data_dir):
    return [read_rows(data_dir, name) for name in TABLES]


def test_league_teams(spark, data_dir, stored, output):
    expected = [
        (page["page_id"], *team) for page in stored[0] for team in teams_on(page)
    ]
    assert_same_rows(pages.league_teams(spark, data_dir, output.folder), expected)
    reported_df = spark.read.parquet(output.path("pages_without_teams")).select(
        "page_id"
    )
    assert_same_rows(
        reported_df, [(page["page_id"],) for page in stored[0] if not teams_on(page)]
    )


def test_team_match_lists(spark, data_dir, stored):
    expected = [
        (page["page_id"], *match) for page in stored[1] for match in matches_on(page)
    ]
    assert_same_rows(pages.team_match_lists(spark, data_dir), expected)


def test_match_stat_bars(spark, data_dir, stored):
    bars = {page["page_id"]: bars_on(page) or {} for page in stored[2]}
    expected = [
        (page_id, title, *cells.values())
        for page_id in bars
        for title, cells in bars[page_id].items()
    ]
    assert_same_rows(pages.match_stat_bars(spark, data_dir), expected)


def test_build_match_table(spark, data_dir, stored, output):
    expected = brute_force.crawl_matches(*stored)
    assert_same_rows(pages.build_match_table(spark, data_dir, output.folder), expected)

    written_rows = {}
    for partition_dir in Path(output.path("matches")).glob("league=*/season=*"):
        rows = [
            row
            for path in sorted(partition_dir.glob("*.csv"))
            for row in csv.DictReader(path.open(encoding="utf-8"))
        ]
        assert [row["match_id"] for row in rows] == sorted(
            row["match_id"] for row in rows
        )
        written_rows.update({(partition_dir, row["match_id"]): row for row in rows})
    assert len(written_rows) == len(expected) == read_report(output.folder)["matches"]
    [edge_case] = [row for row in written_rows.values() if row["match_id"] == "Odd0"]
    assert (
        edge_case["BALL.POSS`%_home"],
        edge_case["GOALS_home"],
        edge_case["GOALS_away"],
    ) == ("60", "34", "&lt;")
    assert [name for name in edge_case if name.endswith("_draw")] == ["CHANCES_draw"]

    severities_df = (
        spark.read.parquet(output.path("pages_without_data"))
        .select("kind", "severity")
        .distinct()
    )
    assert_same_rows(
        severities_df, [("league", "error"), ("team", "warning"), ("match", "warning")]
    )


def test_pending_page_fetches(spark, data_dir, stored):
    league_pages, team_pages, match_pages = map(latest_pages, stored)
    team_urls = Counter(
        url
        for page in league_pages.values()
        for url in {url for _, name, url in teams_on(page) if name}
    )
    visited_pages = [team_pages[url] for url in team_urls if url in team_pages]
    match_urls = Counter(
        url for page in visited_pages for url in {url for _, _, url in matches_on(page)}
    )

    expected = []
    for kind, referrer_counts, fetched_pages, is_usable in (
        ("team", team_urls, team_pages, matches_on),
        ("match", match_urls, match_pages, lambda page: bars_on(page) is not None),
    ):
        for url, n_referrers in referrer_counts.items():
            if url not in fetched_pages:
                expected.append((url, kind, "never_fetched", n_referrers))
            elif not is_usable(fetched_pages[url]):
                expected.append(
                    (
                        url,
                        kind,
                        "failed" if fetched_pages[url]["html"] is None else "no_data",
                        n_referrers,
                    )
                )
    assert_same_rows(pages.pending_page_fetches(spark, data_dir), expected)


def test_page_extraction_audit(spark, data_dir, stored):
    groups = defaultdict(list)
    for kind, page_rows, parse_page in zip(
        ("league", "team", "match"), stored, (teams_on, matches_on, bars_on)
    ):
        for page in page_rows:
            n_records = len(parse_page(page) or ())
            status = (
                "failed" if page["html"] is None else "ok" if n_records else "no_data"
            )
            groups[kind, page["fetched_at"].date(), status].append(
                (page["url"], n_records)
            )
    expected = [
        (*key, len(fetches), len(dict(fetches)), sum(n for _, n in fetches))
        for key, fetches in groups.items()
    ]
    assert_same_rows(pages.page_extraction_audit(spark, data_dir), expected)


def test_stream_keeps_latest_usable_page(spark, data_dir, stored):
    usable_pages = latest_pages(
        [page for page in stored[2] if bars_on(page) is not None]
    )
    expected = [
        (
            url.removeprefix(f"{SITE}/match/"),
            page["page_id"],
            *brute_force.extract_stat_values(bars_on(page)),
        )
        for url, page in usable_pages.items()
        if url.startswith(f"{SITE}/match/")
    ]
    assert_same_rows(stream_match_pages(spark, data_dir), expected)


def test_extraction_does_not_fail_or_hang_on_pathological_pages(spark):
    pathological_pages = [
        script("datesData", "[" * 100_000),
        script("datesData", '[{"id": NaN}]'),
        script("datesData", r'[{"id": "\x5Cud800"}]'),
        "<script>" * 50_000,
        "<!--" * 50_000,
        make_stats_block("<div a='" * 50_000),
    ]
    pages_df = make_table(
        spark, [(html,) for html in pathological_pages], "html string"
    )
    ids, bars = zip(
        *to_tuples(
            pages_df.select(extract_match_ids("html"), extract_stat_bars("html"))
        )
    )
    assert ids == (None, None, ["?"], None, None, None)
    assert bars == (None, None, None, None, None, [])


@pytest.mark.usefixtures("tiny_limits")
def test_extracts_thousands_of_stat_titles_without_data_loss(spark, output):
    def make_page_df(url_path, html):
        schema = "page_id long, url string, html string, league string, season int"
        return make_table(spark, [(1, f"{SITE}/{url_path}", html, "L", 2020)], schema)

    extract_matches(
        make_page_df("league/L/2020", script("teamsData", '{"1": {"title": "A"}}')),
        make_page_df("team/A/2020", script("datesData", '[{"id": "7"}]')),
        make_page_df(
            "match/7",
            make_stats_block(*[make_stat_bar(f"T{i}", home=i) for i in range(2001)]),
        ),
        output,
    )
    [row] = spark.read.csv(output.path("matches"), header=True, escape='"').collect()
    cells = row.asDict() | {
        f"{title}_home": sides["home"]
        for title, sides in json.loads(row.further_cells).items()
    }
    assert all(cells[f"T{i}_home"] == str(i) for i in range(2001))
