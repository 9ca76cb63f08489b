"""Extract the raw match table from stored league, team and match pages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import require_columns
from formbook.operators.crawl import (
    Crawl,
    bar_title,
    standard_bar_columns,
    bar_columns_for_titles,
)
from formbook.operators.match_table import OVERFLOW_COLUMN, find_most_frequent_names
from formbook.runtime import materialize, run_concurrently, shuffle_parallelism
from formbook.schema import TEAM_STATS
from formbook.sources.csv_files import safe_folder_name
from formbook.sources.output import Output

log = logging.getLogger(__name__)

PAGE_COLUMNS = ("page_id", "url", "html")
DEFAULT_BAR_TITLES = tuple(map(bar_title, ("teams", "chances", *TEAM_STATS)))


def extract_matches(
    league_pages: DataFrame,
    team_pages: DataFrame,
    match_pages: DataFrame,
    output: Output,
) -> DataFrame:
    """Return one row of raw string values per league, season and match reachable from the pages.

    Writes ``matches`` (CSV partitioned by league and season, sorted by id, with columns for every bar title
    found), ``pages_without_data`` and ``report.json``. A league page without teams is reported as an error,
    but the other leagues are still processed.
    """
    require_columns(
        league_pages, [*PAGE_COLUMNS, "league", "season"], "the league page table"
    )
    require_columns(team_pages, PAGE_COLUMNS, "the team page table")
    require_columns(match_pages, PAGE_COLUMNS, "the match page table")

    crawl = Crawl.of(league_pages, team_pages, match_pages)
    matches, error_counts = run_concurrently(
        output.spark,
        lambda: _write_matches(crawl, output),
        lambda: _write_errors(crawl, output),
    )
    output.report({"matches": matches.count(), "pages_without_data": error_counts})
    return matches.select("league", "season", "match_id", *standard_bar_columns())


def _write_matches(crawl: Crawl, output: Output) -> DataFrame:
    matches = materialize(crawl.reached_matches())
    top_titles = find_most_frequent_names(
        matches.select(F.explode(F.map_keys("bars"))), DEFAULT_BAR_TITLES
    )
    titles = [
        *DEFAULT_BAR_TITLES,
        *[title for title in top_titles.names if title not in DEFAULT_BAR_TITLES],
    ]
    bar_cols = bar_columns_for_titles(titles)
    if not top_titles.is_complete:
        overflow_bars = F.map_filter("bars", lambda title, _: ~title.isin(titles))
        bar_cols.append(
            F.when(F.size(overflow_bars) > 0, F.to_json(overflow_bars)).alias(
                OVERFLOW_COLUMN
            )
        )
    wide_df = matches.select(
        "match_id", *bar_cols, F.col("league").alias("league_name"), "season"
    )
    wide_df = wide_df.withColumn("league", safe_folder_name(F.col("league_name")))
    partitioned_df = wide_df.repartitionByRange(
        shuffle_parallelism(output.spark), "league", "season", "match_id"
    )
    output.csv_folders(
        "matches", partitioned_df, by=["league", "season"], order_by="match_id"
    )
    return matches


def _write_errors(crawl: Crawl, output: Output) -> list[dict]:
    pages = output.table("pages_without_data", crawl.pages_without_data())
    counts = sorted(pages.groupBy("severity", "kind", "reason").count().collect())
    for severity, kind, reason, count in counts:
        level = logging.ERROR if severity == "error" else logging.WARNING
        log.log(
            level,
            "%d %s pages gave nothing (%s); see %s",
            count,
            kind,
            reason,
            output.path("pages_without_data"),
        )
    return [row.asDict() for row in counts]
