"""Traverse stored pages from leagues to teams to matches.

Each page is parsed in the task that reads it, so the joins never shuffle raw HTML.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.embedded_json import extract_match_ids, extract_teams
from formbook.functions.stat_bars import extract_stat_bars
from formbook.functions.text import null_if_empty, trim
from formbook.operators.dedupe import deduplicate_by_key
from formbook.operators.lookup import Lookup
from formbook.runtime import materialize, run_concurrently, repartition_if_needed
from formbook.schema import CHANCE_OUTCOMES, DETAIL_COLUMNS, SIDES

TEAM_URL = "https://stats.example/team/"
MATCH_URL = "https://stats.example/match/"


def parse_league_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's ``html`` into a ``failed`` flag, its ``teams`` and their count, ``n_records``."""
    return _parse(pages, "teams", extract_teams("html"), "size(teams)")


def parse_team_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's ``html`` into a ``failed`` flag, its ``match_ids`` and their count, ``n_records``."""
    return _parse(
        pages, "match_ids", extract_match_ids("html"), "size(array_compact(match_ids))"
    )


def parse_match_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's ``html`` into a ``failed`` flag, its ``bars`` and their count, ``n_records``."""
    return _parse(pages, "bars", extract_stat_bars("html"), "size(bars)")


def teams_listed(league_pages: DataFrame) -> DataFrame:
    """Return one row per parsed league page and team, with the team's page URL for that season."""
    teams = league_pages.select(
        "page_id",
        "league",
        "season",
        F.explode_outer("teams").alias("team_key", "title"),
    )
    slug = F.replace("team_name", F.lit(" "), F.lit("_"))
    return (
        teams.filter("team_key IS NOT NULL")
        .withColumn("team_name", trim("title"))
        .withColumn("team_url", F.concat(F.lit(TEAM_URL), slug, F.lit("/"), "season"))
        .drop("title")
    )


def extract_match_links(team_pages: DataFrame) -> DataFrame:
    """Return one row per parsed team page and listed match ID, with its 1-based ``ordinal`` and match URL."""
    exploded = team_pages.select(
        "*", F.posexplode_outer("match_ids").alias("ordinal", "match_id")
    )
    return (
        exploded.filter("match_id IS NOT NULL")
        .withColumns(
            {
                "ordinal": F.col("ordinal") + 1,
                "match_url": F.concat(F.lit(MATCH_URL), "match_id"),
            }
        )
        .drop("match_ids")
    )


def bars_listed(match_pages: DataFrame) -> DataFrame:
    """Return one row per parsed match page and stat bar title."""
    bars = match_pages.select(
        "page_id", F.explode_outer("bars").alias("title", "cells")
    )
    return bars.filter("title IS NOT NULL").select("page_id", "title", "cells.*")


def standard_bar_columns() -> list[Column]:
    """Build the standard team and stat columns of a match row from its ``bars``."""
    metrics_and_sides = (name.rsplit("_", 1) for name in DETAIL_COLUMNS)
    return [
        _bar_value(bar_title(metric), side).alias(f"{metric}_{side}")
        for metric, side in metrics_and_sides
    ]


def bar_columns_for_titles(titles: Iterable[str]) -> list[Column]:
    """Build ``TITLE_home`` and ``TITLE_away`` from ``bars`` for each title. Only ``CHANCES`` gets a draw column."""
    return [
        _bar_value(title, side).alias(f"{title}_{side}")
        for title in titles
        for side in (CHANCE_OUTCOMES if title == "CHANCES" else SIDES)
    ]


def bar_title(metric: str) -> str:
    return metric.upper().replace("_", " ")


def daily_page_status(parsed_pages: DataFrame, page_type: str) -> DataFrame:
    """Count parsed pages by fetch day and status: ``failed``, ``no_data`` or ``ok``."""
    return parsed_pages.groupBy(
        F.lit(page_type).alias("kind"),
        F.col("fetched_at").cast("date").alias("fetch_day"),
        F.coalesce(_failure_reason(F.expr("n_records = 0")), F.lit("ok")).alias(
            "status"
        ),
    ).agg(
        F.count("*").alias("n_pages"),
        F.count_distinct("url").alias("n_urls"),
        F.sum("n_records").alias("n_records"),
    )


@dataclass(frozen=True)
class Crawl:
    """Parsed pages, deduplicated to the latest fetch per URL. A failed fetch supersedes earlier successful ones."""

    leagues: DataFrame
    teams: DataFrame
    matches: DataFrame

    @classmethod
    def of(
        cls, league_pages: DataFrame, team_pages: DataFrame, match_pages: DataFrame
    ) -> "Crawl":
        parsed = (
            parse_league_pages(league_pages),
            parse_team_pages(team_pages),
            parse_match_pages(match_pages),
        )
        latest = [
            deduplicate_by_key(
                pages.drop("fetched_at"), ["url"], [latest_fetch_first()]
            )
            for pages in parsed
        ]
        return cls(
            *run_concurrently(
                league_pages.sparkSession,
                *[partial(materialize, pages) for pages in latest],
            )
        )

    def reached_matches(self) -> DataFrame:
        """Return ``league``, ``season``, ``match_id`` and ``bars`` for each linked match page with a stats block."""
        team_urls = (
            teams_listed(self.leagues)
            .select("league", "season", F.col("team_url").alias("url"))
            .distinct()
        )
        links = extract_match_links(
            Lookup.of(self.teams.select("url", "match_ids"), ["url"]).attach(
                team_urls, "inner"
            )
        )
        match_urls = links.select(
            "league", "season", "match_id", F.col("match_url").alias("url")
        ).distinct()
        page_lookup = Lookup.of(
            self.matches.filter("bars IS NOT NULL").select("url", "bars"), ["url"]
        )
        return page_lookup.attach(
            match_urls if page_lookup.is_small else materialize(match_urls), "inner"
        ).drop("url")

    def pages_without_data(self) -> DataFrame:
        """Return failed or empty pages. League pages are errors because a whole season depends on each one."""
        return (
            _find_invalid_pages(
                self.leagues, "league", "error", F.expr("n_records = 0")
            )
            .union(
                _find_invalid_pages(
                    self.teams, "team", "warning", F.expr("n_records = 0")
                )
            )
            .union(
                _find_invalid_pages(
                    self.matches, "match", "warning", F.expr("bars IS NULL")
                )
            )
        )

    def pending_fetches(self) -> DataFrame:
        """Return the linked team and match URLs that have no usable page, with the reason for each."""
        named_teams = teams_listed(self.leagues).filter("team_name != ''")
        team_urls = _count_referrers(named_teams, "team_url")
        match_urls = _count_referrers(
            extract_match_links(self.teams.join(team_urls, "url", "left_semi")),
            "match_url",
        )
        return _find_pending_fetches(
            team_urls, self.teams, "team", F.expr("n_records = 0")
        ).union(
            _find_pending_fetches(
                match_urls, self.matches, "match", F.expr("bars IS NULL")
            )
        )


def latest_fetch_first() -> Column:
    """Return a sort key for descending ``page_id``. Unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not("page_id")


def _parse(
    pages: DataFrame, output_col: str, parse_expr: Column, count_sql: str
) -> DataFrame:
    parsed = (
        repartition_if_needed(pages, "page_id")
        .withColumns({"failed": F.isnull("html"), output_col: parse_expr})
        .drop("html")
    )
    return parsed.withColumn(
        "n_records", F.expr(f"if({output_col} IS NULL, 0, {count_sql})")
    )


def _bar_value(title: str, side: str) -> Column:
    return null_if_empty(F.try_element_at("bars", F.lit(title))[side])


def _failure_reason(has_no_data: Column) -> Column:
    return F.when(F.col("failed"), "failed").when(has_no_data, "no_data")


def _find_invalid_pages(
    pages: DataFrame, page_type: str, severity: str, has_no_data: Column
) -> DataFrame:
    labels = (F.lit(page_type).alias("kind"), F.lit(severity).alias("severity"))
    return pages.select(
        *labels, "page_id", "url", _failure_reason(has_no_data).alias("reason")
    ).filter("reason IS NOT NULL")


def _count_referrers(links: DataFrame, url_col: str) -> DataFrame:
    return links.groupBy(F.col(url_col).alias("url")).agg(
        F.count_distinct("page_id").alias("referrers")
    )


def _find_pending_fetches(
    linked_urls: DataFrame, pages: DataFrame, page_type: str, has_no_data: Column
) -> DataFrame:
    fetched = pages.select(
        "url", "page_id", _failure_reason(has_no_data).alias("fault")
    )
    reason = F.expr("if(page_id IS NULL, 'never_fetched', fault) AS reason")
    return (
        linked_urls.join(fetched, "url", "left")
        .select("url", F.lit(page_type).alias("kind"), reason, "referrers")
        .filter("reason IS NOT NULL")
    )
