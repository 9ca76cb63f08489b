"""Queries over the stored league, team and match pages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from formbook.jobs.extract import extract_matches
from formbook.operators import crawl
from formbook.runtime import materialize
from formbook.sources.output import Output
from formbook.sources.tables import read_pages, read_table

log = logging.getLogger(__name__)


def build_match_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Follow links from the stored league pages to match pages and extract match statistics as raw strings."""
    return extract_matches(
        *read_pages(spark, data_dir), Output.at(spark, output_dir, "match-table")
    )


def league_teams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the teams and their page URLs from each league page fetch.

    Pages without team data are logged as an error and written to ``pages_without_teams``.
    """
    output = Output.at(spark, output_dir, "league-teams")
    pages = materialize(
        crawl.parse_league_pages(read_table(spark, data_dir, "league_pages"))
    )
    invalid_pages = output.table(
        "pages_without_teams", pages.filter("n_records = 0").drop("teams", "n_records")
    )
    if invalid_count := invalid_pages.count():
        log.error(
            "%d league pages have no team data; see %s",
            invalid_count,
            output.path("pages_without_teams"),
        )
    return crawl.teams_listed(pages).select(
        "page_id", "team_key", "team_name", "team_url"
    )


def team_match_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the match ids and URLs from each team page fetch, with their position on the page."""
    pages = crawl.parse_team_pages(read_table(spark, data_dir, "team_pages"))
    return crawl.extract_match_links(pages).select(
        "page_id", "ordinal", "match_id", "match_url"
    )


def match_stat_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stat bars from each match page fetch, with their titles and raw home, draw and away values."""
    return crawl.bars_listed(
        crawl.parse_match_pages(read_table(spark, data_dir, "match_pages"))
    )


def pending_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the team and match pages still to be fetched, with the number of pages that link to each."""
    return crawl.Crawl.of(*read_pages(spark, data_dir)).pending_fetches()


def page_extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, empty and failed page extractions per day, to detect site layout changes."""
    league_pages, team_pages, match_pages = read_pages(spark, data_dir)
    return (
        crawl.daily_page_status(crawl.parse_league_pages(league_pages), "league")
        .union(crawl.daily_page_status(crawl.parse_team_pages(team_pages), "team"))
        .union(crawl.daily_page_status(crawl.parse_match_pages(match_pages), "match"))
    )
