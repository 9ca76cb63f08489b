"""Queries that incrementally update stored tables from an update feed or a stream.

A streaming query processes the files currently available in its source table and returns the resulting table.
Rerunning it with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from formbook import schema
from formbook.jobs.match_day import run_match_day, initialize_predictions
from formbook.jobs.updates import (
    match_store,
    refresh_form,
    store_archive,
    upsert_matches,
)
from formbook.operators.standings import project_standings
from formbook.sources.files import fingerprint
from formbook.sources.output import Output
from formbook.sources.tables import read_table, stream_table, table_path
from formbook.streaming.form import follow_team_form
from formbook.streaming.matches import (
    stream_earliest_records,
    follow_match_pages,
    stream_season_files,
)
from formbook.streaming.totals import stream_chance_repairs, follow_forecast_accuracy


def upsert_match_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected matches into a stored copy of the archive, keeping the most complete version."""
    output = Output.at(spark, output_dir, "stored-matches")
    store_archive(
        read_table(spark, data_dir, "match_archive"),
        output,
        _source_fingerprint(spark, data_dir, "match_archive"),
    )
    return upsert_matches(read_table(spark, data_dir, "match_updates"), output)


def refresh_team_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the archive's form table, apply the updates, and rewrite only the affected form rows."""
    output = Output.at(spark, output_dir, "stored-form")
    store_archive(
        read_table(spark, data_dir, "match_archive"),
        output,
        _source_fingerprint(spark, data_dir, "match_archive"),
    )
    refresh_form(output)
    upsert_matches(read_table(spark, data_dir, "match_updates"), output)
    return refresh_form(output)


def updates_to_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict upcoming matches from the archive, then apply the updates and republish without retraining."""
    output = Output.at(spark, output_dir, "match-day")
    table_names = ("match_archive", "upcoming_matches")
    initialize_predictions(
        *[read_table(spark, data_dir, name) for name in table_names],
        output,
        _source_fingerprint(spark, data_dir, *table_names)
    )
    return run_match_day(read_table(spark, data_dir, "match_updates"), output)


def projected_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank teams in each league season by points to date plus expected points from their remaining matches."""
    output = Output.at(spark, output_dir, "standings")
    predictions = updates_to_predictions(spark, data_dir, output.folder)
    fixtures = read_table(spark, data_dir, "upcoming_matches").join(
        predictions, "match_id"
    )
    return project_standings(match_store(output).read(), fixtures)


def stream_match_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract statistics from a stream of match pages, keeping the latest usable page per match."""
    pages = stream_table(spark, data_dir, "match_pages", schema.PAGE_SCHEMA)
    return follow_match_pages(
        pages, Output.at(spark, output_dir, "live-pages")
    ).result()


def stream_season_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a stream of season files, keeping the most complete record per match."""
    season_files = stream_table(
        spark, data_dir, "season_files", schema.SEASON_FILE_SCHEMA
    )
    merged_df = stream_season_files(
        season_files, Output.at(spark, output_dir, "live-seasons")
    ).result()
    return merged_df.select("match_id", "source_file", "season", *schema.DETAIL_COLUMNS)


def stream_clean_chances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair percentages in a stream of scraped rows, maintaining row counts and mean chances per day and reason."""
    raw_matches = stream_table(spark, data_dir, "raw_matches", schema.RAW_MATCH_SCHEMA)
    totals = stream_chance_repairs(
        raw_matches, Output.at(spark, output_dir, "live-repairs")
    ).result()
    return totals.select(
        "scrape_day", "reason", "n_rows", "mean_home", "mean_away", "mean_draw"
    )


def stream_first_seen_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of scraped rows, keeping each match's earliest record and its occurrence count."""
    raw_matches = stream_table(spark, data_dir, "raw_matches", schema.RAW_MATCH_SCHEMA)
    return stream_earliest_records(
        raw_matches, Output.at(spark, output_dir, "live-sightings")
    ).result()


def stream_team_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each team's form over its last five matches as played matches arrive, possibly out of order."""
    matches = stream_table(spark, data_dir, "match_archive", schema.MATCH_SCHEMA)
    return (
        follow_team_form(matches, Output.at(spark, output_dir, "live-form"))
        .result()
        .drop("recent")
    )


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each forecaster's weekly accuracy from a stream of forecasts, deduplicating redelivered rows."""
    forecasts = stream_table(spark, data_dir, "forecasts", schema.FORECAST_SCHEMA)
    archive = read_table(spark, data_dir, "match_archive")
    return follow_forecast_accuracy(
        forecasts, archive, Output.at(spark, output_dir, "live-accuracy")
    ).result()


def _source_fingerprint(spark: SparkSession, data_dir: str, *tables: str) -> str:
    return fingerprint(spark, [table_path(data_dir, name) for name in tables])
