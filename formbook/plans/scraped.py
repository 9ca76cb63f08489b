"""Queries that clean, cast, profile and deduplicate scraped rows."""

from pyspark.sql import DataFrame, SparkSession

from formbook.functions.text import stat_number
from formbook.jobs.clean import clean_files
from formbook.operators import chances, dedupe, profile
from formbook.operators.dedupe import FILE_AND_LINE
from formbook.runtime import materialize, repartition_if_needed
from formbook.schema import CHANCE_COLUMNS, DETAIL_COLUMNS, RAW_MATCH_COLUMNS
from formbook.sources.output import Output
from formbook.sources.tables import read_table

PREVIEW_ROWS = 30


def clean_chances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the three outcome percentages of each scraped row to sum to 100, recording the repair reason."""
    cleaned = clean_files(
        _read_raw_matches(spark, data_dir),
        Output.at(spark, output_dir, "clean-chances"),
    )
    return cleaned.select(*FILE_AND_LINE, "match_id", *CHANCE_COLUMNS, "reason")


def chance_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values by source file and repair reason."""
    return chances.count_repairs(
        chances.with_repairs(_read_raw_matches(spark, data_dir)), ["source_file"]
    )


def chance_repair_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first thirty repairs of each source file, with the percentages before and after."""
    preview = chances.preview_repairs(
        chances.with_repairs(_read_raw_matches(spark, data_dir)), PREVIEW_ROWS
    )
    return preview.select(
        "source_file",
        "place",
        "line_no",
        "reason",
        *chances.BEFORE_COLUMNS,
        *chances.AFTER_COLUMNS
    )


def draw_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each file's chances (percentages or fractions) to probabilities and derive the draw probability."""
    parsed = _read_raw_matches(spark, data_dir).withColumns(
        {name: stat_number(name) for name in ("chances_home", "chances_away")}
    )
    probabilities = chances.with_probabilities(parsed, by=["source_file"])
    return probabilities.select(*FILE_AND_LINE, "home_prob", "away_prob", "draw_prob")


def typed_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ids and statistics of scraped rows to numeric types, counting unparseable values."""
    return profile.cast_numeric_columns(
        repartition_if_needed(_read_raw_matches(spark, data_dir), *FILE_AND_LINE),
        keep=FILE_AND_LINE,
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scraped statistic: null, unparseable and distinct counts, range, mean and exact median."""
    return profile.profile_columns(_read_raw_matches(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of scraped matches and teams, per month and overall, to measure duplication."""
    return profile.monthly_distinct_estimates(_read_raw_matches(spark, data_dir))


def first_seen_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest scraped row for each match, with the match's total occurrence count."""
    return dedupe.get_first_seen_rows(_read_raw_matches(spark, data_dir))


def distinct_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates within each file, keeping the first occurrence and the number of copies."""
    return dedupe.drop_exact_duplicates(_read_match_cells(spark, data_dir)).select(
        *FILE_AND_LINE, *RAW_MATCH_COLUMNS, "copies"
    )


def duplicate_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match ids with multiple distinct rows and count their conflicting statistics."""
    return dedupe.summarize_version_conflicts(_duplicate_id_versions(spark, data_dir))


def most_complete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the most complete scraped row for each match. Rows without an id are written to ``without_id``."""
    raw_matches = _read_match_cells(spark, data_dir)
    Output.at(spark, output_dir, "most-complete").table(
        "without_id", dedupe.rows_without_id(raw_matches)
    )
    return dedupe.keep_most_complete(raw_matches).select(
        "match_id", *FILE_AND_LINE, "completeness", *DETAIL_COLUMNS
    )


def removed_duplicates_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the match versions removed by deduplication, each with a reference to the retained row.

    The full rows are written to ``removed_duplicates``, which is empty if no version is removed.
    """
    merge_result = dedupe.merge_versions(
        materialize(_duplicate_id_versions(spark, data_dir))
    )
    removed = Output.at(spark, output_dir, "duplicates").table(
        "removed_duplicates", merge_result.removed
    )
    return removed.select(
        *FILE_AND_LINE,
        "match_id",
        "completeness",
        "kept_file",
        "kept_line_no",
        "kept_completeness"
    )


def _read_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_matches")


def _read_match_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_raw_matches(spark, data_dir).select(*FILE_AND_LINE, *RAW_MATCH_COLUMNS)


def _duplicate_id_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.match_versions(
        dedupe.find_duplicate_id_rows(_read_match_cells(spark, data_dir))
    )
