"""Queries over season CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.jobs.merge import (
    merge_season_files,
    report_season_merge,
    require_season_files,
)
from formbook.operators import season_files
from formbook.runtime import single_row
from formbook.schema import DETAIL_COLUMNS, RAW_MATCH_COLUMNS, MATCH_COLUMNS
from formbook.sources.csv_files import read_archive_csv
from formbook.sources.output import Output
from formbook.sources.tables import read_table


def merge_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the season files, keeping the most complete record for each match and leaving values as strings."""
    merged = merge_season_files(
        _files(spark, data_dir), Output.at(spark, output_dir, "merged-seasons")
    )
    return merged.select("match_id", "source_file", "season", *DETAIL_COLUMNS)


def merge_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count all season file records by merge outcome: exact duplicate, missing id, superseded or retained."""
    counts = report_season_merge(
        _files(spark, data_dir), Output.at(spark, output_dir, "merge-report")
    )
    return single_row(
        spark,
        *[F.lit(count).cast("bigint").alias(name) for name, count in counts.items()]
    )


def season_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all season file records as strings, using each file's own header."""
    records = season_files.parse_match_records(
        require_season_files(_files(spark, data_dir))
    )
    return records.select("source_file", "record_no", "season", *RAW_MATCH_COLUMNS)


def season_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each file before a merge: whether it is a season file, its size and its missing columns."""
    return season_files.file_catalog(_files(spark, data_dir))


def resolve_stat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the home and away team and statistic columns to their headers in each season file."""
    return season_files.resolve_stat_headers(
        season_files.split_season_files(_files(spark, data_dir))
    )


def file_result_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's result label from its file's result or goal columns, accepting any known alias."""
    return season_files.result_labels(
        season_files.split_season_files(_files(spark, data_dir))
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each season file's column types from all its values, treating percentages as numeric."""
    return season_files.infer_file_column_types(
        season_files.split_season_files(_files(spark, data_dir))
    )


def archive_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the match archive to ``matches`` as CSV partitioned by season, and read it back with its schema."""
    archive = read_table(spark, data_dir, "match_archive").select(*MATCH_COLUMNS)
    csv_dir = Output.at(spark, output_dir, "archive-csv").csv(
        "matches", archive, partition_by=["season"]
    )
    return read_archive_csv(spark, csv_dir)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "season_files")
