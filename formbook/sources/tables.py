"""Batch and streaming table readers. Table NAME is stored as ``NAME.parquet`` in the data folder."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formbook.sources.csv_files import read_csv
from formbook.sources.files import (
    FILE_STREAM_OPTIONS,
    join_path,
    folder_contains,
    read_text,
    require_path,
)

PAGE_TABLES = ("league_pages", "team_pages", "match_pages")
SCHEMA_FILE = "_schema.json"


def read_parquet(spark: SparkSession, path: str, what: str = "table") -> DataFrame:
    require_path(spark, path, what)
    return spark.read.parquet(str(path))


def read_stored(spark: SparkSession, path: str, what: str = "table") -> DataFrame:
    """Read a Parquet table, or a job's CSV output using its saved schema."""
    if not folder_contains(spark, path, SCHEMA_FILE):
        return read_parquet(spark, path, what)
    return read_csv(
        spark,
        path,
        StructType.fromJson(json.loads(read_text(spark, join_path(path, SCHEMA_FILE)))),
    )


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def page_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in PAGE_TABLES]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), f"table {name}")


def read_pages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the league, team and match page tables."""
    return [read_table(spark, data_dir, name) for name in PAGE_TABLES]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a table's files as a stream; files added to the table later are picked up too."""
    require_path(spark, table_path(data_dir, name), f"table {name}")
    # A file stream requires a folder or a glob. Using a glob also supports single-file tables.
    pattern = join_path(data_dir, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch, **FILE_STREAM_OPTIONS)
        .parquet(pattern)
    )
