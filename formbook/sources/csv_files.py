"""Read CSV files in the jobs' output dialect, or as whole-file text when their headers differ."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.errors import InputError
from formbook.functions.csv_text import null_if_token
from formbook.functions.text import column
from formbook.schema import MATCH_COLUMNS, MATCH_SCHEMA
from formbook.sources.files import (
    FILE_STREAM_OPTIONS,
    find_paths_recursive,
    qualify_path,
    require_path,
)

# Standard CSV: escape quotes by doubling them rather than with backslashes, and preserve whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    description: str = "CSV input",
) -> DataFrame:
    """Read a job's CSV output using `schema`, or as strings if omitted. Fails on malformed records."""
    require_path(spark, path, description)
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(str(path), schema=schema)


def read_external_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV files with a common header as strings, converting missing-value tokens to null."""
    require_path(spark, path, "CSV input")
    df = spark.read.csv(
        str(path), header=True, escape='"', multiLine=True, enforceSchema=False
    )
    return df.select([null_if_token(column(name)).alias(name) for name in df.columns])


def read_archive_csv(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Read a season-partitioned export with the match schema, pruning partitions outside `seasons`."""
    matches = read_csv(spark, folder, MATCH_SCHEMA, "exported match table")
    if seasons is not None:
        matches = matches.filter(F.col("season").isin(list(seasons)))
    return matches.select(*(columns or MATCH_COLUMNS))


def read_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, one row per file: ``file_name`` (relative path) and ``csv_text`` (contents)."""
    _require_readable_folder(spark, folder)
    file_name = _relative_file_path(spark, folder)
    text_df = spark.read.text(str(folder), wholetext=True, recursiveFileLookup=True)
    files_df = text_df.selectExpr("_metadata.file_path AS url", "value").select(
        file_name, "value"
    )

    # Scans skip zero-byte files, so recover them from the scan's file index.
    all_files = _list_input_files(text_df).select(file_name)
    non_empty_files = spark.read.load(
        str(folder), "binaryFile", recursiveFileLookup=True
    ).filter("length > 0")
    empty_files = all_files.subtract(
        non_empty_files.selectExpr("_metadata.file_path AS url").select(file_name)
    )
    return files_df.union(empty_files.withColumn("value", F.lit(""))).toDF(
        "file_name", "csv_text"
    )


def stream_file_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Streaming version of `read_file_folder`. Ingests each new file once and skips empty files."""
    _require_readable_folder(spark, folder)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **FILE_STREAM_OPTIONS
    )
    text_df = reader.text(str(folder), wholetext=True, recursiveFileLookup=True)
    return text_df.selectExpr("_metadata.file_path AS url", "value AS csv_text").select(
        _relative_file_path(spark, folder), "csv_text"
    )


def safe_folder_name(text: Column) -> Column:
    """Return `text` if it is a portable folder name, otherwise its hash plus a sanitized suffix."""
    suffix = F.right(F.regexp_replace(text, r"[^\w.-]", "_"), F.lit(60))
    return F.when(text.rlike(r"\A[\w.-]{1,100}\z"), text).otherwise(
        F.concat_ws("-", F.md5(text), suffix)
    )


def _require_readable_folder(spark: SparkSession, folder: str) -> None:
    """Check that `folder` exists and has no CSV files prefixed with ``_`` or ``.``, which Spark silently skips."""
    require_path(spark, folder, "folder of CSV files")
    if hidden := find_paths_recursive(spark, folder, "[_.]*.csv", limit=10):
        raise InputError(
            f"Spark cannot read files whose names begin with _ or .; rename {', '.join(hidden)}"
        )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``url`` of every input file of `df`, without transferring the list from the JVM to Python."""
    spark = df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("url")


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Derive the relative ``file_name`` from the percent-encoded ``url``, preserving literal plus signs."""
    depth = len([part for part in qualify_path(spark, folder).split("/") if part])
    relative_path = F.regexp_replace("url", rf"\A(?:[^/]++/++){{{depth}}}", "")
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )
