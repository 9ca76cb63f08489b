"""Write job results to an output folder."""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from formbook.errors import InputError
from formbook.runtime import PARQUET_CODEC, new_scratch_path, shuffle_parallelism
from formbook.sources import files
from formbook.sources.csv_files import CSV_DIALECT
from formbook.sources.csv_folders import write_partitioned_csv
from formbook.sources.tables import SCHEMA_FILE, read_stored

log = logging.getLogger(__name__)

# Multiline CSV files are not splittable, so cap the records per file.
MAX_CSV_RECORDS = 1_000_000
TABLE_FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class Output:
    """Writes named results under `folder`. A rerun overwrites only those results."""

    spark: SparkSession
    folder: str
    table_format: str = "parquet"
    """One of `TABLE_FORMATS`. CSV does not distinguish empty strings from nulls."""

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None, label: str) -> "Output":
        """Create an `Output` at `folder`, defaulting to a new path in the shared scratch space."""
        return cls(spark, str(folder) if folder else new_scratch_path(spark, label))

    def path(self, name: str) -> str:
        return files.join_path(self.folder, name)

    def within(self, name: str) -> "Output":
        return replace(self, folder=self.path(name))

    def as_csv(self) -> "Output":
        return replace(self, table_format="csv")

    def claim(self, name: str) -> str:
        """Reserve and return a result's path. Raise `InputError` if it holds data this library didn't write."""
        marker_path = self.path(f".{name}.formbook")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path(name)):
                raise InputError(
                    f"{self.path(name)} exists and is no earlier result; choose another folder"
                )
            files.write_text(self.spark, marker_path, "")
        return self.path(name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back. CSV gets a schema sidecar file; nested schemas always use Parquet."""
        if self.table_format == "parquet" or any(
            "<" in dtype for _, dtype in df.dtypes
        ):
            return self.parquet(name, df)
        path = self.csv(name, df)
        files.write_text(
            self.spark, files.join_path(path, SCHEMA_FILE), df.schema.json()
        )
        return read_stored(self.spark, path)

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet, regardless of `table_format`, and read it back."""
        path = self.claim(name)
        df.write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ) -> str:
        """Write CSV with headers and return its path.

        With `order_by`, a small partition is written as one sorted file, and a large one as several files
        that preserve the sort order when read in file name order.
        """
        path = self.claim(name)
        if order_by:
            sort_cols = [*partition_by, *order_by]
            df = df.repartitionByRange(
                shuffle_parallelism(self.spark), *sort_cols
            ).sortWithinPartitions(*sort_cols)
        writer = df.write.mode("overwrite").options(
            **CSV_DIALECT, maxRecordsPerFile=MAX_CSV_RECORDS
        )
        writer.partitionBy(*partition_by).csv(path)
        return path

    def csv_folders(
        self, name: str, df: DataFrame, by: str | Sequence[str], order_by: str
    ) -> None:
        """Like `csv`, but partitioned `by` one or more high-cardinality columns. Rows are sorted within each task."""
        by = [by] if isinstance(by, str) else by
        path = self.claim(name)
        df = df.sortWithinPartitions(*by, order_by)
        local_path_match = re.fullmatch(
            r"file:(/[^/].*)", files.qualify_path(self.spark, path)
        )
        if not local_path_match:
            self.csv(name, df, partition_by=by)
            return
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        empty_df = self.spark.range(0).selectExpr(
            "id AS _id", *[f"'' AS `{col_name}`" for col_name in by]
        )
        empty_df.write.mode("overwrite").options(**options).partitionBy(*by).csv(path)
        write_partitioned_csv(df, by, local_path_match[1], MAX_CSV_RECORDS)
        files.write_text(self.spark, files.join_path(path, "_SUCCESS"), "")

    def lines(self, name: str, df: DataFrame) -> None:
        """Write a single string column as plain text."""
        df.write.mode("overwrite").text(self.claim(name))

    def report(self, metrics: Mapping[str, Any]) -> None:
        """Log summary metrics and save them as ``report.json``."""
        log.info("%s: %s", self.folder, json.dumps(metrics))
        self.json("report.json", metrics)

    def json(self, name: str, data: Mapping[str, Any]) -> None:
        files.write_text(
            self.spark, self.claim(name), json.dumps(data, indent=2) + "\n"
        )

    def read_json(self, name: str) -> dict[str, Any]:
        files.require_path(self.spark, self.path(name), name)
        return json.loads(files.read_text(self.spark, self.path(name)))
