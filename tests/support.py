"""Helpers that compare DataFrames with SQL results and plain Python rows, ignoring row order."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TOLERANCE = 1e-9
Rows = DataFrame | Iterable[Sequence]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def make_table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Omitted columns default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: Rows, expected: Rows, tolerance: float = TOLERANCE
) -> None:
    actual_rows, expected_rows = (
        sorted(
            to_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            is_equal = len(actual_row) == len(expected_row) and all(
                _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
            )
            assert is_equal, f"got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"got {actual.column_names}, expected {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"got {actual.schema.types}, expected {expected.schema.types}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def read_report(report_dir: str | Path, name: str = "report.json") -> dict:
    return json.loads((Path(report_dir) / name).read_text())


@contextmanager
def scans_of(spark: SparkSession, path_part: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each Parquet scan matching `path_part`."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    rows_read = []

    def as_java(scala_seq):
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq)

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_execution_id = get_latest_execution_id()
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield rows_read
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    for execution_id in range(previous_execution_id + 1, get_latest_execution_id() + 1):
        metrics_text = as_java(
            status_store.executionMetrics(execution_id).toSeq()
        ).toString()
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and path_part in node.desc():
                [accumulator_id] = [
                    metric.accumulatorId()
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                ]
                rows_read += [
                    int(n.replace(",", ""))
                    for n in re.findall(rf"\({accumulator_id},([\d,]+)\)", metrics_text)
                ]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=tolerance)
    return actual == expected
