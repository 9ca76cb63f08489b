"""Test the sort order of the encoded match table."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from formbook.jobs.encode import encode_matches


def test_writes_matches_in_id_order_without_recomputing_columns(spark, output):
    udf_calls = spark.sparkContext.accumulator(0)
    n_rows = 10_007

    @F.udf("bigint")
    def count_calls(value):
        udf_calls.add(1)
        return value

    id_col = F.expr(f"if(id % 5 = 0, NULL, id * 7919 % {n_rows} - 50) AS match_id")
    team_cols = F.expr("string(id % 7) AS teams_home"), F.expr(
        "string(id % 9) AS teams_away"
    )
    encode_matches(
        spark.range(0, n_rows, 1, 3).select(
            id_col, *team_cols, count_calls("id").alias("cell")
        ),
        output,
    )

    part_files = sorted(Path(output.path("matches")).glob("*.parquet"))
    written_ids = [
        match_id
        for path in part_files
        for match_id in pq.read_table(path)["match_id"].to_pylist()
    ]
    non_null_ids = sorted(i * 7919 % n_rows - 50 for i in range(n_rows) if i % 5)
    assert written_ids == non_null_ids + [None] * (n_rows - len(non_null_ids))
    assert udf_calls.value == n_rows
