"""Test the shuffle volume of the merge stage."""

import pytest
from pyspark.sql import functions as F

from formbook.functions.text import numeric_key
from formbook.jobs.workflow import FROM_SCRAPED_ROWS
from formbook.operators.dedupe import match_versions
from formbook.schema import DETAIL_COLUMNS
from tests.support import assert_same_rows

N_ROWS = 4000


@pytest.fixture
def cleaned(spark, output):
    """Build synthetic rows whose detail columns hold hashes.

    In every 100 rows, the second is an exact duplicate of the first, the third has the same match ID with
    conflicting values, and the fourth has no match ID.
    """
    detail_cols = [
        F.expr(f"md5(concat('{name}', if(id % 100 = 1, id - 1, id))) AS {name}")
        for name in DETAIL_COLUMNS
    ]
    match_id = F.expr(
        "string(CASE WHEN id % 100 < 3 THEN id - id % 100 WHEN id % 100 > 3 THEN id END) AS match_id"
    )
    lineage_cols = F.lit("a.csv").alias("source_file"), F.col("id").alias("line_no")
    return output.table(
        "cleaned",
        spark.range(0, N_ROWS, 1, 2).select(*lineage_cols, match_id, *detail_cols),
    )


def shuffle_write_bytes(spark):
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.usefixtures("tiny_limits")
def test_rows_without_duplicates_or_conflicts_are_not_shuffled(spark, cleaned, output):
    [merge_stage] = [stage for stage in FROM_SCRAPED_ROWS if stage.name == "merge"]
    bytes_before = shuffle_write_bytes(spark)
    merge_stage.run(cleaned, output)
    assert (
        0
        < shuffle_write_bytes(spark) - bytes_before
        < N_ROWS * len(DETAIL_COLUMNS) * 32 / 2
    )

    for name, offsets in (
        ("matches", {0, *range(4, 100)}),
        ("removed_duplicates", {2}),
        ("without_id", {3}),
    ):
        actual_df = spark.read.parquet(output.path(name)).select("line_no")
        assert_same_rows(
            actual_df,
            [(line_no,) for line_no in range(N_ROWS) if line_no % 100 in offsets],
        )


def test_match_versions_are_identical_with_and_without_is_stored(cleaned):
    assert_same_rows(
        *[
            match_versions(cleaned, key=numeric_key, is_stored=is_stored)
            for is_stored in (True, False)
        ]
    )
