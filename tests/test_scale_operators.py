"""Test that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formbook.operators import ranks, windows
from formbook.operators.impute import fit_medians
from formbook.operators.lookup import Lookup
from formbook.operators.skew import find_slice_boundaries
from tests.support import assert_same_rows, make_table, to_tuples

pytestmark = pytest.mark.usefixtures("tiny_limits")


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows with a hot key, a hot null key and many low-frequency keys.

    The `counted` flag is sparse enough that some slices have no counted rows.
    """
    rng = random.Random(1)
    keys = ["hot"] * 600 + [None] * 400 + [f"k{i % 90}" for i in range(500)]
    times = rng.sample(range(-(2**61), 2**61), len(keys))
    return [
        (key, time, rng.choice([None, *range(9)]), rng.random() < 0.04)
        for key, time in zip(keys, times)
    ]


@pytest.fixture
def table(spark, rows):
    return make_table(
        spark, rows, "key string, time bigint, value int, counted boolean"
    )


@pytest.fixture
def fixed_partitions(spark):
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_only_hot_keys_are_split_and_slice_sizes_are_bounded(table):
    slice_sizes = to_tuples(
        find_slice_boundaries(table, ["key"], [F.col("time")])
        .number(table, "slice")
        .groupBy("key", "slice")
        .count()
    )
    assert max(count for _, _, count in slice_sizes) < 100
    assert len([key for key, _, _ in slice_sizes if key not in ("hot", None)]) == 90
    assert find_slice_boundaries(table, ["time"], [F.col("key")]) is None


@pytest.mark.parametrize("length", [1, 5, 120])
def test_rolling_aggregates_match_standard_window(table, length):
    aggregates = {"total": F.sum("value"), "n": F.count("*")}
    window = Window.partitionBy("key").orderBy("time").rowsBetween(-length, -1)
    assert_same_rows(
        windows.with_rolling_aggregates(
            table, ["key"], [F.col("time")], length, aggregates
        ),
        table.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        ),
    )


def test_rolling_aggregates_include_only_history_rows(table, rows):
    def get_oldest_time_in_window(key, time):
        preceding_times = sorted(
            row[1] for row in rows if row[3] and row[0] == key and row[1] < time
        )
        return min(preceding_times[-3:], default=None)

    actual_df = windows.with_rolling_aggregates(
        table, ["key"], [F.col("time")], 3, {"oldest": F.min("time")}, F.col("counted")
    )
    assert_same_rows(
        actual_df, [(*row, get_oldest_time_in_window(*row[:2])) for row in rows]
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_standard_window(table, by):
    window = (
        Window.partitionBy(*by)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        windows.with_exclusive_running_totals(
            table, by, [F.col("time")], {"total": F.col("value")}
        ),
        table.withColumn("total", F.coalesce(F.sum("value").over(window), F.lit(0))),
    )


def test_medians_are_exact_for_edge_case_distributions(spark):
    rng = random.Random(2)
    distributions = [
        [1.0, 2.0, 4.0, 5.0],
        [7.0],
        [3.0, float("inf"), float("-inf")],
        [rng.gauss(0, 1) for _ in range(999)],
        [1 + rng.random() * 1e-13 for _ in range(900)] + [1.001, 1e300, -1e300],
        [-1.7e308] * 200 + [1.7e308] * 200,
        [0.0] * 300 + [-0.0] * 300 + [5e-324],
        [1.4] * 500 + [1.4000000000000001] * 500,
        [-1 - 2.0**-power for power in range(50) for _ in range(70)],
    ]
    stacked_rows = [
        (position, value)
        for position, values in enumerate(distributions)
        for value in [*values, None]
    ]
    actual_df = ranks.medians(
        make_table(spark, stacked_rows, "position int, value double")
    )
    expected = [
        (position, len(values), statistics.median(values))
        for position, values in enumerate(distributions)
    ]
    assert sorted(to_tuples(actual_df)) == expected


def test_ranks_distinguish_ids_that_are_equal_as_doubles(spark):
    ids_df = make_table(
        spark,
        [(0, 2**62 + offset) for offset in range(500)],
        "position int, value bigint",
    )
    assert to_tuples(
        ranks.values_at_ranks(ids_df, (), "123", "124").select("low", "high")
    ) == [(2**62 + 122, 2**62 + 123)]


def test_grouped_medians_handle_large_and_small_groups(table):
    keyed_df = table.filter("key IS NOT NULL")
    assert_same_rows(
        fit_medians(keyed_df, ["value"], ["key"]).table,
        keyed_df.groupBy("key").agg(F.median("value")),
    )


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_large_lookup_distributes_hot_keys_and_matches_standard_join(spark, table, how):
    lookup_df = make_table(
        spark, [("hot", 1), ("k3", 2), ("unused", 3)], "key string, number int"
    )
    joined_df = Lookup.of(lookup_df, ["key"]).attach(table, how)
    assert_same_rows(joined_df, table.join(lookup_df, "key", how))
    assert (
        max(
            count
            for _, count in to_tuples(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 400
    )
