"""Exact medians and other order statistics, without sorting the table or collecting a group in one task.

Spark's ``median`` holds all distinct values of a group in the memory of one task. Here each pass builds
a histogram, using map-side aggregation, and keeps the bounds of the bin containing the target rank.
Values outside those bounds are then clamped to them, which leaves the result unchanged. Once few candidates
remain, each distinct value gets its own bin. Two passes handle millions of rows, and each additional pass
multiplies that by about `BINS`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.lookup import Lookup
from formbook.runtime import materialize_in_memory, single_row
from formbook.settings import MAX_GROUP_ROWS

BINS = 4096

# The first pass uses log-scale bins, which need no statistics: 64 per power of two, on either side of zero.
_MAGNITUDE = (
    "coalesce(signum(value) * floor(64 * log2(abs(double(value))) + 100000), 0)"
)


def stack_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of the `by` columns, the column's ``position`` in `columns`, and its ``value``."""
    return df.select(*by, F.posexplode(F.array(*columns)).alias("position", "value"))


def unstack_columns(
    stacked_df: DataFrame, value_col: str, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot `value_col` to one row per group, naming each column by its ``position`` in `names`."""
    agg_exprs = [
        f"max(if(position = {index}, {value_col}, NULL)) AS `{name}`"
        for index, name in enumerate(names)
    ]
    return stacked_df.groupBy(*by).agg(*map(F.expr, agg_exprs))


def map_positions_to_names(
    stacked_df: DataFrame, output_col: str, names: Sequence[str]
) -> DataFrame:
    """Replace ``position`` with the name at that index of `names`; unmatched names get a row of nulls."""
    names_df = single_row(
        stacked_df.sparkSession,
        F.posexplode(F.lit(list(names))).alias("position", output_col),
    )
    return names_df.join(stacked_df, "position", "left").drop("position")


def medians(
    stacked_df: DataFrame, by: Sequence[str] = (), copies: str = "1"
) -> DataFrame:
    """Compute ``n_values`` and the exact ``median`` for each group and position that has non-null values.

    For an even count, the two middle values are averaged. `copies` may name a column of frequency weights.
    """
    middle_values_df = values_at_ranks(
        stacked_df, by, "(n_values + 1) DIV 2", "n_values DIV 2 + 1", copies
    )
    return middle_values_df.select(
        *by, "position", "n_values", F.expr("low / 2 + high / 2 AS median")
    )


def approx_medians(stacked_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate `medians` in a single pass, with a rank error of at most ``n_values`` / `accuracy`."""
    estimate = F.percentile_approx("value", 0.5, accuracy)
    return stacked_df.groupBy("position").agg(
        F.count("value").alias("n_values"), estimate.alias("median")
    )


def values_at_ranks(
    stacked_df: DataFrame,
    by: Sequence[str],
    low_rank: str,
    high_rank: str,
    copies: str = "1",
) -> DataFrame:
    """Return the values ``low`` and ``high`` at two equal or adjacent ranks, per group and position.

    Ranks are 1-based, ignore nulls, and are given as SQL expressions over ``n_values`` and ``position``.
    """
    keys = [*by, "position"]
    max_group_rows = MAX_GROUP_ROWS.read(stacked_df.sparkSession)
    values_df = stacked_df.filter("value IS NOT NULL")
    refined_bin_expr = (
        f"if(undecided <= {max_group_rows}, value,"
        f" width_bucket(try_subtract(value, low), 0, try_subtract(high, low), {BINS}))"
    )

    bounds_df = _narrow_rank_bounds(
        values_df, keys, _MAGNITUDE, low_rank, high_rank, copies
    )
    while True:
        # Without grouping keys there is one row of bounds per stacked column, regardless of table size.
        lookup = (
            Lookup.compute(bounds_df, keys)
            if by
            else Lookup(materialize_in_memory(bounds_df), tuple(keys), is_small=True)
        )
        clamped_df = lookup.attach(values_df, "inner").withColumn(
            "value", F.expr("least(greatest(value, low), high)")
        )
        bounds_df = _narrow_rank_bounds(
            clamped_df, keys, refined_bin_expr, low_rank, high_rank, copies
        )
        if lookup.table.filter(f"undecided > {max_group_rows}").isEmpty():
            return bounds_df.drop("undecided")


def _narrow_rank_bounds(
    values_df: DataFrame,
    keys: Sequence[str],
    bin_expr: str,
    low_rank: str,
    high_rank: str,
    copies: str,
) -> DataFrame:
    """Return the tightest histogram bounds around both ranks, and the count of ``undecided`` rows within them."""
    partition_clause = "PARTITION BY " + ", ".join(f"`{key}`" for key in keys)
    histogram_df = (
        values_df.groupBy(*keys, F.expr(f"{bin_expr} AS bin"))
        .agg(
            F.expr(f"sum({copies}) AS n"),
            F.min("value").alias("bottom"),
            F.max("value").alias("top"),
        )
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause} ORDER BY bottom ROWS UNBOUNDED PRECEDING) AS last_rank",
            f"sum(n) OVER ({partition_clause}) AS n_values",
        )
    )
    # Ranks in two different bins are the maximum of one and the minimum of the next, so both are resolved.
    return (
        histogram_df.filter(f"last_rank >= {low_rank} AND last_rank - n < {high_rank}")
        .groupBy(*keys, "n_values")
        .agg(
            F.expr("if(count(*) = 1, min(bottom), min(top)) AS low"),
            F.expr("if(count(*) = 1, max(top), max(bottom)) AS high"),
            F.expr(
                "if(count(*) = 1 AND min(bottom) < max(top), sum(n), 0) AS undecided"
            ),
        )
    )
