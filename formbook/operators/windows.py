"""Ordered window operations that stay parallel on skewed data.

A standard window sorts each group in a single task. Here, each hot key's rows are range-partitioned into
slices, and each slice receives only what it needs from earlier slices: their trailing rows or their totals.
Results match those of a standard window. Sort order is always ascending with nulls first.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formbook.operators.skew import find_slice_boundaries


def with_window_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns that `build_columns` defines over each group's ordered window.

    The expressions may read at most `lookback` preceding rows and no following rows.
    """
    sliced_df = _overlapping_slices(df, by, order_by, lookback, among=F.lit(True))
    window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    return _drop_overlap_rows(sliced_df.withColumns(dict(build_columns(window))))


def with_rolling_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    window_size: int,
    aggregates: Mapping[str, Column],
    among: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add each aggregate over the preceding `window_size` rows in the group, excluding the current row.

    If `among` is set, only rows matching that condition are aggregated, but every row still gets a result,
    like an as-of join. All aggregates, including counts, are then null if no preceding row matches.
    Pass `n_rows` to avoid an extra pass to count the input rows.
    """
    if among is None:
        rolling_window = (
            Window.partitionBy(*by, "_slice")
            .orderBy(*order_by)
            .rowsBetween(-window_size, -1)
        )
        sliced_df = _overlapping_slices(
            df, by, order_by, window_size, F.lit(True), n_rows
        )
        return _drop_overlap_rows(
            sliced_df.withColumns(_apply_window(aggregates, rolling_window))
        )
    inclusive_window = (
        Window.partitionBy(*by, "_slice", among)
        .orderBy(*order_by)
        .rowsBetween(1 - window_size, 0)
    )
    preceding_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregated_df = (
        _overlapping_slices(df, by, order_by, window_size, among, n_rows)
        .repartition(*by, "_slice")
        .withColumn(
            "_after",
            F.when(among, _struct(_apply_window(aggregates, inclusive_window))),
        )
        .withColumn(
            "_before", F.last("_after", ignorenulls=True).over(preceding_window)
        )
    )
    return (
        _drop_overlap_rows(aggregated_df)
        .select("*", "_before.*")
        .drop("_after", "_before")
    )


def with_exclusive_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running total of each value over all preceding rows in the group, or 0 for the first row."""
    slices = find_slice_boundaries(df, by, order_by)
    if slices is None:
        return df.withColumns(
            _exclusive_running_totals(
                values, Window.partitionBy(*by).orderBy(*order_by)
            )
        )

    slice_key = F.struct(*by, "_slice")
    slice_totals = {name: F.col(name) for name in values}
    # There is one row per slice of a hot key, so the slice limit bounds the broadcast size.
    offsets = (
        slices.number(df.filter(slices.is_hot), "_slice")
        .groupBy(*by, "_slice")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .withColumns(
            _exclusive_running_totals(
                slice_totals, Window.partitionBy(*by).orderBy("_slice")
            )
        )
        .select(slice_key.alias("_slice_key"), F.struct(*values).alias("_offset"))
    )
    return (
        slices.number(df, "_slice")
        .withColumns(
            _exclusive_running_totals(
                values, Window.partitionBy(*by, "_slice").orderBy(*order_by)
            )
        )
        .withColumn("_slice_key", slice_key)
        .join(F.broadcast(offsets), "_slice_key", "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_offset.{name}", F.lit(0))
                for name in values
            }
        )
        .drop("_slice", "_slice_key", "_offset")
    )


def with_row_index(
    df: DataFrame, name: str, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive zero-based row index per group, or over the whole table if `by` is empty."""
    return with_exclusive_running_totals(df, by, order_by, {name: F.lit(1)})


def _overlapping_slices(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    lookback: int,
    among: Column,
    n_rows: int | None = None,
) -> DataFrame:
    """Assign each row a ``_slice``, and copy into each slice the preceding `lookback` rows that match `among`."""
    slices = find_slice_boundaries(df, by, order_by, n_rows)
    if slices is None:
        return df.withColumns({"_slice": F.lit(0), "_lent": F.lit(False)})

    descending_window = Window.partitionBy(*by, "_slice").orderBy(
        *[key.desc() for key in order_by]
    )
    trailing_rows = (
        slices.number(df.filter(slices.is_hot & among), "_slice")
        .withColumn("_from_end", F.row_number().over(descending_window))
        .filter(F.col("_from_end") <= lookback)
    )
    # A row stays in the window for the next `lookback` matching rows, which may span several small slices.
    last_needed_slice = F.lead("_slice", lookback).over(
        Window.partitionBy(*by).orderBy(*order_by)
    )
    overlap_rows = (
        slices.last_number(trailing_rows, "_until")
        .withColumn("_until", F.coalesce(last_needed_slice, "_until"))
        .filter("_until > _slice")
        .withColumn("_slice", F.expr("explode(sequence(_slice + 1, _until))"))
        .withColumn("_lent", F.lit(True))
        .drop("_from_end", "_until")
    )
    return (
        slices.number(df, "_slice")
        .withColumn("_lent", F.lit(False))
        .unionByName(overlap_rows)
    )


def _drop_overlap_rows(sliced_df: DataFrame) -> DataFrame:
    return sliced_df.filter("NOT _lent").drop("_slice", "_lent")


def _apply_window(
    aggregates: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    return {name: aggregate.over(window) for name, aggregate in aggregates.items()}


def _struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _exclusive_running_totals(
    values: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
        for name, value in values.items()
    }
