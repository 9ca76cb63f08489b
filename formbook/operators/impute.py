"""Impute nulls in numeric columns with values fitted on the whole table or a subset of its rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.lookup import Lookup
from formbook.operators.ranks import medians, stack_columns, unstack_columns
from formbook.settings import MAX_MEDIAN_ROWS


def fit_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), prefix: str = "fill_"
) -> Lookup:
    """Compute each column's exact median per group, named `prefix` + column; null if there are no values."""
    output_cols = [prefix + name for name in columns]

    def compute_distributed_medians(input_df: DataFrame) -> DataFrame:
        return unstack_columns(
            medians(stack_columns(input_df, columns, by), by), "median", output_cols, by
        )

    def compute_in_memory_medians(input_df: DataFrame) -> DataFrame:
        return (
            input_df.repartition(*by)
            .groupBy(*by)
            .agg(*map(F.median, columns))
            .toDF(*by, *output_cols)
        )

    if not by:
        return Lookup.compute(compute_distributed_medians(df), by)
    # Binning barely reduces a small group, so groups that fit in one task use Spark's built-in median.
    df = df.select(*by, *columns)
    sizes = df.groupBy(*by).count()
    large_groups = Lookup.compute(
        sizes.filter(F.col("count") > MAX_MEDIAN_ROWS.read(df.sparkSession)).drop(
            "count"
        ),
        by,
    )
    if large_groups.table.isEmpty():
        return Lookup.compute(compute_in_memory_medians(df), by)
    small_group_medians = compute_in_memory_medians(
        large_groups.attach(df, "left_anti")
    )
    return Lookup.compute(
        small_group_medians.union(
            compute_distributed_medians(large_groups.attach(df, "inner"))
        ),
        by,
    )


def fit_means(df: DataFrame, columns: Sequence[str]) -> Lookup:
    """Compute the mean of each column as a lookup for `fill_nulls`."""
    return Lookup.compute(
        df.selectExpr(*[f"avg(`{name}`) AS `fill_{name}`" for name in columns]), ()
    )


def fill_nulls(
    df: DataFrame, fill_values: Lookup, default: float | None = None
) -> DataFrame:
    """Impute nulls in each column that has a ``fill_`` value, falling back to `default` if that is also null."""
    fill_cols = [
        name for name in fill_values.table.columns if name not in fill_values.on
    ]
    default_sql = "NULL" if default is None else f"double({default})"
    target_cols = [name.removeprefix("fill_") for name in fill_cols]
    imputed_cols = {
        name: F.expr(f"coalesce(double(`{name}`), `fill_{name}`, {default_sql})")
        for name in target_cols
    }
    return fill_values.attach(df).withColumns(imputed_cols).drop(*fill_cols)


def fill_with_medians(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    learn_on: Column | None = None,
    default: float | None = None,
) -> DataFrame:
    """Impute each column with its median, fitted on the rows that satisfy `learn_on` (all rows by default)."""
    if not columns:
        return df
    train_df = df if learn_on is None else df.filter(learn_on)
    return fill_nulls(df, fit_medians(train_df, columns, by), default)


def find_columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that contain nulls. This single cheap scan avoids computing medians for the rest."""
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *[f"count(`{name}`)" for name in columns]
    ).first()
    return [name for name, count in zip(columns, non_null_counts) if count < row_count]
