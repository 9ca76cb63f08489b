"""Cast and profile scraped rows, whose raw values are all strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.text import numeric_key, stat_number, text_key
from formbook.operators.ranks import medians, map_positions_to_names, stack_columns
from formbook.runtime import materialize
from formbook.schema import STAT_COLUMNS

# HyperLogLog sketches with 2**14 registers estimate distinct counts with about 0.8% relative error.
SKETCH_BITS = 14


def cast_numeric_columns(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Cast the ID and stats to numbers, counting non-null stats that fail to parse as ``unreadable``."""
    non_null_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in STAT_COLUMNS)
    typed_df = df.select(
        *keep,
        numeric_key("match_id").alias("match_id"),
        *[stat_number(name).alias(name) for name in STAT_COLUMNS],
        F.expr(f"{non_null_count_sql} AS _texts"),
    )
    return typed_df.withColumn(
        "unreadable", F.expr(f"_texts - ({non_null_count_sql})")
    ).drop("_texts")


def profile_columns(df: DataFrame, columns: Sequence[str] = STAT_COLUMNS) -> DataFrame:
    """Compute each string column's null and unparseable counts, and its numeric range, mean and exact median."""
    # Stats have low cardinality, so count the raw values first and parse each distinct string once.
    raw_counts = stack_columns(df, columns).groupBy("position", "value").count()
    value_counts = materialize(
        raw_counts.select(
            "position",
            "count",
            F.isnull("value").alias("is_null"),
            stat_number("value").alias("value"),
        )
        .groupBy("position", "is_null", "value")
        .agg(F.sum("count").alias("copies"))
    )
    summary = value_counts.groupBy("position").agg(
        F.expr("sum(copies) FILTER (WHERE is_null) AS n_null"),
        F.expr(
            "sum(copies) FILTER (WHERE NOT is_null AND value IS NULL) AS n_unreadable"
        ),
        F.expr("sum(copies) FILTER (WHERE value IS NOT NULL) AS n_numbers"),
        F.count("value").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.expr(
            "sum(value * copies) / sum(copies) FILTER (WHERE value IS NOT NULL) AS mean_value"
        ),
    )
    medians_df = medians(value_counts, copies="copies").selectExpr(
        "position", "median AS median_value"
    )
    profile = map_positions_to_names(
        summary.join(medians_df, "position", "left"), "column_name", columns
    )
    return profile.fillna(0, ["n_null", "n_unreadable", "n_numbers", "n_distinct"])


def monthly_distinct_estimates(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct matches and teams per ``scrape_month``, plus an ``all`` total row.

    The total row merges the monthly sketches, so the table is scanned only once.
    """
    monthly = materialize(
        df.groupBy(
            F.trunc(F.col("scraped_at").cast("date"), "month").alias("month")
        ).agg(
            F.count("*").alias("n_rows"),
            _sketch(text_key("match_id")).alias("matches"),
            F.hll_union(
                _sketch(F.col("teams_home")), _sketch(F.col("teams_away"))
            ).alias("teams"),
        )
    )
    overall = monthly.selectExpr(
        "'all'",
        "coalesce(sum(n_rows), 0)",
        "hll_union_agg(matches)",
        "hll_union_agg(teams)",
    )
    return (
        monthly.withColumn("month", F.date_format("month", "yyyy-MM"))
        .union(overall)
        .selectExpr(
            "month AS scrape_month",
            "n_rows",
            "hll_sketch_estimate(matches) AS n_matches",
            "hll_sketch_estimate(teams) AS n_teams",
        )
    )


def _sketch(string_col: Column) -> Column:
    """Build a HyperLogLog sketch of a string column. Values are hashed first because sketches skip empty strings."""
    return F.hll_sketch_agg(
        F.when(string_col.isNotNull(), F.xxhash64(string_col)), SKETCH_BITS
    )
