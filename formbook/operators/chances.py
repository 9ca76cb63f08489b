"""Repair the scraped home, away and draw percentages, and convert them to probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formbook.errors import InputError
from formbook.functions.headers import chance_rule
from formbook.functions.text import column, column_as_double, percent_number
from formbook.operators.lookup import Lookup
from formbook.schema import CHANCE_OUTCOMES, SIDES

# Default for rows where all three percentages are missing.
UNIFORM_CHANCES = {"home": 33.33, "away": 33.33, "draw": 33.34}
SUM_TOLERANCE = 1e-6
# A chances column whose maximum exceeds this holds percentages, not fractions.
MAX_FRACTION = 1.5

BEFORE_COLUMNS = tuple(f"before_{outcome}" for outcome in CHANCE_OUTCOMES)
AFTER_COLUMNS = tuple(f"after_{outcome}" for outcome in CHANCE_OUTCOMES)
REPAIR_REASONS = (
    "all_missing",
    "one_missing_filled",
    "scale_overflow",
    "scaled",
    "two_missing_overflow",
    "two_missing_split",
)


def find_chance_columns(df: DataFrame) -> dict[str, str]:
    """Find the home, away and optional draw percentage columns, matching names case-insensitively."""
    chance_columns = {
        outcome: name
        for outcome in CHANCE_OUTCOMES
        if (name := chance_rule(outcome).find(df.columns))
    }
    missing = [f"chances_{side}" for side in SIDES if side not in chance_columns]
    if missing:
        raise InputError(
            f"no column for {' and '.join(missing)} among {', '.join(df.columns)}"
        )
    return chance_columns


def with_repairs(df: DataFrame) -> DataFrame:
    """Add the parsed percentages (``before_*``), repaired ones that sum to 100 (``after_*``) and the ``reason``.

    The remainder up to 100 is split equally among the missing values. If the non-null values exceed 100, or none
    is missing, the non-null values are rescaled. The reason is null for a row that needs no repair.
    """
    chance_columns = find_chance_columns(df)
    chances = F.struct(
        *[
            _parse_chance(df, chance_columns.get(outcome)).alias(f"before_{outcome}")
            for outcome in CHANCE_OUTCOMES
        ]
    )
    # The inline generator ensures each value is parsed once. A filter on plain columns would reparse it per reference.
    parsed = df.select("*", F.inline(F.array(chances)))
    with_totals = parsed.withColumns(
        {
            "_missing": F.expr(
                " + ".join(f"int({name} IS NULL)" for name in BEFORE_COLUMNS)
            ),
            "_total": F.expr(
                " + ".join(f"coalesce({name}, 0)" for name in BEFORE_COLUMNS)
            ),
        }
    )
    n_missing = F.col("_missing")
    total = F.col("_total")
    exceeds_100 = total > 100
    reason = (
        F.when(n_missing == 3, "all_missing")
        .when(
            n_missing == 2,
            F.when(exceeds_100, "two_missing_overflow").otherwise("two_missing_split"),
        )
        .when(
            n_missing == 1,
            F.when(exceeds_100, "scale_overflow").otherwise("one_missing_filled"),
        )
        .when(F.abs(total - 100) > SUM_TOLERANCE, "scaled")
    )
    repaired = {
        f"after_{outcome}": _repaired_chance(outcome) for outcome in CHANCE_OUTCOMES
    }
    return (
        with_totals.withColumn("reason", reason)
        .withColumns(repaired)
        .drop("_missing", "_total")
    )


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Overwrite the chances columns with the values from `with_repairs`, rounded half to even to two decimals."""
    chance_columns = find_chance_columns(repairs)
    rounded = {
        chance_columns.get(outcome, f"chances_{outcome}"): F.expr(
            f"rint(after_{outcome} * 100) / 100"
        )
        for outcome in CHANCE_OUTCOMES
    }
    return repairs.withColumns(rounded).drop(*BEFORE_COLUMNS, *AFTER_COLUMNS)


def repair_reason_label() -> Column:
    """Return the repair reason, or ``unchanged`` for rows that needed no repair."""
    return F.coalesce("reason", F.lit("unchanged")).alias("reason")


def count_repairs(repairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows and the values that were null before the repair, per group and reason."""
    null_counts = [
        F.expr(f"count_if(before_{outcome} IS NULL) AS missing_{outcome}")
        for outcome in CHANCE_OUTCOMES
    ]
    return repairs.groupBy(*by, repair_reason_label()).agg(
        F.count("*").alias("n_rows"), *null_counts
    )


def preview_repairs(repairs: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the first `rows_per_file` repaired rows of each source file, with their row number in ``place``.

    Spark applies the limit in every input task before the shuffle, so a very large file doesn't cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy("source_file").orderBy("line_no")
    )
    return (
        repairs.filter("reason IS NOT NULL")
        .withColumn("place", row_number)
        .filter(F.col("place") <= rows_per_file)
    )


def infer_units(matches: DataFrame, by: Sequence[str] = ()) -> Lookup:
    """Infer whether the chances are percentages or fractions from their maximum, per group and side."""
    percent_flags = [
        F.expr(f"max(chances_{side}) > {MAX_FRACTION} AS _percent_{side}")
        for side in SIDES
    ]
    return Lookup.compute(matches.groupBy(*by).agg(*percent_flags), by)


def with_side_probability(sides: DataFrame, units: Lookup) -> DataFrame:
    """Add ``chance_prob`` to per-side rows by converting their ``chances`` to a probability."""
    probability = F.expr(
        "chances / if(if(is_home = 1, _percent_home, _percent_away), 100, 1)"
    )
    return (
        units.attach(sides)
        .withColumn("chance_prob", probability)
        .drop("_percent_home", "_percent_away")
    )


def with_probabilities(
    matches: DataFrame,
    by: Sequence[str] = (),
    learn_on: Column | None = None,
    units: Lookup | None = None,
) -> DataFrame:
    """Add ``home_prob`` and ``away_prob`` from numeric chances, and ``draw_prob`` as the remainder clamped to [0, 1].

    If `units` is not given, it is inferred per group from the rows that satisfy `learn_on`.
    """
    units = units or infer_units(
        matches if learn_on is None else matches.filter(learn_on), by
    )
    side_probabilities = {
        f"{side}_prob": F.expr(f"chances_{side} / if(_percent_{side}, 100, 1)")
        for side in SIDES
    }
    remainder = F.expr("1 - home_prob - away_prob")
    return (
        units.attach(matches)
        .withColumns(side_probabilities)
        .withColumn(
            "draw_prob",
            F.when(remainder < 0, 0.0).when(remainder > 1, 1.0).otherwise(remainder),
        )
        .drop("_percent_home", "_percent_away")
    )


def _parse_chance(df: DataFrame, column_name: str | None) -> Column:
    if column_name is None:
        return F.lit(None).cast("double")
    if isinstance(df.schema[column_name].dataType, StringType):
        return percent_number(column(column_name))
    return column_as_double(df, column_name)


def _repaired_chance(outcome: str) -> Column:
    return F.expr(f"""
        CASE
            WHEN reason IS NULL THEN before_{outcome}
            WHEN reason = 'all_missing' THEN double({UNIFORM_CHANCES[outcome]})
            WHEN reason = 'two_missing_overflow' THEN nvl2(before_{outcome}, 100, 0)
            WHEN reason IN ('scaled', 'scale_overflow')
                THEN coalesce(before_{outcome} * try_divide(100, _total), 0)
            ELSE coalesce(before_{outcome}, (100 - _total) / _missing)
        END
        """)
