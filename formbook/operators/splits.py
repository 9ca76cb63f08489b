"""Split matches into training, validation and test sets, chronologically or at random."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.impute import find_columns_with_nulls, fill_with_medians
from formbook.operators.lookup import Lookup
from formbook.operators.ranks import stack_columns, unstack_columns, values_at_ranks
from formbook.operators.windows import with_row_index
from formbook.schema import RESULTS, TEST, TRAIN, VAL

# Cumulative fractions of all matches at which the training set and the validation set end.
SPLIT_ENDS = (0.70, 0.85)
SEED = 42


def is_train_split() -> Column:
    return F.col("split") == TRAIN


def split_by_time(matches_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``split``, assigning each group's matches to train, val and test in chronological order."""
    return apply_split_boundaries(matches_df, find_split_boundaries(matches_df, by))


def find_split_boundaries(
    matches_df: DataFrame,
    by: Sequence[str] = (),
    ends: tuple[float, float] = SPLIT_ENDS,
) -> Lookup:
    """Find the last train and val match IDs: those at rank floor(n * end) among a group's n unique IDs.

    Only these two order statistics are computed, so the table is neither sorted nor shuffled.
    """
    rank_expr = (
        f"floor(n_values * if(position = 0, double({ends[0]}), double({ends[1]})))"
    )
    last_ids_df = values_at_ranks(
        stack_columns(matches_df, ["match_id"] * len(ends), by),
        by,
        rank_expr,
        rank_expr,
    )
    return Lookup.compute(
        unstack_columns(last_ids_df, "low", ["last_train", "last_val"], by), by
    )


def estimate_split_boundaries(
    matches_df: DataFrame, ends: tuple[float, float] = SPLIT_ENDS, accuracy: int = 2000
) -> Lookup:
    """Approximate `find_split_boundaries` in a single pass, with split fractions accurate to 1 / `accuracy`."""
    last_ids_df = matches_df.agg(
        F.percentile_approx("match_id", list(ends), accuracy).alias("ids")
    )
    estimate = Lookup.compute(
        last_ids_df.selectExpr("ids[0] AS last_train", "ids[1] AS last_val"), ()
    )
    # The quantile sketch uses doubles, which cannot represent every ID beyond 2**53.
    exceeds_precision = any(
        abs(last_id or 0) >= 2**53 for last_id in estimate.table.first()
    )
    return (
        find_split_boundaries(matches_df, ends=ends) if exceeds_precision else estimate
    )


def apply_split_boundaries(matches_df: DataFrame, ends: Lookup) -> DataFrame:
    """Add the ``split`` that each ``match_id`` falls in."""
    split = _split_name(F.col("match_id"), F.col("last_train"), F.col("last_val"))
    return (
        ends.attach(matches_df)
        .withColumn("split", split)
        .drop("last_train", "last_val")
    )


def with_ordinal_and_split(
    matches_df: DataFrame, ends: tuple[float, float] = SPLIT_ENDS
) -> DataFrame:
    """Add each match's 1-based chronological ``ordinal`` and the ``split`` that it falls in."""
    n_matches = matches_df.count()
    indexed_df = with_row_index(matches_df, "ordinal", [F.col("match_id")])
    ordinal = F.col("ordinal") + 1
    last_train, last_val = (F.lit(int(n_matches * end)) for end in ends)
    return indexed_df.withColumns(
        {"ordinal": ordinal, "split": _split_name(ordinal, last_train, last_val)}
    )


def impute_from_train(
    matches_df: DataFrame, window_size: int = 5, strategy: str = "median"
) -> DataFrame:
    """Impute the remaining nulls in a split feature table, using only training data to avoid leakage.

    Matches-played counts are filled with 0. Shrunk form is filled with its training median, or 0 if there is
    none, unless `strategy` is ``zero`` or ``none``.
    """
    shrunk_cols = [
        name for name in matches_df.columns if name.endswith(f"_shr{window_size}")
    ]
    played_cols = [
        name
        for name in matches_df.columns
        if name.endswith(f"matches_played_roll{window_size}")
    ]
    if strategy == "median":
        matches_df = fill_with_medians(
            matches_df,
            find_columns_with_nulls(matches_df, shrunk_cols),
            learn_on=is_train_split(),
            default=0.0,
        )
    return matches_df.fillna(
        0, played_cols + shrunk_cols if strategy == "zero" else played_cols
    )


def with_holdout(
    labelled_df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``split``: test for a random `test_fraction` of each class, to the nearest row, else train."""
    # A match is held out whenever it increments the rounded test count, so class sizes need not be known.
    class_rank = F.col("_drawn")
    is_holdout = F.floor((class_rank + 1) * test_fraction + 0.5) > F.floor(
        class_rank * test_fraction + 0.5
    )
    split = F.when(is_holdout, TEST).otherwise(TRAIN)
    return (
        _with_random_class_rank(labelled_df, seed)
        .withColumn("split", split)
        .drop("_drawn")
    )


def with_folds(labelled_df: DataFrame, n_folds: int = 4, seed: int = SEED) -> DataFrame:
    """Add a random 0-based ``fold``, stratified by result; fold sizes within a class differ by at most one."""
    fold = (F.col("_drawn") % n_folds).cast("int")
    return (
        _with_random_class_rank(labelled_df, seed)
        .withColumn("fold", fold)
        .drop("_drawn")
    )


def stratified_sample(
    labelled_df: DataFrame, max_rows: int, seed: int = SEED
) -> DataFrame:
    """Randomly sample at most `max_rows` matches, preserving the proportion of each result."""
    class_counts = count_results(labelled_df).table.first().class_rows
    if sum(class_counts) <= max_rows:
        return labelled_df
    quotas = F.lit([n_rows * max_rows // sum(class_counts) for n_rows in class_counts])
    return (
        _with_random_class_rank(labelled_df, seed)
        .filter(F.col("_drawn") < F.get(quotas, "result"))
        .drop("_drawn")
    )


def count_results(labelled_df: DataFrame, by: Sequence[str] = ()) -> Lookup:
    """Count each group's matches per class, as a ``class_rows`` array indexed by result."""
    counts_sql = ", ".join(f"count_if(result = {result})" for result in RESULTS)
    return Lookup.compute(
        labelled_df.groupBy(*by).agg(F.expr(f"array({counts_sql}) AS class_rows")), by
    )


def with_balanced_weights(
    labelled_df: DataFrame, class_counts: Lookup | None = None
) -> DataFrame:
    """Add a balanced class ``weight``: every class present has the same total, and weights sum to the row count."""
    class_counts = class_counts or count_results(labelled_df)
    total_rows_sql = " + ".join(f"class_rows[{result}]" for result in RESULTS)
    weight = F.expr(
        f"({total_rows_sql}) / (size(array_remove(class_rows, 0L)) * class_rows[result])"
    )
    return (
        class_counts.attach(labelled_df).withColumn("weight", weight).drop("class_rows")
    )


def _with_random_class_rank(labelled_df: DataFrame, seed: int) -> DataFrame:
    """Rank matches within each class by a hash of their ID, which is pseudorandom but independent of input order."""
    sort_keys = [F.xxhash64("match_id", F.lit(seed)), F.col("match_id")]
    return with_row_index(labelled_df, "_drawn", sort_keys, by=["result"])


def _split_name(sort_key: Column, last_train: Column, last_val: Column) -> Column:
    return (
        F.when(sort_key <= last_train, TRAIN)
        .when(sort_key <= last_val, VAL)
        .otherwise(TEST)
    )
