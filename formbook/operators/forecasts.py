"""Evaluate external forecasts and two baseline rules against actual match results."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.outcomes import match_result, result_from_score
from formbook.operators.lookup import Lookup
from formbook.operators.metrics import confusion_counts, with_scores
from formbook.operators.sides import pivot_sides, side_order, fill_missing_team_names
from formbook.operators.splits import is_train_split, split_by_time
from formbook.operators.windows import with_rolling_aggregates, with_row_index
from formbook.runtime import materialize_in_memory, materialize
from formbook.schema import RESULTS


def build_results_lookup(matches: DataFrame) -> Lookup:
    """Build a lookup from ``match_id`` to ``season`` and ``result`` for matches with a complete score."""
    results = matches.select("match_id", "season", match_result().alias("result"))
    return Lookup.of(results.filter("result IS NOT NULL"), ["match_id"])


def with_results(forecasts: DataFrame, results: Lookup) -> DataFrame:
    """Add the match result and a ``correct`` flag, which is null if the result is missing or the prediction invalid."""
    predicted = F.col("predicted")
    is_correct = F.when(predicted.isin(*RESULTS), predicted == F.col("result"))
    return results.attach(forecasts).withColumn("correct", is_correct)


def rank_forecasters_by_season(scored_forecasts: DataFrame) -> DataFrame:
    """Compute each forecaster's accuracy, macro F1 and rank by macro F1 (``place``) per season."""
    scores = materialize(
        with_scores(confusion_counts(scored_forecasts, ["season", "forecaster"]))
    )
    # Round so that floating-point summation order cannot break ties between equal scores.
    ranked = with_row_index(
        scores, "ahead", [-F.round("macro_f1", 9), F.col("forecaster")], by=["season"]
    )
    return ranked.selectExpr(
        "season",
        "forecaster",
        "n_rows AS scored",
        "accuracy",
        "macro_f1",
        "int(ahead + 1) AS place",
    )


def evaluate_baseline_rules(matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute the per-split accuracy of two baselines that any model should beat.

    ``majority`` always predicts the most frequent training result, and ``form`` predicts a win for the side
    with more wins in its last `window_size` matches.
    """
    labelled = split_by_time(matches).withColumn("result", match_result())
    sides = fill_missing_team_names(labelled, ["split", "result"])
    rolling_wins = with_rolling_aggregates(
        sides, ["team"], side_order(), window_size, {"wins": F.sum("win_flag")}
    )
    labelled_sides = rolling_wins.filter("result IS NOT NULL").fillna(0, ["wins"])
    pivoted = pivot_sides(labelled_sides, ["wins"], ["match_id", "split", "result"])
    form_prediction = result_from_score(F.col("home_wins"), F.col("away_wins")).alias(
        "form"
    )
    outcome_counts = materialize_in_memory(
        pivoted.groupBy("split", "result", form_prediction).count()
    )

    train_counts = Counter()
    for result, count in (
        outcome_counts.filter(is_train_split()).select("result", "count").collect()
    ):
        train_counts[result] += count
    predictions = outcome_counts.withColumn(
        "majority", F.lit(max(RESULTS, key=lambda result: train_counts[result]))
    )
    return (
        predictions.unpivot(
            ["split", "result", "count"], ["majority", "form"], "baseline", "predicted"
        )
        .groupBy("baseline", "split")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr("sum(if(predicted = result, count, 0)) AS hits"),
        )
        .withColumn("accuracy", F.expr("hits / n_rows"))
    )
