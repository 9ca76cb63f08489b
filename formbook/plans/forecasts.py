"""Queries that evaluate external forecasters and the baselines that any model should beat."""

from pyspark.sql import DataFrame, SparkSession

from formbook.operators import forecasts, metrics
from formbook.sources.tables import read_table


def forecast_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join forecasts to actual results, keeping forecasts whose match has no result."""
    return _load_forecasts_with_results(spark, data_dir).select(
        "forecast_id", "match_id", "forecaster", "predicted", "result", "correct"
    )


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's confusion matrix of actual versus predicted results."""
    return metrics.confusion_rows(
        metrics.confusion_counts(
            _load_scored_forecasts(spark, data_dir), ["forecaster"]
        ),
        ["forecaster"],
    )


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per forecaster and class, with macro and weighted averages."""
    return metrics.class_report(
        metrics.confusion_counts(
            _load_scored_forecasts(spark, data_dir), ["forecaster"]
        ),
        ["forecaster"],
    )


def forecaster_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forecasters within each season by macro F1, which also rewards correctly predicting draws."""
    return forecasts.rank_forecasters_by_season(_load_scored_forecasts(spark, data_dir))


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two baselines per split: the majority training class, and the side with more recent wins."""
    return forecasts.evaluate_baseline_rules(
        read_table(spark, data_dir, "match_archive")
    )


def _load_forecasts_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load forecasts, deduplicate redelivered rows and join each forecast to its match result."""
    forecasts_df = read_table(spark, data_dir, "forecasts").select(
        "forecast_id", "match_id", "forecaster", "predicted"
    )
    results_lookup = forecasts.build_results_lookup(
        read_table(spark, data_dir, "match_archive")
    )
    return forecasts.with_results(
        forecasts_df.distinct(), results_lookup.expecting(forecasts_df)
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_forecasts_with_results(spark, data_dir).filter("correct IS NOT NULL")
