"""Tests for forests and boosted trees: holdout metrics, exact scoring, pruning, early stopping and persistence."""

from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from formbook.jobs.split import separate_splits
from formbook.models.data import TREE_FEATURES, TrainingData
from formbook.operators.splits import split_by_time
from formbook.operators.venue import VENUE_FEATURES
from formbook.plans import predictions
from formbook.schema import PROBABILITY_COLUMNS
from formbook.sources.output import Output
from tests.support import read_report

MODELS = ("softmax", "forest", "boosted")
# A random baseline has a macro recall of 1/3.
MIN_RECALL = 0.37


def macro_recall(pdf):
    return (pdf.result == pdf.predicted).groupby(pdf.result).mean().mean()


def assert_valid_predictions(pdf):
    probs = pdf[list(PROBABILITY_COLUMNS)].to_numpy()
    assert pdf.match_id.is_unique and (probs >= 0).all()
    assert probs.sum(axis=1) == pytest.approx(1)
    assert list(pdf.predicted) == list(probs.argmax(axis=1))


@pytest.fixture(scope="module")
def ensemble(spark, medium_dir, tmp_path_factory):
    output = Output(spark, str(tmp_path_factory.mktemp("baselines")))
    return (
        predictions.ensemble_predictions(spark, medium_dir, output.folder).toPandas(),
        output,
    )


@pytest.fixture(scope="module")
def puzzle(spark):
    """Synthetic data where two interacting features set 90% of labels. One feature is partly null, one all null."""
    x1, x2, partly_null_col, all_null_col, *_ = TREE_FEATURES
    df = spark.range(0, 1500, 1, 2).select(
        F.col("id").alias("match_id"),
        *[F.rand(seed * 100).alias(name) for seed, name in enumerate(TREE_FEATURES)],
    )
    label_expr = f"if(({x1} > 0.5) != ({x2} > 0.5), 0, if({x1} > 0.5, 2, 1))"
    column_exprs = {
        "result": F.expr(f"int(if(match_id % 10 = 0, match_id % 3, {label_expr}))"),
        partly_null_col: F.expr(f"if(match_id % 4 = 0, NULL, {partly_null_col})"),
        all_null_col: F.lit(None).cast("double"),
    }
    return TrainingData.of(
        separate_splits(split_by_time(df.withColumns(column_exprs))), TREE_FEATURES
    )


def test_ensemble_averages_three_models_and_beats_random_baseline(ensemble):
    pdf, _ = ensemble
    assert_valid_predictions(pdf)
    mean_probs = np.mean([np.stack(pdf[f"{name}_p"]) for name in MODELS], axis=0)
    assert pdf[list(PROBABILITY_COLUMNS)].to_numpy() == pytest.approx(mean_probs)
    assert macro_recall(pdf.query("split == 'test'")) > MIN_RECALL


def test_venue_forest_beats_random_baseline_with_strength_in_top_features(
    spark, medium_dir, output
):
    top_features = predictions.forest_top_importances(
        spark, medium_dir, output.folder
    ).toPandas()
    assert (
        list(top_features.place) == list(range(1, 11))
        and top_features.importance.is_monotonic_decreasing
    )
    assert "strength_diff" in set(top_features.feature) <= set(VENUE_FEATURES)
    assert 10 / 26 <= top_features.importance.sum() <= 1
    assert not Path(output.path("predictions")).exists()

    pdf = predictions.venue_forest(spark, medium_dir, output.folder).toPandas()
    assert_valid_predictions(pdf)
    assert len(pdf) == spark.read.parquet(output.path("prepared/matches")).count()
    assert macro_recall(pdf.query("split == 'test'")) > MIN_RECALL
    assert read_report(output.path("prepared"))["n_features"] == 26


def test_default_search_covers_full_param_grid(spark, medium_dir):
    trials = predictions.forest_grid_search(spark, medium_dir).toPandas()
    param_grid = trials[
        ["n_trees", "max_depth", "min_split", "max_features"]
    ].itertuples(index=False)
    assert sorted(param_grid) == list(
        product((100, 200, 300), (0, 6, 10), (2, 5), ("log2", "sqrt"))
    )
    assert list(trials.mean_score) == pytest.approx(
        [sum(scores) / 4 for scores in trials.fold_scores]
    )
    assert list(trials.mean_score[trials.is_best]) == [trials.mean_score.max()]
    assert trials.mean_score.max() > MIN_RECALL
