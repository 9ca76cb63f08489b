"""Queries that train outcome models and return their predictions, metrics and diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.jobs import train
from formbook.jobs.split import read_splits, separate_splits
from formbook.jobs.workflow import FROM_PAGES, run_stages
from formbook.models.boosting import BoostedModel
from formbook.models.data import (
    MODEL_FORM_SETTINGS,
    TREE_FEATURES,
    TrainingData,
    log_loss,
)
from formbook.models.softmax import (
    SOFTMAX_FEATURES,
    SOFTMAX_INPUTS,
    SoftmaxFeatures,
    SoftmaxModel,
)
from formbook.operators.metrics import calibration_bands, class_report, confusion_counts
from formbook.operators.splits import is_train_split
from formbook.operators.team_ids import fit_team_ids, with_team_ids
from formbook.operators.training_tables import (
    build_split_features,
    build_walk_forward_features,
)
from formbook.plans.training_sets import season_folder_to_split_files
from formbook.runtime import run_concurrently
from formbook.schema import TEAM_COLUMNS, TRAIN, VAL
from formbook.sources.output import Output
from formbook.sources.tables import page_paths, read_pages, read_table


def softmax_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the softmax feature matrix: form features and team encodings, standardised on the training set."""
    data = _softmax_data(spark, data_dir)
    preprocessor, _ = SoftmaxFeatures.fit(data.train)
    return preprocessor.apply(data.rows).select(*train.LABELS, *SOFTMAX_FEATURES)


def softmax_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the class-balanced softmax regression and predict the validation and test matches."""
    return train.train_softmax(
        _softmax_data(spark, data_dir), Output.at(spark, output_dir, "softmax")
    ).predictions


def softmax_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the softmax model's precision, recall, F1 and support per class on the validation and test sets."""
    data = _softmax_data(spark, data_dir)
    predictions = SoftmaxModel.fit(data.train).predict(data.held_out)
    return class_report(confusion_counts(predictions, ["split"]), ["split"])


def softmax_top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the softmax model's top twelve coefficients for each class."""
    return SoftmaxModel.fit(_softmax_data(spark, data_dir).train).top_coefficients()


def encoding_smoothing_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare five smoothing weights for the team target encodings by the softmax model's validation loss."""
    data = _softmax_data(spark, data_dir)
    trials = train.tune_smoothing(
        data, Output.at(spark, output_dir, "smoothing-search")
    )
    return spark.createDataFrame(
        [
            {**trial, "train_rows": data.sizes[TRAIN], "val_rows": data.sizes[VAL]}
            for trial in trials
        ],
        "smoothing int, train_rows bigint, val_rows bigint, train_loss double, val_loss double, is_best boolean",
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the softmax model's predicted probabilities with observed outcome frequencies in ten bins."""
    data = _softmax_data(spark, data_dir)
    return calibration_bands(
        SoftmaxModel.fit(data.train).predict(data.held_out), ["split"]
    )


def per_league_softmax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one softmax model per league in a single run and predict each league's held-out matches."""
    output = Output.at(spark, output_dir, "league-softmax")
    return train.train_league_softmax(
        _read_archive(spark, data_dir), output
    ).predictions


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the softmax model on each season after refitting it on all earlier seasons."""
    group_columns = ["test_season"]
    features = build_walk_forward_features(
        _read_archive(spark, data_dir), MODEL_FORM_SETTINGS
    ).filter("result IS NOT NULL")
    predictions = SoftmaxModel.fit(
        features.filter(is_train_split()), group_columns
    ).predict(features.filter(~is_train_split()))
    metrics = predictions.groupBy(*group_columns).agg(
        F.count("*").alias("test_rows"),
        F.avg(log_loss()).alias("log_loss"),
        F.avg(F.expr("int(predicted = result)")).alias("accuracy"),
    )
    train_counts = features.groupBy(*group_columns).agg(
        F.count_if(is_train_split()).alias("train_rows")
    )
    return train_counts.join(metrics, group_columns).withColumnRenamed(
        "test_season", "season"
    )


def score_upcoming_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the softmax model, then reload it and predict all upcoming matches."""
    output = Output.at(spark, output_dir, "upcoming")
    SoftmaxModel.fit(_softmax_data(spark, data_dir).train).save(output.within("model"))
    upcoming = read_table(spark, data_dir, "upcoming_matches")
    return train.score_upcoming(
        _read_archive(spark, data_dir), upcoming, output.within("model"), output
    )


def pages_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run the pipeline from stored pages to a saved softmax model and its predictions, skipping completed stages.

    If `stage` is given, run only that stage and return its table.
    """
    output = Output.at(spark, output_dir, "pages-to-predictions")
    return run_stages(
        FROM_PAGES,
        lambda: read_pages(spark, data_dir),
        output,
        stage,
        page_paths(data_dir),
    )


def forest_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the class-balanced random forest and predict the validation and test matches."""
    return train.train_forest(
        _tree_data(spark, data_dir), Output.at(spark, output_dir, "forest")
    ).predictions


def forest_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search 36 forest configurations by cross-validated macro F1, then refit, evaluate and save the best."""
    data = _tree_data(spark, data_dir)
    best_run, trials = train.tune_forest(
        data, Output.at(spark, output_dir, "forest-search")
    )
    rows = [
        (
            trial.settings.n_trees,
            trial.settings.max_depth,
            trial.settings.min_split,
            trial.settings.max_features,
            data.sizes[TRAIN],
            trial.fold_scores,
            trial.mean_score,
            trial.settings == best_run.model.settings,
        )
        for trial in trials
    ]
    return spark.createDataFrame(
        rows,
        "n_trees int, max_depth int, min_split int, max_features string,"
        " train_rows bigint, fold_scores array<double>, mean_score double, is_best boolean",
    )


def venue_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the draw-weighted forest on the venue features of a random 80% sample and predict all matches."""
    return train.train_venue_forest(
        _read_archive(spark, data_dir), Output.at(spark, output_dir, "venue-forest")
    ).predictions


def forest_top_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the venue forest's top ten features by importance."""
    model, _ = train.fit_venue_forest(
        _read_archive(spark, data_dir), Output.at(spark, output_dir, "venue-forest")
    )
    rows = [
        (rank, *feature_importance)
        for rank, feature_importance in enumerate(model.top_importances(), start=1)
    ]
    return spark.createDataFrame(rows, "place int, feature string, importance double")


def boosted_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees with early stopping and predict the validation and test matches."""
    return train.train_boosted(
        _tree_data(spark, data_dir), Output.at(spark, output_dir, "boosted")
    ).predictions


def boosting_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training and validation loss after each boosting round, flagging the best round."""
    model = BoostedModel.fit(
        _tree_data(spark, data_dir), TREE_FEATURES, train.DEFAULT_BOOSTING
    )
    rows = [
        (round_no, *losses, round_no == len(model.trees))
        for round_no, losses in enumerate(model.curve, start=1)
    ]
    return spark.createDataFrame(
        rows, "round_no int, train_loss double, val_loss double, is_best boolean"
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three baseline models on the same splits and compare their validation and test metrics."""
    data = _tree_data(spark, data_dir, also=TEAM_COLUMNS)
    return train.compare_predictions(
        train.train_baselines(data, Output.at(spark, output_dir, "baselines"))
    )


def ensemble_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the validation and test matches by averaging the probabilities of the three baseline models."""
    data = _tree_data(spark, data_dir, also=TEAM_COLUMNS)
    return train.average_predictions(
        train.train_baselines(data, Output.at(spark, output_dir, "baselines"))
    )


def split_files_to_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the season files to split files, then train the three models on those files only, using team ids."""
    output = Output.at(spark, output_dir, "files-to-models")
    season_folder_to_split_files(spark, data_dir, output.path("tables"))
    return train.side_by_side(
        train.train_by_team_id(read_splits(spark, output.path("tables/split")), output)
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_archive")


def _softmax_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.of(
        separate_splits(
            build_split_features(_read_archive(spark, data_dir), MODEL_FORM_SETTINGS)
        ),
        SOFTMAX_INPUTS,
    )


def _tree_data(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> TrainingData:
    archive = _read_archive(spark, data_dir)
    features, team_ids = run_concurrently(
        spark,
        lambda: build_split_features(archive, MODEL_FORM_SETTINGS),
        lambda: fit_team_ids(archive),
    )
    return TrainingData.of(
        separate_splits(with_team_ids(features, team_ids)), [*TREE_FEATURES, *also]
    )
