"""Run jobs and queries from the command line. Input tables can be Parquet, a job's output, or CSV (*.csv)."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from formbook.errors import InputError
from formbook.jobs import match_day, train, updates, workflow
from formbook.jobs.clean import clean_files
from formbook.jobs.encode import encode_matches
from formbook.jobs.extract import extract_matches
from formbook.jobs.features import add_form_features
from formbook.jobs.merge import merge_season_files
from formbook.jobs.split import DEFAULT_SPLIT, SplitSettings, read_splits, write_splits
from formbook.models.boosted_trees import BoostingSettings
from formbook.models.data import TREE_FEATURES, TrainingData
from formbook.models.forest import ForestSettings
from formbook.models.forest_search import DEFAULT_FOLDS, GRID_VALUES
from formbook.models.softmax import SOFTMAX_INPUTS
from formbook.operators.form import DEFAULT_FORM_SETTINGS, FILL_CHOICES, FormSettings
from formbook.operators.season_files import parse_scraped_rows
from formbook.operators.target_encoding import SMOOTHING
from formbook.plans import (
    forecasts,
    form,
    incremental,
    pages,
    predictions,
    scraped,
    seasons,
    training_sets,
)
from formbook.runtime import session_builder
from formbook.sources.csv_files import (
    read_file_folder,
    read_external_csv,
    stream_file_folder,
)
from formbook.sources.files import fingerprint
from formbook.sources.output import TABLE_FORMATS, Output
from formbook.sources.tables import page_paths, read_pages, read_parquet, read_stored
from formbook.streaming.matches import stream_season_files

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
PAGES_HELP = "folder with the tables league_pages, team_pages and match_pages"
ROWS_HELP = (
    "folder of raw CSV files, or a table of scraped rows whose path ends in .parquet"
)
SEASONS_HELP = "folder of cleaned season files"
STORE_HELP = {
    "archive": "matches to start the store from",
    "updates": "feed of whole match rows",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("formbook").setLevel(logging.INFO)
    try:
        arguments.run(
            arguments,
            Output(session_builder().getOrCreate(), arguments.output, arguments.format),
        )
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in `formbook.plans`, keyed by name."""
    return {
        name: function
        for module in (
            pages,
            seasons,
            scraped,
            form,
            training_sets,
            predictions,
            forecasts,
            incremental,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _extract(arguments: Arguments, output: Output) -> None:
    """Extract the raw match table from stored pages."""
    extract_matches(*read_pages(output.spark, arguments.pages), output)


def _clean(arguments: Arguments, output: Output) -> None:
    """Repair the outcome percentages of scraped rows."""
    clean_files(_read_rows(output.spark, arguments.rows), output)


def _merge(arguments: Arguments, output: Output) -> None:
    """Merge a folder of cleaned season files into one row per match."""
    merge_season_files(read_file_folder(output.spark, arguments.folder), output)


def _follow(arguments: Arguments, output: Output) -> None:
    """Stream season files into the merged table as they arrive in a folder."""
    stream_season_files(
        stream_file_folder(output.spark, arguments.folder), output, arguments.every
    ).result()


def _encode(arguments: Arguments, output: Output) -> None:
    """Encode teams as numeric ids and add match result labels."""
    encode_matches(_read(output.spark, arguments.matches), output)


def _features(arguments: Arguments, output: Output) -> None:
    """Add both teams' recent form features to every match."""
    settings = FormSettings(arguments.history, arguments.shrinkage, arguments.fill)
    add_form_features(_read(output.spark, arguments.matches), output, settings)


def _split(arguments: Arguments, output: Output) -> None:
    """Split a feature table chronologically into train, validation and test sets."""
    settings = SplitSettings(tuple(arguments.ends), arguments.history, arguments.fill)
    write_splits(_read(output.spark, arguments.features), output, settings)


def _softmax(arguments: Arguments, output: Output) -> None:
    """Train the softmax regression."""
    train.train_softmax(
        _load_training_data(output.spark, arguments, SOFTMAX_INPUTS),
        output,
        arguments.smoothing,
    )


def _tune_smoothing(arguments: Arguments, output: Output) -> None:
    """Compare smoothing weights for team target encoding by the softmax model's validation loss."""
    train.tune_smoothing(
        _load_training_data(output.spark, arguments, SOFTMAX_INPUTS),
        output,
        arguments.weights,
    )


def _forest(arguments: Arguments, output: Output) -> None:
    """Train the random forest, optionally running a hyperparameter grid search first."""
    data = _load_training_data(output.spark, arguments, TREE_FEATURES)
    train.tune_forest(
        data, output, _build_forest_grid(arguments), arguments.tune, arguments.folds
    )


def _boosted(arguments: Arguments, output: Output) -> None:
    """Train the gradient-boosted trees."""
    train.train_boosted(
        _load_training_data(output.spark, arguments, TREE_FEATURES),
        output,
        _build_boosting_settings(arguments),
    )


def _train(arguments: Arguments, output: Output) -> None:
    """Train multiple models on the same splits, representing teams by id only."""
    grid = _build_forest_grid(arguments)
    settings = train.ModelSettings(
        arguments.smoothing,
        _build_boosting_settings(arguments),
        arguments.tune,
        grid,
        arguments.folds,
    )
    splits = read_splits(output.spark, arguments.splits)
    train.train_by_team_id(
        splits,
        output,
        arguments.models,
        settings,
        _read_encoded(output.spark, arguments),
    )


def _venue_forest(arguments: Arguments, output: Output) -> None:
    """Build the venue features and train the draw-weighted forest on them."""
    train.train_venue_forest(_read(output.spark, arguments.matches), output)


def _score(arguments: Arguments, output: Output) -> None:
    """Predict upcoming matches with a saved softmax model."""
    played = _read(output.spark, arguments.played)
    upcoming = _read(output.spark, arguments.upcoming)
    train.score_upcoming(
        played, upcoming, Output(output.spark, arguments.model), output
    )


def _from_rows(arguments: Arguments, output: Output) -> None:
    """Run the pipeline from scraped rows to training sets, skipping completed stages."""
    stages = workflow.FROM_SCRAPED_ROWS
    source = arguments.rows
    workflow.run_stages(
        stages,
        lambda: _read_rows(output.spark, source),
        output,
        arguments.stage,
        [source],
    )


def _from_seasons(arguments: Arguments, output: Output) -> None:
    """Run the pipeline from a folder of season files to split files, skipping completed stages."""
    stages = workflow.FROM_SEASON_FILES
    source = arguments.folder
    workflow.run_stages(
        stages,
        lambda: read_file_folder(output.spark, source),
        output,
        arguments.stage,
        [source],
    )


def _from_pages(arguments: Arguments, output: Output) -> None:
    """Run the pipeline from stored pages to an evaluated softmax model, skipping completed stages."""
    stages = workflow.FROM_PAGES
    source = arguments.pages
    workflow.run_stages(
        stages,
        lambda: read_pages(output.spark, source),
        output,
        arguments.stage,
        page_paths(source),
    )


def _update(arguments: Arguments, output: Output) -> None:
    """Upsert updates into the stored matches and refresh the stored form features."""
    archive_fingerprint = fingerprint(output.spark, [arguments.archive])
    updates.store_archive(
        read_parquet(output.spark, arguments.archive), output, archive_fingerprint
    )
    updates.upsert_matches(read_parquet(output.spark, arguments.updates), output)
    updates.refresh_form(output)


def _match_day(arguments: Arguments, output: Output) -> None:
    """Upsert updates and republish predictions for upcoming matches. The first run trains the model."""
    paths = [arguments.archive, arguments.upcoming]
    archive, upcoming = (read_parquet(output.spark, path) for path in paths)
    match_day.initialize_predictions(
        archive, upcoming, output, fingerprint(output.spark, paths)
    )
    match_day.run_match_day(read_parquet(output.spark, arguments.updates), output)


def _query(arguments: Arguments, output: Output) -> None:
    """Run a named query and write its output to the 'result' table."""
    queries = get_named_queries()
    if arguments.name not in queries:
        raise InputError(
            f"there is no query {arguments.name}; choose from {', '.join(queries)}"
        )
    query = queries[arguments.name]
    options = (
        {"output_dir": output.folder}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    output.table("result", query(output.spark, arguments.data, **options)).show()


def _read(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_external_csv(spark, path)
        if path.endswith(".csv")
        else read_stored(spark, path)
    )


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    return (
        read_parquet(spark, path)
        if is_parquet
        else parse_scraped_rows(read_file_folder(spark, path))
    )


def _read_encoded(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    return _read(spark, arguments.encoded) if arguments.encoded else None


def _load_training_data(
    spark: SparkSession, arguments: Arguments, input_cols: Sequence[str]
) -> TrainingData:
    return TrainingData.of(
        read_splits(spark, arguments.splits),
        input_cols,
        _read_encoded(spark, arguments),
    )


def _build_boosting_settings(arguments: Arguments) -> BoostingSettings:
    return BoostingSettings(
        **{name: getattr(arguments, name) for name in asdict(train.DEFAULT_BOOSTING)}
    )


def _build_forest_grid(arguments: Arguments) -> list[ForestSettings]:
    combinations = product(
        *[getattr(arguments, f"grid_{name}") for name in GRID_VALUES]
    )
    return [
        ForestSettings(*values, max_unlimited_rows=arguments.max_unlimited_rows)
        for values in combinations
    ]


def _add_model_options(parser: argparse.ArgumentParser, models: Sequence[str]) -> None:
    parser.add_argument(
        "--encoded", help="table to take results from if the splits have none"
    )
    if "softmax" in models:
        parser.add_argument(
            "--smoothing",
            type=float,
            default=SMOOTHING,
            help="weight of the overall team rates",
        )
    if "forest" in models:
        search = parser.add_argument_group("forest search")
        search.add_argument(
            "--tune",
            action="store_true",
            help="cross-validate the grid of settings first",
        )
        search.add_argument("--folds", type=int, default=DEFAULT_FOLDS)
        search.add_argument(
            "--max-unlimited-rows",
            type=int,
            default=train.DEFAULT_FOREST.max_unlimited_rows,
        )
        for name, values in GRID_VALUES.items():
            search.add_argument(
                f"--grid-{name.replace('_', '-')}",
                type=type(values[0]),
                nargs="+",
                default=values,
            )
    if "boosted" in models:
        boosting = parser.add_argument_group("boosting")
        for name, default in asdict(train.DEFAULT_BOOSTING).items():
            boosting.add_argument(
                f"--{name.replace('_', '-')}", type=type(default), default=default
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable[[Arguments, Output], None], /, **inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        for argument, help_text in {
            **inputs,
            "output": "folder for the results",
        }.items():
            subparser.add_argument(argument, help=help_text)
        subparser.add_argument(
            "--format",
            choices=TABLE_FORMATS,
            default="parquet",
            help="of the tables written",
        )
        subparser.set_defaults(run=run)
        return subparser

    add_command("extract", _extract, pages=PAGES_HELP)
    add_command("clean", _clean, rows=ROWS_HELP)
    add_command("merge", _merge, folder=SEASONS_HELP)
    add_command("encode", _encode, matches="merged match table")
    features_parser = add_command("features", _features, matches="encoded match table")
    features_parser.add_argument(
        "--shrinkage",
        type=float,
        default=DEFAULT_FORM_SETTINGS.shrinkage,
        help="weight of the prior",
    )
    split_parser = add_command("split", _split, features="feature table")
    split_parser.add_argument(
        "--ends",
        type=float,
        nargs=2,
        default=DEFAULT_SPLIT.ends,
        help="where train and val end",
    )
    for form_parser in (features_parser, split_parser):
        form_parser.add_argument(
            "--history",
            type=int,
            default=DEFAULT_FORM_SETTINGS.history,
            help="matches that form covers",
        )
        form_parser.add_argument(
            "--fill",
            choices=FILL_CHOICES,
            default=DEFAULT_FORM_SETTINGS.fill,
            help="how to close gaps",
        )

    splits_help = "output folder of the split command"
    for name, run in (
        ("softmax", _softmax),
        ("forest", _forest),
        ("boosted", _boosted),
    ):
        _add_model_options(add_command(name, run, splits=splits_help), [name])
    _add_model_options(
        train_parser := add_command("train", _train, splits=splits_help), train.MODELS
    )
    train_parser.add_argument(
        "--models", nargs="+", choices=train.MODELS, default=train.MODELS
    )
    _add_model_options(
        tuning_parser := add_command(
            "tune-smoothing", _tune_smoothing, splits=splits_help
        ),
        [],
    )
    tuning_parser.add_argument(
        "--weights", type=float, nargs="+", default=train.SMOOTHING_WEIGHTS
    )
    add_command("venue-forest", _venue_forest, matches="encoded match table")
    add_command(
        "score",
        _score,
        model="saved softmax model",
        played="played matches",
        upcoming="matches to predict",
    )

    for workflow_parser, stages in (
        (
            add_command("from-rows", _from_rows, rows=ROWS_HELP),
            workflow.FROM_SCRAPED_ROWS,
        ),
        (
            add_command("from-seasons", _from_seasons, folder=SEASONS_HELP),
            workflow.FROM_SEASON_FILES,
        ),
        (add_command("from-pages", _from_pages, pages=PAGES_HELP), workflow.FROM_PAGES),
    ):
        workflow_parser.add_argument(
            "--stage",
            choices=[stage.name for stage in stages],
            help="rerun only this stage",
        )
    subparsers.choices["from-seasons"].set_defaults(format="csv")

    add_command("update", _update, **STORE_HELP)
    add_command("match-day", _match_day, **STORE_HELP, upcoming="matches to predict")
    follow_parser = add_command("follow", _follow, folder=SEASONS_HELP)
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '1 minute'",
    )
    add_command(
        "query",
        _query,
        name="a function of formbook.plans",
        data="folder of Parquet tables",
    )
    return parser
