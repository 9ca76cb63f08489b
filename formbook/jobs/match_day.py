"""Incrementally update predictions for unplayed matches as results arrive, without retraining."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.jobs.features import FIXTURE_COLUMNS
from formbook.jobs.split import separate_splits
from formbook.jobs.updates import (
    form_store,
    match_store,
    refresh_form,
    store_archive,
    get_changed_teams,
    upsert_matches,
)
from formbook.models.bundle import load_bundle, save_bundle
from formbook.models.data import MODEL_FORM_SETTINGS, PREDICTION_COLUMNS, TrainingData
from formbook.models.softmax import SOFTMAX_INPUTS, SoftmaxModel
from formbook.operators.chances import infer_units, with_side_probability
from formbook.operators.form import (
    fit_priors,
    rolling_form_with_fixtures,
    rolling_form,
    with_shrunk_form_and_diffs,
    select_required_history,
)
from formbook.operators.lookup import Lookup
from formbook.operators.sides import pivot_sides, fill_missing_team_names
from formbook.operators.training_tables import build_split_features
from formbook.runtime import materialize, run_concurrently
from formbook.schema import SIDES
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.output import Output
from formbook.sources.tables import read_parquet

# The rolling count of update_id gives the number of rows in a team's history that came from updates.
HISTORY_FORM = replace(
    MODEL_FORM_SETTINGS, stats=(*MODEL_FORM_SETTINGS.stats, "update_id")
)


def prediction_store(output: Output) -> KeyedTable:
    """Return the predictions table. Its version is the match table version it was computed from."""
    return KeyedTable(output.within("predictions"), ["match_id"])


def initialize_predictions(
    archive: DataFrame, upcoming: DataFrame, output: Output, source: str | None = None
) -> None:
    """Store the archive, fixtures, fitted model, priors, form table and initial predictions.

    Skips initialization if predictions already exist. See `store_archive` for `source`.
    """
    store_archive(archive, output, source)
    if prediction_store(output).version() is not None:
        return

    def save_model() -> None:
        data = TrainingData.of(
            separate_splits(build_split_features(archive, MODEL_FORM_SETTINGS)),
            SOFTMAX_INPUTS,
        )
        SoftmaxModel.fit(data.train).save(output.within("model"))

    def save_priors() -> None:
        units = infer_units(archive)
        form = rolling_form(
            with_side_probability(fill_missing_team_names(archive), units),
            MODEL_FORM_SETTINGS,
        )
        priors = fit_priors(
            materialize(form.select(*MODEL_FORM_SETTINGS.mean_columns)),
            MODEL_FORM_SETTINGS,
        )
        save_bundle(
            output.within("priors"), "priors", {"units": units, "priors": priors}
        )

    def save_fixtures() -> None:
        output.parquet("fixtures", upcoming.select(*FIXTURE_COLUMNS))

    run_concurrently(
        output.spark,
        save_model,
        save_priors,
        save_fixtures,
        lambda: refresh_form(output),
    )
    _publish_predictions(output)


def run_match_day(updates: DataFrame, output: Output) -> DataFrame:
    """Upsert `updates` into the tables created by `initialize_predictions` and return predictions for all fixtures.

    Only fixtures of teams with a changed match are rescored. ``home_updated`` and ``away_updated`` count the
    rows in each team's history that came from an update.
    """
    if prediction_store(output).version() is None:
        raise InputError(f"{output.folder} holds no predictions to update")
    upsert_matches(updates, output)
    refresh_form(output)
    _publish_predictions(output)
    return prediction_store(output).read()


def _publish_predictions(output: Output) -> None:
    predictions = prediction_store(output)
    fixtures = read_parquet(output.spark, output.path("fixtures"))
    if (published_version := predictions.version()) is not None:
        affected_sides = Lookup.compute(
            get_changed_teams(output, published_version), ["team"]
        ).attach(fill_missing_team_names(fixtures), "inner")
        fixtures = materialize(fixtures.join(affected_sides, "match_id", "left_semi"))

    fitted_params, _ = load_bundle(output.within("priors"), "priors")
    histories = form_store(output).read_keys(
        fill_missing_team_names(fixtures).select("team")
    )
    histories = with_side_probability(histories, fitted_params["units"])
    histories = histories.select(
        "match_id", "is_home", "team", "xg", "chance_prob", "win_flag", "update_id"
    )
    sides = materialize(select_required_history(histories, fixtures, HISTORY_FORM))
    unplayed_sides = rolling_form_with_fixtures(sides, fixtures, HISTORY_FORM).filter(
        "NOT is_played"
    )
    fixture_form = fixtures.join(
        pivot_sides(unplayed_sides, HISTORY_FORM.rolling_columns), "match_id"
    )
    scored = SoftmaxModel.load(output.within("model")).predict(
        with_shrunk_form_and_diffs(
            fixture_form, fitted_params["priors"], MODEL_FORM_SETTINGS
        )
    )
    update_counts = [
        F.col(f"{side}_{HISTORY_FORM.count('update_id')}").alias(f"{side}_updated")
        for side in SIDES
    ]
    predictions.commit(
        scored.select("match_id", *update_counts, *PREDICTION_COLUMNS),
        match_store(output).version(),
    )
