"""Build and write the form and venue feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formbook.functions.headers import normalize_headers
from formbook.functions.text import column, column_as_id
from formbook.operators.form import (
    DEFAULT_FORM_SETTINGS,
    FormSettings,
    form_features,
    upcoming_features,
)
from formbook.operators.match_table import (
    validate_and_summarize,
    find_match_columns,
    standardize_matches,
)
from formbook.operators.venue import VENUE_FEATURES, venue_features
from formbook.schema import STAT_COLUMNS, TEAM_COLUMNS
from formbook.sources.output import Output

FIXTURE_COLUMNS = ("match_id", *TEAM_COLUMNS)
REQUIRED_COLUMNS = (*FIXTURE_COLUMNS, "goals_home", "goals_away")


def add_form_features(
    matches: DataFrame, output: Output, settings: FormSettings = DEFAULT_FORM_SETTINGS
) -> DataFrame:
    """Return the input with both teams' shrinkage-adjusted form features. Writes ``matches`` and ``report.json``."""
    matches = normalize_headers(matches).drop(*settings.feature_columns)
    column_map = find_match_columns(matches, REQUIRED_COLUMNS)
    standardized = standardize_matches(matches, column_map)
    keyed = matches.withColumn("match_id", column_as_id(matches, "match_id"))
    features = form_features(
        standardized, settings, keep=keyed, summary=validate_and_summarize(standardized)
    )
    saved_df = output.table(
        "matches",
        features.table.select(*map(column, matches.columns), *settings.feature_columns),
    )
    priors = features.priors.first()
    output.report(
        {
            "history": settings.history,
            "shrinkage": settings.shrinkage,
            "fill": settings.fill,
            "stat_columns": {name: column_map.get(name) for name in STAT_COLUMNS},
            "priors": {stat: priors[f"prior_{stat}"] or 0.0 for stat in settings.stats},
        }
    )
    return saved_df


def prepare_venue_table(matches: DataFrame, output: Output) -> DataFrame:
    """Return the venue features and label for each match. Writes ``matches`` and ``report.json``."""
    standardized = _validate_input(normalize_headers(matches))
    saved_df = output.table("matches", venue_features(standardized))
    output.report({"n_features": len(VENUE_FEATURES), "features": VENUE_FEATURES})
    return saved_df


def compute_upcoming_form(
    played: DataFrame,
    upcoming: DataFrame,
    settings: FormSettings = DEFAULT_FORM_SETTINGS,
) -> DataFrame:
    """Validate both tables and return the ids, teams and form features of the `upcoming` matches."""
    played = normalize_headers(played)
    upcoming = normalize_headers(upcoming)
    history = standardize_matches(played, find_match_columns(played, REQUIRED_COLUMNS))
    fixtures = _validate_input(upcoming, FIXTURE_COLUMNS)
    return upcoming_features(history, fixtures.select(*FIXTURE_COLUMNS), settings)


def _validate_input(
    matches: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    standardized = standardize_matches(matches, find_match_columns(matches, required))
    validate_and_summarize(standardized)
    return standardized
