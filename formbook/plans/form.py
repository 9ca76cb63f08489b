"""Queries for recent team form and long-term team strength."""

from pyspark.sql import DataFrame, SparkSession

from formbook.jobs.features import add_form_features, prepare_venue_table
from formbook.operators import form, shrinkage, strength, training_tables, venue
from formbook.operators.chances import with_probabilities
from formbook.operators.form import DEFAULT_FORM_SETTINGS, FORM_STATS, FormSettings
from formbook.operators.ranks import (
    approx_medians,
    medians,
    map_positions_to_names,
    stack_columns,
)
from formbook.operators.sides import fill_missing_team_names
from formbook.runtime import materialize
from formbook.schema import TEAM_STATS
from formbook.sources.output import Output
from formbook.sources.tables import read_table

SIDE_KEY = ("match_id", "is_home", "team")
FEATURES = tuple(DEFAULT_FORM_SETTINGS.feature_columns)


def rolling_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute both teams' shrunk five-match form and their differences per match, imputing nulls with medians."""
    output = Output.at(spark, output_dir, "rolling-features")
    return add_form_features(_read_archive(spark, data_dir), output).select(
        "match_id", *FEATURES
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build form features with priors and fill values fitted on the training period to avoid data leakage."""
    return training_tables.build_leak_free_features(
        _read_archive(spark, data_dir)
    ).select("match_id", "split", *FEATURES)


def per_league_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build form features and splits independently for each league in a single run."""
    features = training_tables.build_split_features(
        _read_archive(spark, data_dir), by=["league"]
    )
    return features.select("match_id", "league", "split", "result", *FEATURES)


def upcoming_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' form for each upcoming match, as of its position in the match order."""
    upcoming = read_table(spark, data_dir, "upcoming_matches")
    return form.upcoming_features(_read_archive(spark, data_dir), upcoming).select(
        "match_id", *FEATURES
    )


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot matches into one row per team and match, with that team's statistics and outcome."""
    probability_columns = ("chance_prob", "chance_draw_prob")
    return _load_sides(spark, data_dir).select(
        *SIDE_KEY,
        "opponent",
        *TEAM_STATS,
        *probability_columns,
        "win_flag",
        "draw_flag"
    )


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means, non-null counts and win and draw rates over each team's previous five matches."""
    settings = FormSettings(stats=(*FORM_STATS, "draw_rate"))
    return form.rolling_form(_load_sides(spark, data_dir), settings).select(
        *SIDE_KEY, *settings.rolling_columns
    )


def team_shrunk_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each side's form towards the priors, with stronger shrinkage for shorter histories."""
    return form.shrunk_form(_load_sides(spark, data_dir))


def form_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statistic's prior as the exact median of all sides' rolling means."""
    return _format_priors(
        medians(
            stack_columns(
                materialize(_rolling_means(spark, data_dir)),
                DEFAULT_FORM_SETTINGS.mean_columns,
            )
        )
    )


def approx_form_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the priors in a single pass without materialization, with a rank error of at most 0.05%."""
    return _format_priors(
        approx_medians(
            stack_columns(
                _rolling_means(spark, data_dir), DEFAULT_FORM_SETTINGS.mean_columns
            )
        )
    )


def shrinkage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window sizes and shrinkage weights by how well they predict a team's next-match expected goals."""
    return shrinkage.sweep_shrinkage(_read_archive(spark, data_dir))


def event_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the shrunk rolling mean to a generic keyed time series: event values per user."""
    events = read_table(spark, data_dir, "events").select(
        "event_id", "user_id", "ts", "value"
    )
    rolling_df = shrinkage.shrunk_series(
        events, key="user_id", order=["ts", "event_id", "value"], value="value"
    )
    return rolling_df.select(
        "event_id", "user_id", "value_n5", "value_roll5", "value_shr5"
    )


def venue_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling form over each team's previous five matches at the same venue (home or away)."""
    rolling_df = venue.venue_form(
        fill_missing_team_names(_read_archive(spark, data_dir))
    )
    return rolling_df.select(*SIDE_KEY, "played", *venue.ROLLING_COLUMNS, "form")


def venue_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the venue model's mean-imputed feature table: venue form, team strength and their differences."""
    return prepare_venue_table(
        _read_archive(spark, data_dir), Output.at(spark, output_dir, "venue-features")
    )


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win rate over all its matches."""
    return strength.compute_win_rates(_read_archive(spark, data_dir)).select(
        "team", "played", "wins", "strength"
    )


def strength_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' cumulative win rates before each match."""
    return strength.compute_win_rates_to_date(_read_archive(spark, data_dir))


def opponent_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by goal difference adjusted for opponent ratings, refined over twenty iterations."""
    return strength.adjusted_ratings(_read_archive(spark, data_dir))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_archive")


def _load_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_team_names(with_probabilities(_read_archive(spark, data_dir)))


def _rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.rolling_form(_load_sides(spark, data_dir)).select(
        *DEFAULT_FORM_SETTINGS.mean_columns
    )


def _format_priors(medians_df: DataFrame) -> DataFrame:
    return (
        map_positions_to_names(medians_df, "stat", FORM_STATS)
        .withColumnRenamed("median", "prior")
        .fillna(0)
    )
