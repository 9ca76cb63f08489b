"""Compute recent-form features: each team's rolling stats over the matches preceding each match.

A mean over a few matches is noisy, so it is shrunk towards a prior, the median of all rolling means.
With n values of mean m and a shrinkage weight k, the estimate is (n * m + k * prior) / (n + k).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.operators.chances import infer_units, with_probabilities
from formbook.operators.impute import fill_with_medians, fit_medians
from formbook.operators.lookup import Lookup
from formbook.operators.match_table import MatchSummary
from formbook.operators.sides import pivot_sides, side_order, fill_missing_team_names
from formbook.operators.windows import with_rolling_aggregates
from formbook.runtime import materialize, single_row, materialize_to_parquet
from formbook.schema import TEAM_STATS, SIDES

FORM_STATS = (*TEAM_STATS, "chance_prob", "chance_draw_prob", "win_rate")
# Rates are means of flags that are never null, so their count is always the number of matches played.
RATE_FLAGS = {"win_rate": "win_flag", "draw_rate": "draw_flag"}
# Maps each home-minus-away feature to its source stat.
DIFF_FEATURES = {
    "xg_diff": "xg",
    "chance_prob_diff": "chance_prob",
    "form_diff": "win_rate",
}
FILL_CHOICES = ("median", "zero", "none")


@dataclass(frozen=True)
class FormSettings:
    """Configuration for form features, and the column names derived from it."""

    history: int = 5
    """Rolling window size, in previous matches."""
    shrinkage: float = 5.0
    """Weight of the prior, as an equivalent number of matches."""
    fill: str = "median"
    """Imputation strategy for features with no history: the column ``median``, ``zero``, or ``none`` to keep nulls."""
    stats: tuple[str, ...] = FORM_STATS

    def __post_init__(self) -> None:
        if self.history < 1 or self.shrinkage < 0:
            raise InputError(
                "history must be at least 1, and shrinkage must not be negative"
            )
        if self.fill not in FILL_CHOICES:
            raise InputError(
                f"fill must be one of {', '.join(FILL_CHOICES)}, not {self.fill}"
            )

    def mean(self, stat: str) -> str:
        return f"{stat}_roll{self.history}"

    def count(self, stat: str) -> str:
        return self.played if stat in RATE_FLAGS else f"{stat}_n{self.history}"

    def shrunk(self, stat: str) -> str:
        return f"{stat}_shr{self.history}"

    @property
    def played(self) -> str:
        return self.mean("matches_played")

    @property
    def mean_columns(self) -> list[str]:
        return [self.mean(stat) for stat in self.stats]

    @property
    def rolling_columns(self) -> list[str]:
        """The columns that `rolling_form` adds to a side."""
        names = [
            name for stat in self.stats for name in (self.mean(stat), self.count(stat))
        ]
        return [name for name in names if name != self.played] + [self.played]

    @property
    def feature_columns(self) -> list[str]:
        """The columns that `form_features` adds to a match."""
        side_cols = [*map(self.shrunk, self.stats), self.played]
        diff_cols = [
            self.shrunk(name)
            for name, stat in DIFF_FEATURES.items()
            if stat in self.stats
        ]
        return [f"{side}_{name}" for name in side_cols for side in SIDES] + diff_cols

    @property
    def shrunk_columns(self) -> list[str]:
        """The nullable feature columns."""
        return [name for name in self.feature_columns if not name.endswith(self.played)]


DEFAULT_FORM_SETTINGS = FormSettings()


@dataclass(frozen=True)
class FormFeatures:
    table: DataFrame
    """The input columns and the features, one row per match."""
    priors: DataFrame
    """The prior of each stat, one row per group."""


def rolling_form(
    sides: DataFrame,
    settings: FormSettings = DEFAULT_FORM_SETTINGS,
    by: Sequence[str] = (),
    is_played: Column | None = None,
    n_sides: int | None = None,
) -> DataFrame:
    """Add each stat's rolling mean and non-null count over the team's previous matches, plus the match count.

    Rows where `is_played` is false are excluded from every window. Their own windows contain only played
    matches with a lower ID.
    """
    aggregates = {settings.played: F.count("*")}
    for stat in settings.stats:
        aggregates[settings.mean(stat)] = F.avg(RATE_FLAGS.get(stat, stat))
        aggregates.setdefault(settings.count(stat), F.count(stat))
    match_order, venue_order = side_order()
    order_by = (
        [match_order, venue_order]
        if is_played is None
        else [match_order, is_played, venue_order]
    )
    rolling_df = with_rolling_aggregates(
        sides, [*by, "team"], order_by, settings.history, aggregates, is_played, n_sides
    )
    count_cols = {settings.played, *map(settings.count, settings.stats)}
    return rolling_df.withColumns(
        {name: F.expr(f"int(coalesce({name}, 0))") for name in sorted(count_cols)}
    )


def fit_priors(
    rolling_df: DataFrame,
    settings: FormSettings = DEFAULT_FORM_SETTINGS,
    by: Sequence[str] = (),
) -> Lookup:
    """Compute ``prior_STAT`` per group as the exact median of the sides' rolling means."""
    means = rolling_df.selectExpr(
        *by, *[f"{settings.mean(stat)} AS {stat}" for stat in settings.stats]
    )
    return fit_medians(means, settings.stats, by, prefix="prior_")


def shrunk_mean(stat: str, settings: FormSettings, prefix: str = "") -> Column:
    """Shrink a stat's rolling mean towards its prior. The result is null if the window has no values."""
    mean_col = prefix + settings.mean(stat)
    count_col = prefix + settings.count(stat)
    weight = f"double({settings.shrinkage})"
    return F.expr(
        f"try_divide({count_col} * {mean_col} + {weight} * coalesce(prior_{stat}, 0), {count_col} + {weight})"
    )


def shrunk_form(
    sides: DataFrame, settings: FormSettings = DEFAULT_FORM_SETTINGS
) -> DataFrame:
    """Compute each side's shrunk form without imputing nulls."""
    id_cols = ["match_id", "is_home", "team"]
    rolling_df = materialize(
        rolling_form(sides, settings).select(*id_cols, *settings.rolling_columns)
    )
    shrunk_cols = [
        shrunk_mean(stat, settings).alias(settings.shrunk(stat))
        for stat in settings.stats
    ]
    return (
        fit_priors(rolling_df, settings)
        .attach(rolling_df)
        .select(*id_cols, *shrunk_cols)
    )


def form_features(
    matches: DataFrame,
    settings: FormSettings = DEFAULT_FORM_SETTINGS,
    by: Sequence[str] = (),
    learn_on: Column | None = None,
    keep: DataFrame | None = None,
    summary: MatchSummary | None = None,
) -> FormFeatures:
    """Add both teams' shrunk form and the home-minus-away differences to each match.

    Each `by` group is processed independently. If `learn_on` is set, the chance units, priors and fill values
    are fitted only on the matches that satisfy it, to prevent data leakage. `keep` holds the passthrough
    columns to return with the features, one row per match, and defaults to `matches`.
    Passing a `summary` of the table saves two scans when neither `by` nor `learn_on` is set.
    """
    units = n_sides = None
    if summary and not by and learn_on is None:
        max_chances = [
            F.lit(value).cast("double").alias(f"chances_{side}")
            for side, value in zip(SIDES, summary[1:])
        ]
        units = infer_units(single_row(matches.sparkSession, *max_chances))
        n_sides = 2 * summary.n_matches
    pivoted = paired_form(
        with_probabilities(matches, by, learn_on, units), settings, by, n_sides
    )
    joined = (matches if keep is None else keep).join(pivoted, "match_id")
    return finalize_features(
        materialize_to_parquet(joined, "paired-form"), settings, by, learn_on
    )


def paired_form(
    matches: DataFrame,
    settings: FormSettings,
    by: Sequence[str] = (),
    n_sides: int | None = None,
) -> DataFrame:
    """Return ``match_id`` and both teams' rolling columns. `matches` must already have the probability columns."""
    return pivot_sides(
        rolling_form(
            fill_missing_team_names(matches, by), settings, by, n_sides=n_sides
        ),
        settings.rolling_columns,
    )


def finalize_features(
    pivoted: DataFrame,
    settings: FormSettings,
    by: Sequence[str] = (),
    learn_on: Column | None = None,
) -> FormFeatures:
    """Apply shrinkage to `paired_form` output, add differences and impute nulls. The input is scanned several times."""
    train_df = pivoted if learn_on is None else pivoted.filter(learn_on)
    side_means = [
        f"if(is_home, home_{name}, away_{name}) AS {name}"
        for name in settings.mean_columns
    ]
    sides = train_df.withColumn(
        "is_home", F.expr("explode(array(true, false))")
    ).selectExpr(*by, *side_means)
    priors = fit_priors(sides, settings, by)

    features = with_shrunk_form_and_diffs(pivoted, priors, settings)
    if settings.fill == "median":
        default = None if learn_on is None else 0.0
        features = fill_with_medians(
            features, settings.shrunk_columns, by, learn_on, default
        )
    elif settings.fill == "zero":
        features = features.fillna(0.0, settings.shrunk_columns)
    return FormFeatures(features, priors.table)


def upcoming_features(
    played: DataFrame,
    upcoming: DataFrame,
    settings: FormSettings = DEFAULT_FORM_SETTINGS,
) -> DataFrame:
    """Add both teams' point-in-time form, based on match order, to unplayed matches. Nulls are not imputed."""
    rolling_df = materialize(
        rolling_form_with_fixtures(
            fill_missing_team_names(with_probabilities(played)), upcoming, settings
        )
    )
    pivoted = upcoming.join(
        pivot_sides(rolling_df.filter("NOT is_played"), settings.rolling_columns),
        "match_id",
    )
    return with_shrunk_form_and_diffs(
        pivoted, fit_priors(rolling_df.filter("is_played"), settings), settings
    )


def select_required_history(
    played_sides: DataFrame, upcoming: DataFrame, settings: FormSettings
) -> DataFrame:
    """Select the played sides needed to compute form for the `upcoming` matches.

    For each team, these are the sides between its first and last fixture, plus the window preceding the first.
    Each task drops older sides before the shuffle, which avoids shuffling the full history.
    """
    id_ranges = (
        fill_missing_team_names(upcoming)
        .groupBy("team")
        .agg(F.min("match_id"), F.max("match_id"))
    )
    latest_first = Window.partitionBy("team", "_among_fixtures").orderBy(
        F.desc("match_id")
    )
    return (
        Lookup.compute(id_ranges.toDF("team", "_first", "_last"), ["team"])
        .attach(played_sides, "inner")
        .filter("match_id IS NULL OR match_id < _last")
        .withColumn("_among_fixtures", F.expr("if(match_id >= _first, match_id, NULL)"))
        .withColumn("_from_end", F.rank().over(latest_first))
        .filter(F.col("_from_end") <= settings.history)
        .select(played_sides.columns)
    )


def rolling_form_with_fixtures(
    played_sides: DataFrame, upcoming: DataFrame, settings: FormSettings
) -> DataFrame:
    """Return ``match_id``, ``is_home``, ``is_played`` and the rolling columns for played and `upcoming` sides."""
    upcoming_sides = fill_missing_team_names(upcoming).withColumn(
        "is_played", F.lit(False)
    )
    sides = played_sides.withColumn("is_played", F.lit(True)).unionByName(
        upcoming_sides, allowMissingColumns=True
    )
    rolling_df = rolling_form(sides, settings, is_played=F.col("is_played"))
    return rolling_df.select(
        "match_id", "is_home", "is_played", *settings.rolling_columns
    )


def with_shrunk_form_and_diffs(
    pivoted: DataFrame, priors: Lookup, settings: FormSettings
) -> DataFrame:
    """Replace both teams' rolling columns with their shrunk form and the home-minus-away differences."""
    shrunk_cols = {
        f"{side}_{settings.shrunk(stat)}": shrunk_mean(stat, settings, f"{side}_")
        for stat in settings.stats
        for side in SIDES
    }
    diff_cols = {
        settings.shrunk(name): F.expr(
            f"home_{settings.shrunk(stat)} - away_{settings.shrunk(stat)}"
        )
        for name, stat in DIFF_FEATURES.items()
        if stat in settings.stats
    }
    temp_cols = [
        f"{side}_{name}"
        for name in settings.rolling_columns
        if name != settings.played
        for side in SIDES
    ]
    temp_cols += [f"prior_{stat}" for stat in settings.stats]
    return (
        priors.attach(pivoted)
        .withColumns(shrunk_cols)
        .withColumns(diff_cols)
        .drop(*temp_cols)
    )
