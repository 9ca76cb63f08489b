"""Venue-specific form features: home history for home matches, away history for away matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.outcomes import result_or_away_win
from formbook.operators.impute import fill_nulls, fit_means
from formbook.operators.lookup import Lookup
from formbook.operators.sides import pivot_sides, fill_missing_team_names
from formbook.operators.strength import compute_win_rates
from formbook.operators.windows import with_rolling_aggregates, with_row_index
from formbook.runtime import materialize
from formbook.schema import SIDES

VENUE_STATS = (
    "chances",
    "xg",
    "shots",
    "shots_on_target",
    "deep",
    "ppda",
    "xpts",
    "gd",
)
ROLLING_COLUMNS = tuple(f"rolling_{stat}" for stat in VENUE_STATS)
# Default win rate for a team with no history.
NEUTRAL_FORM = 0.5

VENUE_FEATURES = (
    "home_team",
    "away_team",
    *[f"{name}_{side}" for name in ROLLING_COLUMNS for side in SIDES],
    "home_form",
    "away_form",
    "home_strength",
    "away_strength",
    "form_diff",
    "xg_diff",
    "strength_diff",
    "gd_diff",
)


def venue_form(sides: DataFrame, window_size: int = 5) -> DataFrame:
    """Add ``played``, ``rolling_STAT`` and ``form`` (win rate) over the team's previous matches at the same venue."""
    aggregates = {
        "played": F.count("*"),
        **{name: F.avg(stat) for name, stat in zip(ROLLING_COLUMNS, VENUE_STATS)},
        "form": F.avg("win_flag"),
    }
    rolling_df = with_rolling_aggregates(
        sides, ["team", "is_home"], [F.col("match_id")], window_size, aggregates
    )
    return rolling_df.withColumns(
        {
            "played": F.expr("int(played)"),
            "form": F.coalesce("form", F.lit(NEUTRAL_FORM)),
        }
    )


def venue_features(matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Return ``match_id``, the mean-imputed `VENUE_FEATURES` and ``result``, which defaults to an away win.

    A team with no home matches is treated as having no history. Strength and the means are computed over
    the whole table, including later matches, so these features leak and inflate scores on a time-based split.
    """
    indexed_teams = with_row_index(
        materialize(compute_win_rates(matches)), "team_id", [F.col("team")]
    )
    team_lookup = Lookup.compute(
        indexed_teams.select("team", "team_id", "strength", "has_hosted"), ["team"]
    )
    sides = fill_missing_team_names(
        matches.withColumn("result", result_or_away_win()), ["result"]
    )
    enriched_sides = team_lookup.expecting(sides).attach(venue_form(sides, window_size))
    side_features = enriched_sides.selectExpr(
        "match_id",
        "is_home",
        "result",
        "team_id AS team",
        f"if(has_hosted, form, double({NEUTRAL_FORM})) AS form",
        *[
            f"if(has_hosted, {name}, NULL) AS {name}"
            for name in (*ROLLING_COLUMNS, "strength")
        ],
    )
    pivoted_df = pivot_sides(
        side_features,
        ["team", "form", "strength", *ROLLING_COLUMNS],
        ["match_id", "result"],
    )
    pivoted_df = pivoted_df.withColumnsRenamed(
        {
            f"{side}_{name}": f"{name}_{side}"
            for name in ROLLING_COLUMNS
            for side in SIDES
        }
    )
    features = materialize(
        pivoted_df.selectExpr(
            "*",
            "home_form - away_form AS form_diff",
            "home_strength - away_strength AS strength_diff",
            "rolling_gd_home - rolling_gd_away AS gd_diff",
        )
    )
    # Only xg_diff is computed after imputation; the other differences are imputed with their own means.
    impute_columns = [
        name
        for name in VENUE_FEATURES
        if name not in ("home_team", "away_team", "xg_diff")
    ]
    imputed_df = fill_nulls(features, fit_means(features, impute_columns))
    return imputed_df.withColumn(
        "xg_diff", F.expr("rolling_xg_home - rolling_xg_away")
    ).select("match_id", *VENUE_FEATURES, "result")
