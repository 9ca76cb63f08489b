"""League standings, projected with each team's expected points from its remaining fixtures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.sides import fill_missing_team_names
from formbook.operators.windows import with_row_index
from formbook.runtime import materialize

POINTS_PER_WIN = 3
LEAGUE_SEASON = ("league", "season")


def project_standings(matches_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Compute each team's record, expected points from remaining fixtures and ``place``, per league and season.

    A match counts as played once both goal columns are non-null; until then its fixture counts as remaining.
    Teams are ranked by projected points, then goal difference, then name.
    """
    played_df = matches_df.filter("goals_home IS NOT NULL AND goals_away IS NOT NULL")
    earned_points_df = fill_missing_team_names(played_df, LEAGUE_SEASON).selectExpr(
        *LEAGUE_SEASON,
        "team",
        f"{POINTS_PER_WIN} * win_flag + draw_flag AS earned",
        "bigint(gd) AS gd",
    )
    remaining_df = predictions_df.join(played_df, "match_id", "left_anti")
    expected_points_df = fill_missing_team_names(
        remaining_df, [*LEAGUE_SEASON, "p_home", "p_draw", "p_away"]
    ).selectExpr(
        *LEAGUE_SEASON,
        "team",
        f"{POINTS_PER_WIN} * if(is_home = 1, p_home, p_away) + p_draw AS expected",
    )
    standings_df = (
        earned_points_df.unionByName(expected_points_df, allowMissingColumns=True)
        .groupBy(*LEAGUE_SEASON, "team")
        .agg(
            F.count("earned").alias("played"),
            F.expr("coalesce(sum(earned), 0) AS points"),
            F.expr("coalesce(sum(gd), 0) AS goal_diff"),
            F.count("expected").alias("remaining"),
            F.expr("coalesce(sum(expected), 0) AS expected_points"),
        )
        .withColumn("projected_points", F.col("points") + F.col("expected_points"))
    )
    sort_keys = [-F.col("projected_points"), -F.col("goal_diff"), F.col("team")]
    ranked_df = with_row_index(
        materialize(standings_df), "place", sort_keys, LEAGUE_SEASON
    )
    return ranked_df.withColumn("place", (F.col("place") + 1).cast("int"))
