"""Team strength metrics based on full match history rather than recent form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.lookup import Lookup
from formbook.operators.sides import pivot_sides, side_order, fill_missing_team_names
from formbook.operators.windows import with_exclusive_running_totals
from formbook.runtime import materialize

CHECKPOINT_INTERVAL = 4


def compute_win_rates(matches_df: DataFrame) -> DataFrame:
    """Compute each team's matches ``played``, ``wins``, win rate (``strength``) and ``has_hosted`` flag."""
    return (
        _deduplicated_sides(matches_df)
        .groupBy("team")
        .agg(
            F.sum("counts").alias("played"),
            F.sum("won").alias("wins"),
            F.expr("max(is_home) = 1 AS has_hosted"),
        )
        .withColumn("strength", F.expr("wins / played"))
    )


def compute_win_rates_to_date(matches_df: DataFrame) -> DataFrame:
    """Compute both teams' match counts and win rates before each match, and the difference in win rate."""
    increments = {"played": F.col("counts"), "wins": F.col("won")}
    totals_df = with_exclusive_running_totals(
        _deduplicated_sides(matches_df), ["team"], side_order(), increments
    )
    pivoted_df = pivot_sides(
        totals_df.withColumn("strength", F.try_divide("wins", "played")),
        ["played", "strength"],
    )
    return pivoted_df.withColumn(
        "strength_diff", F.expr("home_strength - away_strength")
    )


def adjusted_ratings(
    matches_df: DataFrame, passes: int = 20, shrinkage: float = 5.0
) -> DataFrame:
    """Compute opponent-adjusted ratings by adding the opponent's rating to each match's goal difference.

    Ratings start at 0 and are updated simultaneously in each pass; `shrinkage` acts as that many extra goalless
    matches. ``last_change`` is the absolute change in a rating during the final pass.
    """
    if passes < 1:
        raise ValueError("passes must be at least 1")
    matchups_df = materialize(
        fill_missing_team_names(matches_df)
        .filter("gd IS NOT NULL AND team != opponent")
        .groupBy("team", "opponent")
        .agg(F.count("*").alias("meetings"), F.sum("gd").alias("margin"))
    )
    played = F.sum("meetings")
    adjusted_margin = F.expr("sum(margin + meetings * rating)")
    agg_exprs = (
        played.alias("played"),
        (adjusted_margin / (played + shrinkage)).alias("rating"),
    )

    ratings_df = previous_df = materialize(
        matchups_df.select("team").distinct().withColumn("rating", F.lit(0.0))
    )
    opponent_lookup = Lookup.of(
        ratings_df.withColumnRenamed("team", "opponent"), ["opponent"]
    ).expecting(matchups_df)
    for remaining_passes in reversed(range(passes)):
        previous_df = (
            materialize(ratings_df)
            if remaining_passes % CHECKPOINT_INTERVAL == 0
            else ratings_df
        )
        opponent_lookup = opponent_lookup.view(
            previous_df.selectExpr("team AS opponent", "rating")
        )
        ratings_df = (
            opponent_lookup.attach(matchups_df, "inner").groupBy("team").agg(*agg_exprs)
        )
    return ratings_df.join(
        previous_df.selectExpr("team", "rating AS earlier"), "team"
    ).selectExpr("team", "played", "rating", "abs(rating - earlier) AS last_change")


def _deduplicated_sides(matches_df: DataFrame) -> DataFrame:
    """Return one row per side, with ``counts`` and ``won`` flags that avoid double counting.

    A match of a team against itself counts once, on its away row, and is a win if either side won.
    """
    return fill_missing_team_names(matches_df).selectExpr(
        "match_id",
        "is_home",
        "team",
        "if(team = opponent, 1 - is_home, 1) AS counts",
        "if(team = opponent, if(gd != 0, 1 - is_home, 0), win_flag) AS won",
    )
