"""Reshape between one row per match and one row per side (a team in a match)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.schema import TEAM_STATS, SIDES


def with_named_teams(matches_df: DataFrame) -> DataFrame:
    """Fill null team names with ``unknown_home`` or ``unknown_away``."""
    return matches_df.withColumns(
        {
            f"teams_{side}": F.expr(f"coalesce(string(teams_{side}), 'unknown_{side}')")
            for side in SIDES
        }
    )


def fill_missing_team_names(
    matches_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each match into two rows with ``match_id``, ``is_home``, ``team``, ``opponent`` and `passthrough_cols`.

    Null team names are filled by `with_named_teams`. Where the source columns exist, each side also gets its own
    stats and probabilities, plus ``gd`` (goals for minus goals against), ``win_flag`` and ``draw_flag``. Both
    flags are 0 if the score is null. The table is scanned once, and columns unused downstream are pruned.
    """
    input_cols = set(matches_df.columns)
    column_mapping = {
        "team": ("teams_home", "teams_away"),
        "opponent": ("teams_away", "teams_home"),
        **{stat: (f"{stat}_home", f"{stat}_away") for stat in (*TEAM_STATS, "chances")},
        "chance_prob": ("home_prob", "away_prob"),
        "chance_draw_prob": ("draw_prob", "draw_prob"),
    }
    select_exprs = []
    for name, (home_col, away_col) in column_mapping.items():
        if {home_col, away_col} <= input_cols:
            dtype = "string" if name in ("team", "opponent") else "double"
            select_exprs.append(
                f"{dtype}(if(is_home = 1, {home_col}, {away_col})) AS {name}"
            )
    if {"goals_home", "goals_away"} <= input_cols:
        goal_diff = "if(is_home = 1, double(goals_home) - goals_away, double(goals_away) - goals_home)"
        select_exprs += [
            f"{goal_diff} AS gd",
            f"if({goal_diff} > 0, 1, 0) AS win_flag",
            f"if({goal_diff} = 0, 1, 0) AS draw_flag",
        ]
    exploded_df = with_named_teams(matches_df).withColumn(
        "is_home", F.expr("explode(array(1, 0))")
    )
    return exploded_df.selectExpr(
        "match_id", "is_home", *select_exprs, *passthrough_cols
    )


def side_order() -> list[Column]:
    """Return chronological sort keys for a team's sides: by match, then home first if a team plays itself."""
    return [F.col("match_id"), F.expr("1 - is_home")]


def pivot_sides(
    sides_df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Pivot to one row per match, with each numeric side column as ``home_COLUMN`` and ``away_COLUMN``."""
    agg_exprs = [
        F.expr(
            f"max(if(is_home = {int(side == 'home')}, {name}, NULL)) AS {side}_{name}"
        )
        for name in columns
        for side in SIDES
    ]
    # Order columns by type: counts vary little between rows, so they compress very well when adjacent.
    cols_by_type = sorted(columns, key=dict(sides_df.dtypes).get)
    reordered_df = sides_df.select(
        *dict.fromkeys(["match_id", *keys, *cols_by_type, "is_home"])
    )
    # A match's two sides rarely share a partition, so aggregating before the shuffle would only widen the rows.
    return reordered_df.repartition("match_id").groupBy(*keys).agg(*agg_exprs)
