"""Match outcomes as labels and predictions: 2 is a home win, 1 a draw and 0 an away win."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.schema import AWAY_WIN, DRAW, HOME_WIN


def result_from_score(home_goals: Column, away_goals: Column) -> Column:
    """Return the outcome label for a score, or null if either goal count is null."""
    return (
        F.when(home_goals > away_goals, HOME_WIN)
        .when(home_goals == away_goals, DRAW)
        .when(home_goals < away_goals, AWAY_WIN)
    )


def match_result() -> Column:
    """Derive the outcome label from ``goals_home`` and ``goals_away``."""
    return result_from_score(F.col("goals_home"), F.col("goals_away"))


def result_or_away_win() -> Column:
    """Return the venue model's label, which defaults to an away win when the score is missing."""
    return F.coalesce(match_result(), F.lit(AWAY_WIN))


def most_likely_result(probabilities: Column | str) -> Column:
    """Return the argmax of the three outcome probabilities, breaking ties by the lowest label."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")
