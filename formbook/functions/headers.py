"""Resolve column name aliases across match files.

A rule can search one table's column names or an array column of headers, which lets Spark resolve
many files at once. Rules expect trimmed, lowercase headers unless documented otherwise.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.text import WHITE_SPACE

# Known header variants, each list in priority order.
SIDE_SEPARATORS = ("_", " ", "", "-")
STAT_ALIASES = {
    "chances": ("chance", "chances"),
    "shots_on_target": ("shots_on_target", "shots on target", "shotsontarget"),
}
GOAL_PAIRS = (
    ("goals_home", "goals_away"),
    ("home_goals", "away_goals"),
    ("score_home", "score_away"),
    ("home_score", "away_score"),
    ("fthg", "ftag"),
)


@dataclass(frozen=True)
class HeaderRule:
    """Selects the first of `names` that is present, falling back to the first header matching `pattern`."""

    names: tuple[str, ...] = ()
    pattern: str | None = None

    def find(self, headers: Sequence[str]) -> str | None:
        """Apply the rule to the column names of one table."""
        candidates = [name for name in self.names if name in headers]
        if self.pattern:
            candidates += [
                header for header in headers if re.search(self.pattern, header)
            ]
        return candidates[0] if candidates else None

    def find_in_array(self, headers: Column | str) -> Column:
        """Apply the rule to an array column that holds one file's headers per row."""
        candidates = []
        if self.names:
            candidates.append(F.array_intersect(F.lit(list(self.names)), headers))
        if self.pattern:
            candidates.append(
                F.filter(headers, lambda header: header.rlike(self.pattern))
            )
        return F.get(F.concat(*candidates), 0)


def stat_rule(stat: str, side: str) -> HeaderRule:
    """Build the rule for one side's statistic, or its team name when `stat` is ``teams``."""
    if stat == "teams":
        return HeaderRule((f"teams_{side}",), rf"(?s)\A(?=.*team).*{side}")
    aliases = STAT_ALIASES.get(stat, (stat,))
    return HeaderRule(
        tuple(
            alias + separator + side
            for alias in aliases
            for separator in SIDE_SEPARATORS
        )
    )


def chance_rule(outcome: str) -> HeaderRule:
    """Build a case-insensitive rule for the scraped home, away or draw percentage."""
    return HeaderRule(pattern=rf"(?is)\A\s*chances.*_{outcome}\s*$")


def fuzzy_goal_rule(side: str) -> HeaderRule:
    """Build the fallback rule for a side's goals: a header containing ``goal`` and the side or its initial."""
    return HeaderRule(pattern=rf"(?s)\A(?=.*goal).*(?:{side}|_{side[0]}$)")


def find_goal_pair(headers: Sequence[str]) -> tuple[str, str] | None:
    """Return the home and away goal column names, or None if no pair is found."""
    fuzzy_pair = (
        fuzzy_goal_rule("home").find(headers),
        fuzzy_goal_rule("away").find(headers),
    )
    return next(
        (pair for pair in (*GOAL_PAIRS, fuzzy_pair) if set(pair) <= set(headers)), None
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, keeping the first column when names collide."""
    names = [name.strip(WHITE_SPACE).lower() for name in df.columns]
    duplicate_aliases = {
        index: f"REPEATED {index}"
        for index, name in enumerate(names)
        if name in names[:index]
    }
    renamed = df.toDF(
        *[duplicate_aliases.get(index, name) for index, name in enumerate(names)]
    )
    return renamed.drop(*duplicate_aliases.values())
