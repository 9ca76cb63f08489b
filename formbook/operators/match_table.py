"""Normalize a match table with any known header variants, and typed or string columns, to the standard schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.functions.headers import chance_rule, find_goal_pair, stat_rule
from formbook.functions.outcomes import result_from_score
from formbook.functions.text import column, column_as_id, column_as_double
from formbook.schema import DETAIL_COLUMNS, SIDES, STAT_COLUMNS, TEAM_COLUMNS
from formbook.settings import MAX_DISCOVERED_COLUMNS

OVERFLOW_COLUMN = "further_cells"


class MatchSummary(NamedTuple):
    n_matches: int
    max_chances_home: float | None
    max_chances_away: float | None


class DiscoveredNames(NamedTuple):
    """Names discovered in the data that become separate output columns."""

    names: list[str]
    is_complete: bool
    """Whether `names` includes every name in the data."""


def find_match_columns(
    matches: DataFrame, required: Sequence[str] = ()
) -> dict[str, str]:
    """Map standard column names to the matching source columns of a table with normalized headers."""
    headers = matches.columns
    column_map = {
        name: stat_rule(*name.rsplit("_", 1)).find(headers) for name in DETAIL_COLUMNS
    }
    column_map["chances_draw"] = column_map["chances_draw"] or chance_rule("draw").find(
        headers
    )
    column_map["match_id"] = "match_id" if "match_id" in headers else None
    missing = [name for name in required if not column_map[name]]
    if missing:
        raise InputError(
            f"no column for {', '.join(missing)} among the headers {', '.join(headers)}"
        )
    return {name: header for name, header in column_map.items() if header}


def standardize_matches(matches: DataFrame, column_map: dict[str, str]) -> DataFrame:
    """Select ``match_id``, the team names and all stats cast to double. Stats missing from `column_map` are null."""
    null_stat = F.lit(None).cast("double")
    return matches.select(
        column_as_id(matches, "match_id").alias("match_id"),
        *[column(column_map[name]).alias(name) for name in TEAM_COLUMNS],
        *[
            (
                column_as_double(matches, column_map[name])
                if name in column_map
                else null_stat
            ).alias(name)
            for name in STAT_COLUMNS
        ],
    )


def resolve_result_column(matches: DataFrame) -> Column | None:
    """Return the ``result`` column as integers, or derive it from the goal columns. Return None if neither exists."""
    if "result" in matches.columns:
        result = column_as_double(matches, "result")
        return F.when(result == F.rint(result), result.try_cast("int"))
    goal_cols = find_goal_pair(matches.columns)
    return (
        result_from_score(*[column_as_double(matches, name) for name in goal_cols])
        if goal_cols
        else None
    )


def validate_and_summarize(matches: DataFrame) -> MatchSummary:
    """Summarize the matches in one pass, raising `InputError` if a ``match_id`` is null or duplicated.

    The ID is both the primary key and the chronological sort key.
    """
    max_chances = [F.max(f"chances_{side}").alias(f"chances_{side}") for side in SIDES]
    per_id = matches.groupBy("match_id").agg(F.count("*").alias("copies"), *max_chances)
    first_invalid_id = F.expr(
        "min(struct(match_id)) FILTER (WHERE copies > 1 OR match_id IS NULL)"
    )
    invalid_row, *summary = per_id.agg(
        first_invalid_id, F.count("*"), *max_chances
    ).first()
    if invalid_row is not None:
        raise InputError(
            f"match_id must be a unique number, but is repeated or missing: {invalid_row.match_id}"
        )
    return MatchSummary(*summary)


def find_most_frequent_names(
    names_df: DataFrame, standard: Sequence[str]
) -> DiscoveredNames:
    """Return the `standard` names present plus the `MAX_DISCOVERED_COLUMNS` most frequent others, sorted.

    `names_df` must have a single string column.
    """
    limit = MAX_DISCOVERED_COLUMNS.read(names_df.sparkSession)
    counts = names_df.toDF("name").groupBy("name").count()
    ranked = counts.orderBy(
        ~F.col("name").isin(*standard), F.desc("count"), "name"
    ).take(len(standard) + limit + 1)
    extra_names = [name for name, _ in ranked if name not in standard]
    return DiscoveredNames(
        sorted([name for name, _ in ranked if name in standard] + extra_names[:limit]),
        len(extra_names) <= limit,
    )
