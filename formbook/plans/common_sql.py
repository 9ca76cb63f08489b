"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

from formbook.schema import STAT_COLUMNS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in `template` and join the results with `separator`."""
    return separator.join(template.replace("#", name) for name in names)


def trim_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def number(expr: str) -> str:
    """Return SQL that parses `expr` as a finite double or NULL, ignoring percent signs and surrounding whitespace."""
    cleaned = trim_sql(f"replace({expr}, '%', '')")
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND isfinite(TRY_CAST({cleaned} AS DOUBLE)) THEN TRY_CAST({cleaned} AS DOUBLE) END"
    )


def labelled_matches_sql(matches: str = "match_archive", group: str = "1") -> str:
    """Return SQL that fills null team names and adds each match's result, plus its ordinal and split within `group`."""
    return f"""
        SELECT * REPLACE (
                coalesce(teams_home, 'unknown_home') AS teams_home,
                coalesce(teams_away, 'unknown_away') AS teams_away),
            {group} AS part,
            (sign(goals_home - goals_away) + 1)::INT AS result,
            row_number() OVER (PARTITION BY {group} ORDER BY match_id) AS ordinal,
            CASE WHEN ordinal <= floor(count(*) OVER (PARTITION BY {group}) * 0.70::DOUBLE) THEN 'train'
                 WHEN ordinal <= floor(count(*) OVER (PARTITION BY {group}) * 0.85::DOUBLE) THEN 'val'
                 ELSE 'test' END AS split
        FROM {matches}"""


TEXT_ID = f"nullif({trim_sql('match_id')}, '')"
NUMERIC_ID = f"nullif(regexp_extract({trim_sql('match_id')}, '^([0-9]{{1,18}})([.]0*)?$', 1), '')::BIGINT"
COMPLETENESS = expand_template("(# IS NOT NULL)::INT", STAT_COLUMNS, " + ")
