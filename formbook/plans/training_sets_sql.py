"""DuckDB reference SQL for the encoding and splitting queries."""

from formbook.plans.common_sql import (
    COMPLETENESS,
    NUMERIC_ID,
    expand_template,
    labelled_matches_sql,
    number,
)
from formbook.plans.form_sql import FEATURE_LIST, features, team_sides_sql
from formbook.plans.scraped_sql import CLEANED_ROWS
from formbook.schema import CHANCE_COLUMNS, TEAM_STAT_COLUMNS, SIDES, STAT_COLUMNS

_DISTINCT_TEAMS_TEMPLATE = """
    SELECT DISTINCT unnest([coalesce(teams_home, 'unknown_home'), coalesce(teams_away, 'unknown_away')]) AS team
    FROM #"""
_TEAM_ID_JOINS = expand_template(
    "JOIN (SELECT team AS teams_#, team_id AS #_team_id FROM ids) USING (teams_#)",
    SIDES,
    " ",
)


def _team_ids_sql(table_name: str) -> str:
    return f"SELECT team, row_number() OVER (ORDER BY team) - 1 AS team_id FROM ({expand_template(_DISTINCT_TEAMS_TEMPLATE, [table_name])})"


TEAM_ENCODER_MAP = _team_ids_sql("match_archive")

ENCODE_TEAMS = f"""
    WITH ids AS ({TEAM_ENCODER_MAP})
    SELECT match_id, teams_home, teams_away, home_team_id, away_team_id, result FROM ({labelled_matches_sql()}) {_TEAM_ID_JOINS}"""

EXTEND_TEAM_ENCODER = f"""
    WITH known AS ({TEAM_ENCODER_MAP})
    SELECT team, team_id, false AS is_new FROM known
    UNION ALL
    SELECT team, (SELECT count(*) FROM known) + row_number() OVER (ORDER BY team) - 1, true
    FROM ({expand_template(_DISTINCT_TEAMS_TEMPLATE, ["match_updates", "upcoming_matches"], " UNION ")}) ANTI JOIN known USING (team)"""

TEAM_TARGET_ENCODING = f"""
    WITH counted AS (
        SELECT if(is_home = 1, 'home', 'away') AS side, team, win_flag, draw_flag,
            {expand_template("avg(#_flag) OVER (PARTITION BY is_home) AS prior_#", ("win", "draw"))}
        FROM ({team_sides_sql()}) WHERE split = 'train' AND result IS NOT NULL)
    SELECT side, team, count(*) AS played, sum(win_flag)::BIGINT AS wins, sum(draw_flag)::BIGINT AS draws,
        prior_win, prior_draw, {expand_template("(#s + 10 * prior_#) / (played + 10) AS enc_#", ("win", "draw"))}
    FROM counted GROUP BY side, team, prior_win, prior_draw"""

PREPARE_SPLITS = f"SELECT match_id, split, result, {FEATURE_LIST} FROM ({features()})"

RAW_ROWS_TO_SPLITS = f"""
    WITH best AS (
        SELECT * FROM (SELECT * REPLACE ({NUMERIC_ID} AS match_id) FROM ({CLEANED_ROWS})) WHERE match_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {COMPLETENESS} DESC, source_file, line_no) = 1),
    kept AS (
        SELECT match_id, NULL AS season, teams_home, teams_away, {expand_template("#", CHANCE_COLUMNS)},
            {expand_template(number("#") + " AS #", TEAM_STAT_COLUMNS)}
        FROM best),
    ids AS ({_team_ids_sql("kept")})
    SELECT match_id, home_team_id, away_team_id, split, result, {FEATURE_LIST}
    FROM ({features("kept")}) {_TEAM_ID_JOINS}"""

CHRONOLOGICAL_SPLIT = f"SELECT match_id, ordinal, split FROM ({labelled_matches_sql()})"

SPLIT_LABEL_COUNTS = f"""
    SELECT split, count(*) AS n_rows, min(match_id) AS first_id, max(match_id) AS last_id,
        count(*) - count(result) AS dropped, count(result) AS kept, count(*) FILTER (result = 2) AS home_wins,
        count(*) FILTER (result = 1) AS draws, count(*) FILTER (result = 0) AS away_wins
    FROM ({labelled_matches_sql()}) GROUP BY split"""

BALANCED_CLASS_WEIGHTS = f"""
    SELECT match_id, result,
        count(*) OVER () / (count(DISTINCT result) OVER () * count(*) OVER (PARTITION BY result)) AS weight
    FROM ({labelled_matches_sql()}) WHERE split = 'train' AND result IS NOT NULL"""

TRAIN_MEDIAN_FILL = f"""
    SELECT match_id, split,
        {expand_template("coalesce(#, median(#::DOUBLE) FILTER (split = 'train') OVER (), 0) AS #", STAT_COLUMNS)},
        {expand_template("(matches.# IS NULL)::INT", STAT_COLUMNS, " + ")} AS n_filled
    FROM ({labelled_matches_sql()}) matches"""
