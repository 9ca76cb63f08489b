"""DuckDB reference SQL for the form and strength queries."""

from formbook.plans.common_sql import expand_template, labelled_matches_sql
from formbook.schema import TEAM_STATS, SIDES

_STATS = (*TEAM_STATS, "chance_prob", "chance_draw_prob")
_SHRUNK_STATS = (*_STATS, "win_rate")
_VENUE_STATS = ("chances", "xg", "shots", "shots_on_target", "deep", "ppda", "xpts")
_SIDE_FEATURES = [f"{side}_{stat}_shr5" for stat in _SHRUNK_STATS for side in SIDES]
_DIFF_FEATURES = ["xg_diff_shr5", "chance_prob_diff_shr5", "form_diff_shr5"]
FEATURE_LIST = expand_template(
    "#",
    [
        *_SIDE_FEATURES,
        "home_matches_played_roll5",
        "away_matches_played_roll5",
        *_DIFF_FEATURES,
    ],
)

_SHRINKAGE_EXPRS = expand_template(
    "(#_n5 * #_roll5 + 5 * coalesce(prior_#, 0)) / (#_n5 + 5) AS #_shr5", _SHRUNK_STATS
)
_PRIOR_EXPRS = expand_template("median(#_roll5) AS prior_#", _SHRUNK_STATS)
_PIVOT_SIDES = f"""
    SELECT match_id, {expand_template("home.#_shr5 AS home_#_shr5, away.#_shr5 AS away_#_shr5", _SHRUNK_STATS)},
        {expand_template("#.matches_played_roll5 AS #_matches_played_roll5", SIDES)},
        home.xg_shr5 - away.xg_shr5 AS xg_diff_shr5,
        home.chance_prob_shr5 - away.chance_prob_shr5 AS chance_prob_diff_shr5,
        home.win_rate_shr5 - away.win_rate_shr5 AS form_diff_shr5
    FROM shrunk home JOIN shrunk away USING (match_id) WHERE home.is_home = 1 AND away.is_home = 0"""


def team_sides_sql(
    matches: str = "match_archive", group: str = "1", learn_on: str = "true"
) -> str:
    """Return SQL that unpivots matches into one row per team and match."""
    chance_scale = (
        f"if(max(chances_#) FILTER ({learn_on}) OVER (PARTITION BY part) > 1.5, 100, 1)"
    )
    side_queries = [
        f"""
        SELECT match_id, part, season, split, result, {is_home} AS is_home,
            teams_{side} AS team, teams_{opponent_side} AS opponent,
            {expand_template(f"#_{side}::DOUBLE AS #", (*TEAM_STATS, "chances"))}, {side}_prob AS chance_prob,
            if(rest IS NULL, NULL, greatest(0, least(1, rest))) AS chance_draw_prob,
            goals_{side} - goals_{opponent_side} AS gd, if(gd > 0, 1, 0) AS win_flag, if(gd = 0, 1, 0) AS draw_flag
        FROM shares"""
        for is_home, side, opponent_side in ((1, "home", "away"), (0, "away", "home"))
    ]
    return f"""
        WITH shares AS (
            SELECT *, 1 - home_prob - away_prob AS rest
            FROM (SELECT *, {expand_template(f"chances_# / {chance_scale} AS #_prob", SIDES)} FROM ({labelled_matches_sql(matches, group)})))
        {" UNION ALL ".join(side_queries)}"""


def rolling_form_sql(
    matches: str = "match_archive", group: str = "1", learn_on: str = "true"
) -> str:
    """Return SQL that adds rolling means and counts over each team's previous five rows."""
    return f"""
        SELECT *, {expand_template("avg(#) OVER history AS #_roll5, (count(#) OVER history)::INT AS #_n5", _STATS)},
            avg(win_flag) OVER history AS win_rate_roll5, count(*) OVER history AS win_rate_n5,
            avg(draw_flag) OVER history AS draw_rate_roll5, (count(*) OVER history)::INT AS matches_played_roll5
        FROM ({team_sides_sql(matches, group, learn_on)})
        WINDOW history AS (
            PARTITION BY part, team ORDER BY match_id, is_home DESC ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""


def _shrunk_form_sql(
    matches: str = "match_archive", group: str = "1", learn_on: str = "true"
) -> str:
    return f"""
        WITH rolled AS ({rolling_form_sql(matches, group, learn_on)}),
        priors AS (SELECT part, {_PRIOR_EXPRS} FROM rolled WHERE {learn_on} GROUP BY part)
        SELECT *, {_SHRINKAGE_EXPRS} FROM rolled LEFT JOIN priors USING (part)"""


def features(
    matches: str = "match_archive",
    group: str = "1",
    learn_on: str = "true",
    default: str = "0",
) -> str:
    """Return SQL for labelled matches with median-imputed form features, using `default` if there is no median."""
    impute_template = f"coalesce(#, median(#) FILTER ({learn_on}) OVER (PARTITION BY part), {default}) AS #"
    return f"""
        WITH shrunk AS ({_shrunk_form_sql(matches, group, learn_on)})
        SELECT * REPLACE ({expand_template(impute_template, _SIDE_FEATURES + _DIFF_FEATURES)})
        FROM ({labelled_matches_sql(matches, group)}) JOIN ({_PIVOT_SIDES}) USING (match_id)"""


ROLLING_FEATURES = f"SELECT match_id, {FEATURE_LIST} FROM ({features(default='NULL')})"

LEAK_FREE_FEATURES = f"""SELECT match_id, split, {FEATURE_LIST} FROM ({features(learn_on="split = 'train'")})"""

PER_LEAGUE_FEATURES = f"SELECT match_id, league, split, result, {FEATURE_LIST} FROM ({features(group='league')})"

UPCOMING_MATCH_FEATURES = f"""
    WITH played AS ({rolling_form_sql()}),
    waiting AS (
        SELECT match_id, 1 AS is_home, coalesce(teams_home, 'unknown_home') AS team FROM upcoming_matches
        UNION ALL SELECT match_id, 0, coalesce(teams_away, 'unknown_away') FROM upcoming_matches),
    history AS (
        SELECT waiting.match_id, waiting.is_home, {expand_template("#", _STATS)}, win_flag AS win_rate
        FROM waiting LEFT JOIN played ON played.team = waiting.team AND played.match_id < waiting.match_id
        QUALIFY row_number() OVER (
            PARTITION BY waiting.match_id, waiting.is_home ORDER BY played.match_id DESC, played.is_home) <= 5),
    means AS (
        SELECT match_id, is_home, 1 AS part, count(win_rate)::INT AS matches_played_roll5,
            {expand_template("avg(#) AS #_roll5, count(#) AS #_n5", _SHRUNK_STATS)}
        FROM history GROUP BY match_id, is_home),
    priors AS (SELECT part, {_PRIOR_EXPRS} FROM played GROUP BY part),
    shrunk AS (SELECT *, {_SHRINKAGE_EXPRS} FROM means LEFT JOIN priors USING (part))
    {_PIVOT_SIDES}"""

TEAM_MATCH_ROWS = f"""
    SELECT match_id, is_home, team, opponent, {expand_template("#", _STATS)}, win_flag, draw_flag FROM ({team_sides_sql()})"""

TEAM_ROLLING_FORM = f"""
    SELECT match_id, is_home, team, {expand_template("#_roll5, #_n5", _STATS)},
        win_rate_roll5, draw_rate_roll5, matches_played_roll5
    FROM ({rolling_form_sql()})"""

TEAM_SHRUNK_FORM = f"SELECT match_id, is_home, team, {expand_template('#_shr5', _SHRUNK_STATS)} FROM ({_shrunk_form_sql()})"

_PRIOR_ROW = "SELECT '#' AS stat, count(#_roll5) AS n_values, coalesce(median(#_roll5), 0) AS prior FROM rolled"
FORM_PRIORS = f"WITH rolled AS ({rolling_form_sql()}) {expand_template(_PRIOR_ROW, _SHRUNK_STATS, ' UNION ALL ')}"

_XG_HISTORY = """(
    SELECT # AS history_length, split, xg, avg(xg) OVER history AS m, count(xg) OVER history AS n FROM sides
    WINDOW history AS (PARTITION BY team ORDER BY match_id, is_home DESC ROWS BETWEEN # PRECEDING AND 1 PRECEDING))"""
SHRINKAGE_SWEEP = f"""
    WITH sides AS ({team_sides_sql()}),
    trials AS (
        SELECT *, unnest([0, 2, 5, 10]) AS shrinkage,
            coalesce(median(m) FILTER (split = 'train') OVER (PARTITION BY history_length), 0) AS prior
        FROM ({expand_template(_XG_HISTORY, ("3", "5", "10"), " UNION ALL ")}))
    SELECT history_length, shrinkage, prior, count(xg) FILTER (split = 'val') AS n_sides,
        sqrt(avg((if(n = 0, prior, (n * m + shrinkage * prior) / (n + shrinkage)) - xg) ** 2)
            FILTER (split = 'val')) AS rmse
    FROM trials GROUP BY ALL"""

EVENT_ROLLING_FORM = """
    WITH rolled AS (
        SELECT event_id, user_id,
            if(user_id IS NULL, NULL, count(value) OVER history)::INT AS value_n5,
            if(user_id IS NULL, NULL, avg(value) OVER history) AS value_roll5
        FROM (SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM events)
        WINDOW history AS (
            PARTITION BY user_id ORDER BY ts NULLS LAST, event_id NULLS LAST, value NULLS LAST
            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
    SELECT * EXCLUDE (prior),
        if(user_id IS NULL, prior, (value_n5 * value_roll5 + 5 * prior) / (value_n5 + 5)) AS value_shr5
    FROM (SELECT *, coalesce(median(value_roll5) OVER (), 0) AS prior FROM rolled)"""

VENUE_ROLLING_FORM = f"""
    SELECT match_id, is_home, team, (count(*) OVER history)::INT AS played,
        {expand_template("avg(#) OVER history AS rolling_#", (*_VENUE_STATS, "gd"))},
        coalesce(avg(win_flag) OVER history, 0.5) AS form
    FROM ({team_sides_sql()})
    WINDOW history AS (PARTITION BY team, is_home ORDER BY match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

_APPEARANCES = f"SELECT team, match_id, max(win_flag) AS won FROM ({team_sides_sql()}) GROUP BY ALL"

TEAM_STRENGTH = f"""
    SELECT team, count(*) AS played, sum(won)::BIGINT AS wins, avg(won) AS strength
    FROM ({_APPEARANCES}) GROUP BY team"""

STRENGTH_TO_DATE = f"""
    WITH records AS (
        SELECT team, match_id, count(*) OVER earlier AS played, avg(won) OVER earlier AS strength
        FROM ({_APPEARANCES})
        WINDOW earlier AS (PARTITION BY team ORDER BY match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT matches.match_id, {expand_template("#.played AS #_played", SIDES)}, {expand_template("#.strength AS #_strength", SIDES)},
        home.strength - away.strength AS strength_diff
    FROM ({labelled_matches_sql()}) matches
    {expand_template("JOIN records # ON #.match_id = matches.match_id AND #.team = teams_#", SIDES, " ")}"""

_MEAN_FILL = "coalesce(#, avg(#) OVER ()) AS #"
_FILLED_FIRST = [f"rolling_{stat}_{side}" for stat in _VENUE_STATS for side in SIDES]
_FILLED_LAST = [
    "rolling_gd_home",
    "rolling_gd_away",
    "home_strength",
    "away_strength",
    "strength_diff",
    "gd_diff",
]
VENUE_FEATURE_TABLE = f"""
    WITH teams AS (
        SELECT team, strength, row_number() OVER (ORDER BY team) - 1 AS team_id,
            team IN (SELECT teams_home FROM ({labelled_matches_sql()})) AS hosted
        FROM ({TEAM_STRENGTH})),
    known AS (
        SELECT match_id, is_home, team_id, if(hosted, form, 0.5) AS form, if(hosted, strength, NULL) AS strength,
            {expand_template("if(hosted, rolling_#, NULL) AS #", (*_VENUE_STATS, "gd"))}
        FROM ({VENUE_ROLLING_FORM}) JOIN teams USING (team)),
    paired AS (
        SELECT match_id, {expand_template("#.team_id AS #_team", SIDES)},
            {expand_template("home.# AS rolling_#_home, away.# AS rolling_#_away", (*_VENUE_STATS, "gd"))},
            {expand_template("#.form AS #_form", SIDES)}, {expand_template("#.strength AS #_strength", SIDES)}
        FROM known home JOIN known away USING (match_id) WHERE home.is_home = 1 AND away.is_home = 0),
    compared AS (
        SELECT *, home_form - away_form AS form_diff, rolling_xg_home - rolling_xg_away AS xg_diff,
            home_strength - away_strength AS strength_diff, rolling_gd_home - rolling_gd_away AS gd_diff
        FROM (SELECT * REPLACE ({expand_template(_MEAN_FILL, _FILLED_FIRST)}) FROM paired))
    SELECT compared.* REPLACE ({expand_template(_MEAN_FILL, _FILLED_LAST)}), coalesce(result, 0) AS result
    FROM compared JOIN ({labelled_matches_sql()}) USING (match_id)"""

OPPONENT_ADJUSTED_STRENGTH = f"""
    WITH RECURSIVE meetings AS (SELECT team, opponent, gd FROM ({team_sides_sql()}) WHERE gd IS NOT NULL AND team != opponent),
    ratings AS (
        SELECT DISTINCT 0 AS pass, team, 0::BIGINT AS played, 0::DOUBLE AS rating FROM meetings
        UNION ALL
        SELECT pass + 1, meetings.team, count(*), sum(gd + rating) / (count(*) + 5)
        FROM meetings JOIN ratings ON ratings.team = opponent WHERE pass < 20 GROUP BY pass, meetings.team)
    SELECT team, final.played, final.rating, abs(final.rating - previous.rating) AS last_change
    FROM ratings final JOIN ratings previous USING (team) WHERE final.pass = 20 AND previous.pass = 19"""
