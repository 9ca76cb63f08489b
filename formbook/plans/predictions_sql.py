"""DuckDB reference SQL for the softmax feature matrix."""

from formbook.models.data import FORM_FEATURES
from formbook.operators.target_encoding import ENCODED_FEATURES
from formbook.plans.common_sql import expand_template
from formbook.plans.form_sql import features
from formbook.plans.training_sets_sql import TEAM_TARGET_ENCODING
from formbook.schema import SIDES

_RATES = """
    coalesce(#.enc_win, (SELECT max(prior_win) FROM rates WHERE side = '#')) AS #_enc_#win,
    coalesce(#.enc_draw, (SELECT max(prior_draw) FROM rates)) AS #_enc_draw"""
_STANDARDISED = """
    (# - avg(#) FILTER (split = 'train') OVER ())
    / if(stddev_pop(#) FILTER (split = 'train') OVER () < 1e-12, 1, stddev_pop(#) FILTER (split = 'train') OVER ())
    AS #"""

SOFTMAX_FEATURE_MATRIX = f"""
    WITH rates AS ({TEAM_TARGET_ENCODING}),
    encoded AS (
        SELECT matches.*, {expand_template(_RATES, SIDES)}
        FROM ({features()}) matches {expand_template("LEFT JOIN rates # ON #.side = '#' AND #.team = teams_#", SIDES, " ")}
        WHERE result IS NOT NULL)
    SELECT match_id, split, result, {expand_template(_STANDARDISED, FORM_FEATURES + ENCODED_FEATURES)} FROM encoded"""
