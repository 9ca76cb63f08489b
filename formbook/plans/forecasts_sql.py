"""DuckDB reference SQL for the forecast queries."""

from formbook.plans.common_sql import expand_template, labelled_matches_sql
from formbook.plans.form_sql import team_sides_sql

FORECASTS_WITH_RESULTS = f"""
    SELECT calls.*, season, result, if(predicted IN (0, 1, 2), predicted = result, NULL) AS correct
    FROM (SELECT DISTINCT * FROM forecasts) calls LEFT JOIN ({labelled_matches_sql()}) USING (match_id)"""

_PER_CLASS = f"SELECT *, unnest([0, 1, 2]) AS class FROM ({FORECASTS_WITH_RESULTS}) WHERE correct IS NOT NULL"
_CLASS_COUNTS = """
    count(*) FILTER (result = class) AS support, count(*) FILTER (predicted = class) AS n_called,
    count(*) FILTER (result = class AND correct) AS hits"""
_SCORES = ("precision_score", "recall_score", "f1_score")

FORECAST_RESULTS = f"SELECT forecast_id, match_id, forecaster, predicted, result, correct FROM ({FORECASTS_WITH_RESULTS})"

FORECAST_CONFUSION_MATRIX = f"""
    SELECT forecaster, class AS result,
        count(*) FILTER (scored.result = class AND predicted = 0) AS predicted_away,
        count(*) FILTER (scored.result = class AND predicted = 1) AS predicted_draw,
        count(*) FILTER (scored.result = class AND predicted = 2) AS predicted_home
    FROM ({_PER_CLASS}) scored GROUP BY forecaster, class"""

FORECAST_CLASS_REPORT = f"""
    WITH classes AS (
        SELECT forecaster, ['Away Win', 'Draw', 'Home Win'][class + 1] AS label,
            if(hits = 0, 0, hits / n_called) AS precision_score, if(hits = 0, 0, hits / support) AS recall_score,
            if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score, support
        FROM (SELECT forecaster, class, {_CLASS_COUNTS} FROM ({_PER_CLASS}) GROUP BY ALL)
        WHERE support + n_called > 0)
    SELECT * FROM classes
    UNION ALL
    SELECT forecaster, 'macro avg', {expand_template("avg(#)", _SCORES)}, sum(support)::BIGINT FROM classes GROUP BY forecaster
    UNION ALL
    SELECT forecaster, 'weighted avg', {expand_template("sum(# * support) / sum(support)", _SCORES)}, sum(support)::BIGINT
    FROM classes GROUP BY forecaster"""

FORECASTER_RANKING = f"""
    WITH scores AS (
        SELECT season, forecaster, sum(support)::BIGINT AS scored, sum(hits) / sum(support) AS accuracy,
            avg(2 * hits / (support + n_called)) AS macro_f1
        FROM (SELECT season, forecaster, class, {_CLASS_COUNTS} FROM ({_PER_CLASS}) GROUP BY ALL)
        WHERE support + n_called > 0 GROUP BY season, forecaster)
    SELECT *, (row_number() OVER (PARTITION BY season ORDER BY round(macro_f1, 9) DESC, forecaster))::INT AS place
    FROM scores"""

BASELINE_ACCURACY = f"""
    WITH recent AS (
        SELECT match_id, is_home, split, result, coalesce(sum(win_flag) OVER (
            PARTITION BY team ORDER BY match_id, is_home DESC ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS wins
        FROM ({team_sides_sql()})),
    scored AS (
        SELECT match_id, split, result, sign(sum(if(is_home = 1, wins, -wins))) + 1 AS by_form
        FROM recent WHERE result IS NOT NULL GROUP BY ALL),
    commonest AS (
        SELECT result FROM scored WHERE split = 'train' GROUP BY result ORDER BY count(*) DESC, result LIMIT 1),
    calls AS (
        SELECT 'form' AS baseline, split, result = by_form AS correct FROM scored
        UNION ALL SELECT 'majority', split, result = coalesce((SELECT result FROM commonest), 0) FROM scored)
    SELECT baseline, split, count(*) AS n_rows, count(*) FILTER (correct) AS hits, hits / n_rows AS accuracy
    FROM calls GROUP BY baseline, split"""
