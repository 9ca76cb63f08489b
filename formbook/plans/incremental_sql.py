"""DuckDB reference SQL for the stored tables after all updates and streaming input have been processed."""

from formbook.plans.common_sql import COMPLETENESS, expand_template
from formbook.plans.forecasts_sql import FORECASTS_WITH_RESULTS
from formbook.plans.form_sql import rolling_form_sql, team_sides_sql
from formbook.plans.scraped_sql import CLEANED_ROWS, FIRST_SEEN_MATCHES
from formbook.schema import CHANCE_OUTCOMES, MATCH_COLUMNS, TEAM_STATS

UPSERT_MATCH_UPDATES = f"""
    SELECT {expand_template("#", MATCH_COLUMNS)}, update_id
    FROM (SELECT * FROM match_archive UNION ALL BY NAME SELECT * FROM match_updates)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {COMPLETENESS} DESC, update_id NULLS FIRST) = 1"""

REFRESH_TEAM_FORM = f"""
    WITH updated AS ({UPSERT_MATCH_UPDATES})
    SELECT match_id, is_home, team, {expand_template("#_roll5", (*TEAM_STATS, "win_rate", "matches_played"))}
    FROM ({rolling_form_sql("updated")})"""

STREAM_CLEAN_CHANCES = f"""
    SELECT scraped_at::DATE AS scrape_day, coalesce(reason, 'unchanged') AS reason, count(*) AS n_rows,
        {expand_template("avg(chances_#) AS mean_#", CHANCE_OUTCOMES)}
    FROM ({CLEANED_ROWS}) GROUP BY ALL"""

STREAM_FIRST_SEEN_MATCHES = FIRST_SEEN_MATCHES

STREAM_TEAM_FORM = f"""
    SELECT team, count(*) AS n_sides, max(match_id) AS last_match_id,
        {expand_template("avg(#) FILTER (age <= 5) AS #_last5", TEAM_STATS)},
        {expand_template("avg(#_flag) FILTER (age <= 5) AS #_rate_last5", ("win", "draw"))}
    FROM (SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_id DESC, is_home) AS age FROM ({team_sides_sql()}))
    GROUP BY team"""

STREAM_FORECAST_ACCURACY = f"""
    SELECT forecaster, date_trunc('week', made_at)::DATE AS week_start, count(*) AS n_forecasts,
        count(correct) AS scored, count(*) FILTER (correct) AS hits, avg(correct::INT) AS accuracy
    FROM ({FORECASTS_WITH_RESULTS}) GROUP BY ALL"""
