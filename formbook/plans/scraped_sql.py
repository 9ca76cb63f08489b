"""DuckDB reference SQL for the queries on scraped rows."""

from formbook.plans.common_sql import (
    COMPLETENESS,
    NUMERIC_ID,
    TEXT_ID,
    expand_template,
    number,
)
from formbook.schema import (
    CHANCE_OUTCOMES,
    DETAIL_COLUMNS,
    RAW_MATCH_COLUMNS,
    SIDES,
    STAT_COLUMNS,
)

_PERCENTAGE = number("regexp_replace(chances_#, '[^0-9.-]', '', 'g')")
_REPAIRED = """
    CASE reason
        WHEN 'scaled' THEN if(total = 0, 0, before_# * (100 / total))
        WHEN 'scale_overflow' THEN coalesce(before_# * (100 / total), 0)
        WHEN 'one_missing_filled' THEN coalesce(before_#, 100 - total)
        WHEN 'two_missing_overflow' THEN if(before_# IS NULL, 0, 100)
        WHEN 'two_missing_split' THEN coalesce(before_#, (100 - total) / 2)
        WHEN 'all_missing' THEN if('#' = 'draw', 33.34, 33.33)
        ELSE before_#
    END AS after_#"""

_REPAIRS = f"""
    WITH parsed AS (SELECT *, {expand_template(_PERCENTAGE + " AS before_#", CHANCE_OUTCOMES)} FROM raw_matches),
    judged AS (
        SELECT *,
            {expand_template("coalesce(before_#, 0)", CHANCE_OUTCOMES, " + ")} AS total,
            CASE {expand_template("(before_# IS NULL)::INT", CHANCE_OUTCOMES, " + ")}
                WHEN 0 THEN if(abs(total - 100) > 1e-6, 'scaled', NULL)
                WHEN 1 THEN if(total > 100, 'scale_overflow', 'one_missing_filled')
                WHEN 2 THEN if(total > 100, 'two_missing_overflow', 'two_missing_split')
                ELSE 'all_missing'
            END AS reason
        FROM parsed)
    SELECT *, {expand_template(_REPAIRED, CHANCE_OUTCOMES)} FROM judged"""

CLEANED_ROWS = f"""
    SELECT * REPLACE ({expand_template("round_even(after_# * 100, 0) / 100 AS chances_#", CHANCE_OUTCOMES)})
    FROM ({_REPAIRS})"""

CLEAN_CHANCES = f"""
    SELECT source_file, line_no, match_id, chances_home, chances_away, chances_draw, reason
    FROM ({CLEANED_ROWS})"""

CHANCE_REPAIR_SUMMARY = f"""
    SELECT source_file, coalesce(reason, 'unchanged') AS reason, count(*) AS n_rows,
        {expand_template("count(*) - count(before_#) AS missing_#", CHANCE_OUTCOMES)}
    FROM ({_REPAIRS}) GROUP BY ALL"""

CHANCE_REPAIR_PREVIEW = f"""
    SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY line_no))::INT AS place,
        line_no, reason, {expand_template("before_#", CHANCE_OUTCOMES)}, {expand_template("after_#", CHANCE_OUTCOMES)}
    FROM ({_REPAIRS}) WHERE reason IS NOT NULL QUALIFY place <= 30"""

DRAW_PROBABILITY = f"""
    WITH numbers AS (SELECT source_file, line_no, {expand_template(number("chances_#") + " AS #", SIDES)} FROM raw_matches),
    shares AS (
        SELECT source_file, line_no,
            {expand_template("if(max(#) OVER (PARTITION BY source_file) > 1.5, # / 100, #) AS #_prob", SIDES)}
        FROM numbers)
    SELECT *,
        if(home_prob + away_prob IS NULL, NULL, greatest(0, least(1, 1 - home_prob - away_prob))) AS draw_prob
    FROM shares"""

TYPED_MATCH_ROWS = f"""
    WITH parsed AS (SELECT *, {expand_template(number("#") + " AS number_#", STAT_COLUMNS)} FROM raw_matches)
    SELECT source_file, line_no, {NUMERIC_ID} AS match_id, {expand_template("number_# AS #", STAT_COLUMNS)},
        {expand_template("(parsed.# IS NOT NULL AND number_# IS NULL)::INT", STAT_COLUMNS, " + ")} AS unreadable
    FROM parsed"""

RAW_COLUMN_PROFILE = f"""
    WITH cells AS ({expand_template("SELECT '#' AS column_name, # AS cell FROM raw_matches", STAT_COLUMNS, " UNION ALL ")}),
    numbers AS (SELECT *, {number("cell")} + 0.0 AS value FROM cells)
    SELECT column_name, count(*) - count(cell) AS n_null, count(cell) - count(value) AS n_unreadable,
        count(value) AS n_numbers, count(DISTINCT value) AS n_distinct, min(value) AS min_value,
        max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value
    FROM numbers GROUP BY column_name"""

FIRST_SEEN_MATCHES = f"""
    SELECT match_id, source_file, line_no, teams_home, teams_away, scraped_at::DATE AS first_day,
        count(*) OVER (PARTITION BY match_id) AS sightings
    FROM (SELECT * REPLACE ({TEXT_ID} AS match_id) FROM raw_matches) WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY scraped_at, source_file, line_no) = 1"""

DISTINCT_RAW_ROWS = f"""
    SELECT source_file, min(line_no) AS line_no, {expand_template("#", RAW_MATCH_COLUMNS)}, count(*) AS copies
    FROM raw_matches GROUP BY ALL"""

_RANKED_VERSIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY completeness DESC, source_file, line_no) AS place
    FROM (SELECT * REPLACE ({TEXT_ID} AS match_id), {COMPLETENESS} AS completeness FROM ({DISTINCT_RAW_ROWS}))
    WHERE match_id IS NOT NULL"""

DUPLICATE_MATCH_KEYS = f"""
    SELECT match_id, count(*) AS versions, count(DISTINCT source_file) AS n_files,
        min(completeness) AS min_completeness, max(completeness) AS max_completeness,
        {expand_template("(count(DISTINCT #) > 1)::INT", STAT_COLUMNS, " + ")} AS conflicts
    FROM ({_RANKED_VERSIONS}) GROUP BY match_id HAVING count(*) > 1"""

MOST_COMPLETE_ROWS = f"""
    SELECT match_id, source_file, line_no, completeness, {expand_template("#", DETAIL_COLUMNS)}
    FROM ({_RANKED_VERSIONS}) WHERE place = 1"""

REMOVED_DUPLICATES_AUDIT = f"""
    WITH versions AS ({_RANKED_VERSIONS})
    SELECT lost.source_file, lost.line_no, match_id, lost.completeness,
        kept.source_file AS kept_file, kept.line_no AS kept_line_no, kept.completeness AS kept_completeness
    FROM versions lost JOIN versions kept USING (match_id) WHERE lost.place > 1 AND kept.place = 1"""
