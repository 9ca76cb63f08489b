"""DuckDB reference SQL for the match archive after a CSV round trip."""

from formbook.plans.common_sql import expand_template
from formbook.schema import TEAM_COLUMNS

ARCHIVE_CSV_ROUND_TRIP = f"""
    SELECT * REPLACE ({expand_template("nullif(#, '') AS #", ("league", *TEAM_COLUMNS))}) FROM match_archive"""
