"""Shared fixtures: a Spark session, the sample data in TEST_DATA_DIR, and an edge-case variant of that data."""

import os
from pathlib import Path

import duckdb
import pytest

from formbook import settings
from formbook.runtime import local_builder
from formbook.schema import DETAIL_COLUMNS, RAW_MATCH_COLUMNS
from formbook.sources.output import Output

TINY_LIMITS = {
    settings.MAX_BROADCAST_BYTES: -1,
    settings.MIN_SLICE_ROWS: 2,
    settings.MAX_MEDIAN_ROWS: 60,
    settings.MAX_GROUP_ROWS: 60,
    settings.MAX_DISCOVERED_COLUMNS: 3,
}


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = local_builder("formbook-tests").config(map=spark_conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def tiny_limits(spark):
    """Force small tables through the large-table code paths: slicing, salted joins and iterative narrowing."""
    for limit, value in TINY_LIMITS.items():
        spark.conf.set(limit.key, value)
    yield
    for limit in TINY_LIMITS:
        spark.conf.unset(limit.key)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """Copy the small tables, adding nulls, skewed keys that cover a third of all rows, and degenerate leagues."""
    output_dir = tmp_path_factory.mktemp("awkward")

    def sample_predicate(modulus, salt):
        return f"hash(row_key || '{salt}') % {modulus} = 0"

    def write_table(name, key_expr, nullable_columns, replacements, extra_rows_sql=""):
        null_exprs = ", ".join(
            f"if({sample_predicate(25, column)}, NULL, {column}) AS {column}"
            for column in nullable_columns
        )
        duckdb.sql(f"""
            WITH keyed AS (SELECT *, ({key_expr})::VARCHAR AS row_key FROM '{small_dir}/{name}.parquet'),
            changed AS (SELECT * EXCLUDE (row_key) REPLACE ({null_exprs}) FROM (SELECT * REPLACE ({replacements}) FROM keyed))
            SELECT * FROM changed {extra_rows_sql}""").write_parquet(
            str(output_dir / f"{name}.parquet")
        )

    in_fractions_league = sample_predicate(9, "league")
    write_table(
        "match_archive",
        "match_id",
        DETAIL_COLUMNS,
        f"""
        CASE WHEN {in_fractions_league} THEN 'Fractions/no xg' WHEN {sample_predicate(60, "tiny")} THEN 'tiny' || hash(row_key) % 7
            ELSE league END AS league,
        CASE WHEN {sample_predicate(3, "hot")} THEN 'Hosts' WHEN {sample_predicate(30, "self")} THEN teams_away
            ELSE teams_home END AS teams_home,
        if({sample_predicate(12, "visit")}, 'Hosts', teams_away) AS teams_away,
        if({in_fractions_league}, chances_home / 100, chances_home) AS chances_home,
        if({in_fractions_league}, NULL, xg_home) AS xg_home,
        if({in_fractions_league}, NULL, xg_away) AS xg_away,
        NULL::INT AS deep_home,
        NULL::INT AS deep_away""",
    )
    write_table(
        "match_updates",
        "update_id",
        DETAIL_COLUMNS,
        f"if({sample_predicate(3, 'hot')}, 7, match_id) AS match_id, if({sample_predicate(9, 'new')}, '', teams_away) AS teams_away",
    )
    write_table(
        "upcoming_matches",
        "match_id",
        ["teams_home", "teams_away"],
        f"if({sample_predicate(3, 'hot')}, 'Hosts', teams_home) AS teams_home",
        f"""UNION ALL SELECT match_id, league, season, teams_away, teams_home, NULL
            FROM '{output_dir}/match_archive.parquet' WHERE hash(match_id) % 8 = 0""",
    )
    write_table(
        "raw_matches",
        "source_file || line_no",
        RAW_MATCH_COLUMNS,
        f"if({sample_predicate(3, 'hot')}, chr(160) || '77', match_id) AS match_id, 'x' || deep_home AS deep_home",
    )
    write_table(
        "forecasts",
        "forecast_id",
        ["match_id", "predicted"],
        f"if({sample_predicate(3, 'hot')}, quantile_disc(match_id, 0.5) OVER (), match_id) AS match_id",
    )
    write_table(
        "events",
        "event_id",
        ["ts", "user_id", "value"],
        f"CASE WHEN {sample_predicate(30, 'nan')} THEN 'NaN' WHEN {sample_predicate(30, 'inf')} THEN '-inf' ELSE value END AS value",
        "UNION ALL BY NAME SELECT 3 AS event_id, 1 AS user_id, 2.5::DOUBLE AS value FROM range(500)",
    )
    return str(output_dir)
