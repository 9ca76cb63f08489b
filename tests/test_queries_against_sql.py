"""Test that every query with reference SQL returns the same columns, types and rows as that SQL."""

import importlib
import importlib.util

import pytest

from formbook.cli import get_named_queries
from tests.support import assert_matches_sql

QUERIES = get_named_queries()


def statement_of(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_query_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), statement_of(name), awkward_dir
    )


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize(
    "name",
    [
        "chronological_split",
        "draw_probability",
        "encode_teams",
        "event_rolling_form",
        "forecast_results",
        "per_league_features",
        "removed_duplicates_audit",
        "strength_to_date",
        "upcoming_match_features",
        "venue_feature_table",
    ],
)
def test_large_table_strategies_match_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), statement_of(name), awkward_dir
    )
