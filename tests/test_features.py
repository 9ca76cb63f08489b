"""Test form features on hand-computed examples, and the validation and output of the encoding and feature jobs."""

import pytest
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.jobs.encode import encode_matches, extend_team_map
from formbook.jobs.features import add_form_features
from formbook.operators.form import FORM_STATS, FormSettings, rolling_form
from formbook.operators.sides import fill_missing_team_names
from formbook.operators.training_tables import build_leak_free_features
from formbook.plans import form_sql
from formbook.plans.form import approx_form_priors
from formbook.schema import MATCH_SCHEMA
from formbook.sources.tables import read_table
from formbook.sources.team_map import read_team_map
from tests.support import assert_same_rows, make_table, read_report, run_sql, to_tuples

RAW_SCHEMA = "` Match_ID` string, Home_Team string, Away_Team string, `GOALS home` string, `GOALS away` string"
RAW_MATCHES = [
    ("30", "A", "B", "0", "0"),
    ("10.0", "A", "B", "3", "1"),
    ("20", "B", "A", "2%", "n/a"),
]


def test_rolling_form_uses_previous_five_matches_and_ignores_nulls(spark):
    xg_values = [1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0]
    matches = [
        {"match_id": match_id, "teams_home": "A", "xg_home": xg}
        for match_id, xg in enumerate(xg_values)
    ]
    form_df = rolling_form(
        fill_missing_team_names(make_table(spark, matches, MATCH_SCHEMA)),
        FormSettings(stats=("xg",)),
    )
    means = [None, 1, 1.5, 1.5, 7 / 3, 3, 4.25]
    counts = [0, 1, 2, 2, 3, 4, 4]
    actual = sorted(
        to_tuples(
            form_df.where("is_home = 1").select(
                "match_id", "xg_roll5", "xg_n5", "matches_played_roll5"
            )
        )
    )
    assert actual == list(zip(range(7), means, counts, [0, 1, 2, 3, 4, 5, 5]))


@pytest.mark.parametrize(
    ("fill", "first_match"),
    [("none", (None, None)), ("zero", (0, 0)), ("median", (1.5, 2.25))],
)
def test_feature_job_parses_aliased_string_columns_and_applies_settings(
    spark, output, fill, first_match
):
    settings = FormSettings(history=1, shrinkage=1, fill=fill, stats=("goals",))
    features_df = add_form_features(
        make_table(spark, RAW_MATCHES, RAW_SCHEMA), output, settings
    )
    assert features_df.columns[:5] == [
        "match_id",
        "home_team",
        "away_team",
        "goals home",
        "goals away",
    ]
    # The three one-match means are 1, 3 and 2, so the prior is 2.
    actual = sorted(
        to_tuples(features_df.select("match_id", "home_goals_shr1", "away_goals_shr1"))
    )
    assert actual == [(10, *first_match), (20, 1.5, 2.5), (30, first_match[0], 2)]
    report = read_report(output.folder)
    assert (report["priors"], report["stat_columns"]["goals_away"]) == (
        {"goals": 2},
        "goals away",
    )


def test_feature_job_rejects_missing_columns_and_duplicate_ids(spark, output):
    with pytest.raises(InputError, match="teams_away, goals_home"):
        add_form_features(
            make_table(spark, RAW_MATCHES, RAW_SCHEMA).drop("Away_Team", "GOALS home"),
            output,
        )
    with pytest.raises(InputError, match="repeated.* 10"):
        add_form_features(
            make_table(spark, [*RAW_MATCHES, ("10", "C", "D", "1", "1")], RAW_SCHEMA),
            output,
        )
    with pytest.raises(ValueError, match="fill"):
        FormSettings(fill="mean")


def test_holdout_matches_do_not_leak_into_training_features(spark, small_dir):
    archive_df = read_table(spark, small_dir, "match_archive")
    settings = FormSettings(stats=("xg",))
    before_df = build_leak_free_features(archive_df, settings)
    first_holdout_id = (
        before_df.where("split != 'train'").agg(F.min("match_id")).first()[0]
    )
    modified_df = archive_df.withColumn(
        "xg_home", F.expr(f"if(match_id >= {first_holdout_id}, 50, xg_home)")
    )
    after_df = build_leak_free_features(modified_df, settings)
    is_unaffected = F.col("match_id") <= first_holdout_id
    assert_same_rows(after_df.where(is_unaffected), before_df.where(is_unaffected))
    assert after_df.agg(F.max("home_xg_shr5")).first()[0] > 5


def test_approx_priors_are_within_rank_error_tolerance(spark, medium_dir):
    form_pdf = run_sql(form_sql.TEAM_ROLLING_FORM, medium_dir).to_pandas()
    priors = to_tuples(approx_form_priors(spark, medium_dir))
    assert sorted(stat for stat, _, _ in priors) == sorted(FORM_STATS)
    for stat, n_values, prior in priors:
        values = form_pdf[f"{stat}_roll5"].dropna()
        assert n_values == len(values)
        assert (
            max((values < prior - 1e-6).sum(), (values > prior + 1e-6).sum())
            <= 0.501 * n_values + 1
        )


def test_encoding_orders_names_by_code_point_and_keeps_all_columns(spark, output):
    fullwidth = "\N{FULLWIDTH LATIN CAPITAL LETTER F}"
    deseret = "\N{DESERET CAPITAL LETTER LONG I}"
    matches = [
        ("100", deseret, "a", "1", "2"),
        ("tbc", "a", None, "1", "1"),
        ("9", "Z", fullwidth, "x", "2"),
    ]
    encode_matches(make_table(spark, matches, RAW_SCHEMA), output)
    encoded_df = spark.read.parquet(output.path("matches"))
    columns = (
        "match_id",
        "away_team",
        "teams_away",
        "home_team_id",
        "away_team_id",
        "result",
    )
    assert to_tuples(encoded_df.select(*columns)) == [
        (9, fullwidth, fullwidth, 0, 3, None),
        (100, "a", "a", 4, 1, 0),
        (None, None, "unknown_away", 1, 2, 1),
    ]


def test_encoding_uses_existing_result_and_lists_headers_on_missing_team_column(
    spark, output
):
    rows = [("A", "B", result) for result in ("2.0", "1.5", "H")]
    matches_df = make_table(
        spark, rows, "teams_home string, teams_away string, Result string"
    )
    assert_same_rows(
        encode_matches(matches_df, output).select("result"), [(2,), (None,), (None,)]
    )
    with pytest.raises(
        InputError, match="teams_home among the headers teams_away, result"
    ):
        encode_matches(matches_df.drop("teams_home"), output)


def test_extending_team_map_in_place_is_idempotent(spark, output):
    schema = "teams_home string, teams_away string"
    encode_matches(make_table(spark, [("M", "B")], schema), output)
    new_matches_df = make_table(spark, [("Z", "M"), ("A", "A")], schema)
    expected = [("B", 0), ("M", 1), ("A", 2), ("Z", 3)]
    for new_ids in ({2, 3}, set()):
        extended_df = extend_team_map(output.path("team_map"), [new_matches_df], output)
        assert_same_rows(
            extended_df,
            [(team, team_id, team_id in new_ids) for team, team_id in expected],
        )
        assert_same_rows(read_team_map(spark, output.path("team_map")), expected)
