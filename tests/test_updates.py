"""Tests for upserting into the match store and incrementally refreshing the form store."""

import pytest
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.jobs.updates import (
    form_store,
    refresh_form,
    store_archive,
    upsert_matches,
)
from formbook.plans.incremental import stream_team_form
from formbook.plans.incremental_sql import REFRESH_TEAM_FORM, UPSERT_MATCH_UPDATES
from formbook.schema import MATCH_SCHEMA
from formbook.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_table,
    read_report,
    scans_of,
)

UPDATE_SCHEMA = f"update_id bigint, {MATCH_SCHEMA}"


def test_upsert_audits_rejected_and_replaced_rows_and_counts_changes(spark, output):
    archive = [{"match_id": match_id, "goals_home": 1} for match_id in (1, 2, 3)]
    store_archive(make_table(spark, archive, MATCH_SCHEMA), output)
    updates = [
        {"update_id": 10, "match_id": 1, "goals_home": 9},
        {"update_id": 12, "match_id": 2, "goals_home": 4, "goals_away": 4},
        {"update_id": 11, "match_id": 2, "xg_home": 0.5, "goals_away": 2},
        {"update_id": 13, "match_id": 4},
    ]
    merged_df = upsert_matches(make_table(spark, updates * 2, UPDATE_SCHEMA), output)
    expected = [(1, None, 1), (2, 11, None), (3, None, 1), (4, 13, None)]
    assert_same_rows(merged_df.select("match_id", "update_id", "goals_home"), expected)
    assert read_report(output.folder) == {
        "version": 1,
        "inserted": 1,
        "replaced": 1,
        "untouched": 2,
    }
    audit_df = spark.read.parquet(output.path("audit")).select(
        "match_id", "update_id", "outcome", "version"
    )
    assert_same_rows(
        audit_df,
        [(1, 10, "rejected", 1), (2, None, "replaced", 1), (2, 12, "rejected", 1)],
    )


def test_late_match_or_team_rename_rewrites_only_affected_form_rows(spark, output):
    def make_match(match_id, **overrides):
        return {
            "match_id": match_id,
            "teams_home": "A",
            "teams_away": f"B{match_id}",
            "xg_home": match_id,
            **overrides,
        }

    store_archive(
        make_table(spark, map(make_match, range(0, 300, 10)), MATCH_SCHEMA), output
    )
    refresh_form(output)
    updates = [
        make_match(55, update_id=1),
        make_match(200, update_id=2, teams_home="Renamed", deep_home=1),
    ]
    upsert_matches(make_table(spark, updates, UPDATE_SCHEMA), output)
    refresh_form(output)

    next_five_keys = [
        (match_id, "A")
        for start in (60, 210)
        for match_id in range(start, start + 50, 10)
    ]
    changes_df = form_store(output).changes_after(0).select("match_id", "team")
    assert_same_rows(
        changes_df,
        [(55, "A"), (55, "B55"), (200, "Renamed"), (200, "B200"), *next_five_keys],
    )
    refresh_form(output)
    assert form_store(output).version() == 1


def test_batched_upserts_match_reference_and_are_idempotent(spark, awkward_dir, output):
    updates_df = read_table(spark, awkward_dir, "match_updates")
    in_first_batch = F.col("update_id") < updates_df.agg(F.avg("update_id")).first()[0]
    store_archive(read_table(spark, awkward_dir, "match_archive"), output)
    refresh_form(output)
    for batch_df in (
        updates_df.filter(in_first_batch),
        updates_df.filter(~in_first_batch),
        updates_df,
    ):
        merged_df = upsert_matches(batch_df, output)
    assert_matches_sql(merged_df, UPSERT_MATCH_UPDATES, awkward_dir)
    assert read_report(output.folder)["untouched"] == merged_df.count()
    assert_matches_sql(refresh_form(output), REFRESH_TEAM_FORM, awkward_dir)


def generate_matches(spark, n_matches):
    matches_df = spark.range(n_matches).selectExpr(
        "id AS match_id",
        "string(id % 10007) AS teams_home",
        "string(id * 7 % 10009) AS teams_away",
    )
    return make_table(spark, [], MATCH_SCHEMA).unionByName(
        matches_df, allowMissingColumns=True
    )


def test_single_upsert_and_refresh_avoid_full_table_scans(spark, output):
    store_archive(generate_matches(spark, 20_000), output)
    refresh_form(output)
    update = {
        "update_id": 1,
        "match_id": 5,
        "teams_home": "5",
        "teams_away": "35",
        "xg_home": 1.0,
    }
    with scans_of(spark, output.folder) as upsert_rows_read:
        upsert_matches(make_table(spark, [update], UPDATE_SCHEMA), output)
    with scans_of(spark, output.folder) as refresh_rows_read:
        form_df = refresh_form(output)
    assert (
        0 < sum(upsert_rows_read) < 0.1 * 20_000
        and 0 < sum(refresh_rows_read) < 0.15 * 40_000
    )
    expected = [
        (match_id, "5")
        for match_id in range(6, 20_000)
        if 5 in (match_id % 10007, match_id * 7 % 10009)
    ]
    assert_same_rows(
        form_df.filter("xg_roll5 IS NOT NULL").select("match_id", "team"), expected
    )


def test_single_match_micro_batch_avoids_full_table_scan(spark, tmp_path, output):
    for n_matches in (20_000, 1):
        generate_matches(spark, n_matches).write.mode("append").parquet(
            str(tmp_path / "match_archive.parquet")
        )
        with scans_of(spark, output.folder) as rows_read:
            form_df = stream_team_form(spark, str(tmp_path), output.folder)
    assert 0 < sum(rows_read) < 0.15 * form_df.count()


def test_store_archive_rejects_different_source(spark, output):
    for _ in range(2):
        store_archive(generate_matches(spark, 1), output, source="first")
    with pytest.raises(InputError, match="was started from first"):
        store_archive(generate_matches(spark, 2), output, source="second")


def test_refresh_compares_form_rows_without_join_or_aggregation(
    spark, output, monkeypatch
):
    store_archive(generate_matches(spark, 50), output)
    refresh_form(output)
    upsert_matches(
        make_table(
            spark, [{"update_id": 1, "match_id": 5, "xg_home": 1.0}], UPDATE_SCHEMA
        ),
        output,
    )
    committed = []
    monkeypatch.setattr(
        type(form_store(output)),
        "commit",
        lambda _, rows, *args, **kwargs: committed.append(rows),
    )
    refresh_form(output)
    plan = committed[0]._jdf.queryExecution().optimizedPlan().toString()
    assert not [
        node
        for node in plan.splitlines()
        if "roll5" in node and ("Join" in node or "Aggregate" in node)
    ]
