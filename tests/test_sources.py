"""Tests for CSV round trips, the team id map, output folders and keyed tables."""

import itertools
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from formbook.errors import InputError
from formbook.schema import MATCH_SCHEMA
from formbook.sources.csv_files import read_archive_csv, read_external_csv
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.team_map import read_team_map, write_team_map
from tests.support import assert_same_rows, make_table

# Synthetic input covering every character that CSV treats specially.
SPECIAL_CHARS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "\x00",
    "a",
    "\N{DESERET CAPITAL LETTER LONG I}",
]
KEY_VALUE_SCHEMA = "key int, value string"


def test_csv_round_trip_preserves_strings_and_numbers(spark, output):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(SPECIAL_CHARS, repeat=length)
    ]
    texts += ["null", "NA", "\N{ZERO WIDTH NO-BREAK SPACE}x", "x" * 100_000]
    rows = [
        {
            "match_id": index,
            "league": text,
            "season": index % 3 - 1,
            "teams_away": text,
            "xg_home": 0.1 * index,
        }
        for index, text in enumerate(texts)
    ]
    rows.append(
        {
            "match_id": -(2**63),
            "season": 2020,
            "xg_home": 5e-324,
            "xg_away": 1.7e308,
            "goals_home": -1,
        }
    )
    matches_df = make_table(spark, rows, MATCH_SCHEMA)
    for _ in range(2):
        folder = output.csv("matches", matches_df, partition_by=["season"])
    assert sorted(read_archive_csv(spark, folder).collect()) == sorted(
        matches_df.collect()
    )
    assert_same_rows(
        read_archive_csv(spark, folder, ["goals_home", "season"], seasons=[2020]),
        [(-1, 2020)],
    )


def test_read_archive_csv_raises_on_missing_export(spark, output):
    with pytest.raises(InputError, match="not found"):
        read_archive_csv(spark, output.path("matches"))


def test_external_csv_reads_missing_value_tokens_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,a.b\r\n1,NA\r\n2,"x ""y"""\r\n')
    assert_same_rows(
        read_external_csv(spark, str(tmp_path / "a.csv")), [("1", None), ("2", 'x "y"')]
    )


def test_output_does_not_overwrite_unmanaged_files(spark, output):
    unmanaged_file = Path(output.path("matches")) / "keep.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not a result")
    with pytest.raises(InputError, match="no earlier result"):
        output.table("matches", spark.range(1))
    assert unmanaged_file.exists()


def test_team_map_is_sharded_with_consistent_mappings(spark, output):
    teams = [
        (name, team_id) for team_id, name in enumerate(["", ' "B"\n', "Z", "a\\", "é"])
    ]
    path = write_team_map(
        make_table(spark, teams, "team string, team_id bigint"),
        output,
        teams_per_file=2,
    )
    assert_same_rows(read_team_map(spark, path), teams)

    documents = [
        json.loads(text)
        for part in Path(path).glob("*.json")
        if (text := part.read_text("utf-8"))
    ]
    assert len(documents) == 3
    assert {
        "classes": ["é"],
        "id_to_team": {"4": "é"},
        "team_to_id": {"é": 4},
        "first_id": 4,
    } in documents


def test_team_map_rejects_inconsistent_mappings(spark, tmp_path):
    mappings = {
        "classes": ["a", "b"],
        "id_to_team": {"1": "b", "0": "a"},
        "team_to_id": {"a": 0, "b": 1},
    }
    (tmp_path / "good.json").write_text(json.dumps(mappings, indent=2))
    (tmp_path / "bad.json").write_text(
        json.dumps({**mappings, "team_to_id": {"a": 1, "b": 0}})
    )
    assert_same_rows(
        read_team_map(spark, str(tmp_path / "good.json")), [("a", 0), ("b", 1)]
    )
    with pytest.raises(PySparkException, match="views disagree"):
        read_team_map(spark, str(tmp_path / "bad.json")).collect()


def test_keyed_table_returns_latest_row_across_commits_and_snapshots(spark, output):
    table = KeyedTable(output, ["key"], commits_per_snapshot=3)
    expected = {}
    for version in range(6):
        rows = {key: f"v{version}" for key in (version, version + 1, 100 + version % 3)}
        table.commit(make_table(spark, rows.items(), KEY_VALUE_SCHEMA), version)
        expected |= rows
        assert_same_rows(table.read(), expected.items())
    assert any("snapshot" in path for path in table.read().inputFiles())
    assert_same_rows(
        table.changes_after(3),
        [(4, "v4"), (5, "v5"), (6, "v5"), (101, "v4"), (102, "v5")],
    )


def test_keyed_table_ignores_incomplete_commit(spark, output):
    table = KeyedTable(output, ["key"])
    table.commit(make_table(spark, [(1, "first")], KEY_VALUE_SCHEMA), 0)
    output.within("commits").table(
        "version=1", make_table(spark, [(1, "unfinished")], KEY_VALUE_SCHEMA)
    )
    assert_same_rows(table.read(), [(1, "first")])

    table.commit(make_table(spark, [(2, "second")], KEY_VALUE_SCHEMA), 1)
    assert_same_rows(table.read(), [(1, "first"), (2, "second")])
    with pytest.raises(InputError, match="already holds"):
        table.commit(make_table(spark, [], KEY_VALUE_SCHEMA), 1)


def test_keyed_table_compacts_small_commits_without_rewriting_base_layer(spark, output):
    table = KeyedTable(output, ["key"], commits_per_snapshot=2)
    table.commit(
        make_table(spark, [(key, "old") for key in range(1100)], KEY_VALUE_SCHEMA), 0
    )
    table.commit(
        make_table(spark, [(1, "new")], KEY_VALUE_SCHEMA),
        1,
        removed=make_table(spark, [(2,)], "key int"),
        n_added=-1,
    )
    table.commit(make_table(spark, [(-1, "added")], KEY_VALUE_SCHEMA), 2, n_added=1)
    assert spark.read.parquet(output.path("snapshots")).count() == 3
    assert_same_rows(
        table.read_keys(spark.range(-2, 3).toDF("key")),
        [(-1, "added"), (0, "old"), (1, "new")],
    )
    assert table.count() == table.read().count() == 1100


def test_read_keys_does_not_aggregate_base_layer(spark, output):
    table = KeyedTable(output, ["id"])
    table.commit(spark.range(100).selectExpr("id", "'old' AS cell"), 0)
    table.commit(
        spark.range(1).selectExpr("id", "'new' AS cell"), 1, removed=spark.range(1, 2)
    )
    actual_df = table.read_keys(spark.range(3))
    assert_same_rows(actual_df, [(0, "new"), (2, "old")])
    assert "Aggregate" not in actual_df._jdf.queryExecution().optimizedPlan().toString()
