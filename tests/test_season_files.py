"""Tests for reading and merging season files, using the standard library's CSV parser as the reference.

The edge-case files are synthetic.
"""

import json
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formbook.errors import InputError
from formbook.functions.headers import GOAL_PAIRS, find_goal_pair, stat_rule
from formbook.jobs.merge import merge_season_files, report_season_merge
from formbook.operators.season_files import RECORDS_PER_BLOCK, REQUIRED_COLUMNS
from formbook.plans import seasons
from formbook.plans.incremental import stream_season_merge
from formbook.schema import TEAM_STATS, SIDES
from formbook.sources.csv_files import read_file_folder, stream_file_folder
from tests import brute_force
from tests.brute_force import decimal
from tests.support import assert_same_rows, make_table, read_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
THREE_BLOCK_CSV = "".join(
    f"m{n % 900},{n},7\n" for n in range(2 * RECORDS_PER_BLOCK + 1)
)
EDGE_CASE_FILES = {
    "empty_2020_clean.csv": "",
    "blank_2020_clean.csv": f"{BOM}\r\n\n",
    "header+only_2020_clean.csv": "match_id, XG_home ",
    "a1999clean.csv b-2021-CLEAN.csv": "\r\n".join(
        [
            f'{BOM}"Match ID",match_id,,Season,a.b',
            "",
            "1,2,3,4,5,6",
            "1,2,3,4,5",
            "1,9",
            "",
        ]
    ),
    "quoted_2022_clean.csv": 'match_id,teams_home,notes\n" 1 ","a ""b"", c","x\r\n\ny"\n""\n \n"NA",""""\n2,NA ,',
    "long_2022_clean.csv": 'match_id,notes,goal_h,away goals\n3,"'
    + 'a"",\n' * 20_000
    + '",2%,1\n4,5" nail,1e0,+1',
    "typed_2023_clean.csv": "match_id,Result,big,huge\n5, 2.0,"
    + "9" * 400
    + ",1e999\n6,3,-1%,.5\n",
    "many_2024_clean.csv": "match_id,fthg,ftag\n" + THREE_BLOCK_CSV,
    "2024_clean.csv": "match_id\n1\n",
}


@pytest.fixture(scope="module")
def files(medium_dir):
    modified_at = datetime(2024, 1, 1)
    edge_cases = [
        {"file_name": name, "modified_at": modified_at, "csv_text": text}
        for name, text in EDGE_CASE_FILES.items()
    ]
    return read_rows(medium_dir, "season_files") + edge_cases


@pytest.fixture(scope="module")
def parsed(files):
    return brute_force.season_files(files)


@pytest.fixture(scope="module")
def data_dir(files, tmp_path_factory):
    folder = tmp_path_factory.mktemp("seasons")
    pq.write_table(pa.Table.from_pylist(files), folder / "season_files.parquet")
    return str(folder)


def make_files_table(spark, files):
    return make_table(spark, files.items(), "file_name string, csv_text string")


def read_report_text(output):
    return "".join(
        part.read_text() for part in sorted(Path(output.path("report")).glob("*.txt"))
    )


def test_season_file_rows(spark, data_dir, parsed):
    expected = [
        (file.name, record_no, file.season, *file.standard(record).values())
        for file in parsed
        for record_no, record in enumerate(file.records, 1)
    ]
    assert_same_rows(seasons.season_file_rows(spark, data_dir), expected)


def test_season_file_catalog(spark, data_dir, files, parsed):
    expected = {file["file_name"]: (False, None, None, None, None) for file in files}
    for file in parsed:
        columns = [header.replace(" ", "_") for header in file.headers]
        missing = ",".join(name for name in REQUIRED_COLUMNS if name not in columns)
        expected[file.name] = (
            True,
            file.season,
            len(columns),
            len(file.records),
            missing,
        )
    assert_same_rows(
        seasons.season_file_catalog(spark, data_dir),
        [(name, *row) for name, row in expected.items()],
    )


def test_resolve_stat_columns(spark, data_dir, parsed):
    expected = [
        (file.name, stat, side, stat_rule(stat, side).find(file.headers))
        for file in parsed
        for stat in ("teams", "chances", *TEAM_STATS)
        for side in SIDES
    ]
    assert_same_rows(seasons.resolve_stat_columns(spark, data_dir), expected)


def test_file_result_labels(spark, data_dir, parsed):
    def derive_label(file, record):
        if "result" in file.headers:
            return "given", {0: 0, 1: 1, 2: 2}.get(decimal(file.cell(record, "result")))
        if not (goal_pair := find_goal_pair(file.headers)):
            return "none", None
        home, away = (decimal(file.cell(record, header)) for header in goal_pair)
        result = None if None in (home, away) else (home >= away) + (home > away)
        return "named" if goal_pair in GOAL_PAIRS else "fuzzy", result

    expected = [
        (file.name, n, *derive_label(file, record))
        for file in parsed
        for n, record in enumerate(file.records, 1)
    ]
    assert {label_source for _, _, label_source, _ in expected} == {
        "given",
        "named",
        "fuzzy",
        "none",
    }
    assert_same_rows(seasons.file_result_labels(spark, data_dir), expected)


def test_infer_column_types(spark, data_dir, parsed):
    def profile_column(values):
        non_null = [value for value in values if value is not None]
        stripped = [value.replace("%", "").strip() for value in non_null]
        is_type = {
            "empty": not stripped,
            "integer": all(re.fullmatch("[+-]?[0-9]+", value) for value in stripped),
            "decimal": all(decimal(value) is not None for value in stripped),
            "text": True,
        }
        return (
            next(filter(is_type.get, is_type)),
            any("%" in value for value in non_null),
            len(values) - len(non_null),
        )

    expected = [
        (
            file.name,
            index + 1,
            header,
            *profile_column([record[index] for record in file.records]),
        )
        for file in parsed
        for index, header in enumerate(file.headers)
    ]
    assert_same_rows(seasons.infer_column_types(spark, data_dir), expected)


def test_merge_report(spark, data_dir, parsed, output):
    n_loaded = sum(len(file.records) for file in parsed)
    ids = Counter(
        (file.standard(record)["match_id"] or "").strip()
        for file in parsed
        for record in set(file.records)
    )
    n_distinct = ids.total()
    n_missing_id = ids.pop("")
    n_duplicate_ids = sum(count > 1 for count in ids.values())
    n_removed = ids.total() - len(ids)
    expected = (
        len(parsed),
        n_loaded,
        n_distinct,
        n_loaded - n_distinct,
        n_missing_id,
        n_duplicate_ids,
        n_removed,
        len(ids),
    )
    assert_same_rows(seasons.merge_report(spark, data_dir, output.folder), [expected])
    report = read_report_text(output)
    assert all(
        part in report
        for part in (
            f"rows_loaded: {n_loaded}",
            "xpts_away",
            *[file.name for file in parsed],
        )
    )


@pytest.mark.parametrize("merge", [seasons.merge_seasons, stream_season_merge])
def test_merge_keeps_most_complete_record(spark, data_dir, files, merge):
    assert_same_rows(merge(spark, data_dir), brute_force.merged_seasons(files))


def test_merge_audits_dropped_records_and_clears_stale_audit(spark, output):
    files = {
        "a_2020_clean.csv": "match_id,XG_home,Season\n1,,x\n1,,x\n2,0.5,y\n ,1,z\n",
        "b_2021_clean.csv": "a.b,xg_home,match_id\nfuller,junk, 1\ntied,0.7,2\n",
    }
    merged_df = merge_season_files(make_files_table(spark, files), output)
    assert_same_rows(
        merged_df.select("match_id", "season", "xg_home", "`a.b`", "file_season"),
        [("1", 2021, "junk", "fuller", None), ("2", 2020, "0.5", None, "y")],
    )
    audit_df = spark.read.parquet(output.path("removed_duplicates")).select(
        "match_id", "completeness", "kept_file"
    )
    assert_same_rows(
        audit_df, [("1", 0, "b_2021_clean.csv"), ("2", 1, "a_2020_clean.csv")]
    )
    assert_same_rows(
        spark.read.parquet(output.path("without_id")).select(
            "record_no", "file_season"
        ),
        [(4, "z")],
    )
    assert "stat columns scored: xg_home\n" in read_report_text(output)

    merge_season_files(
        make_files_table(spark, {"a_2020_clean.csv": "match_id\n1\n"}), output
    )
    assert spark.read.parquet(output.path("removed_duplicates")).isEmpty()


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"notes.txt": "match_id\n1"}, "no file is named"),
        ({"a_2020_clean.csv": "game\n1"}, "match_id"),
    ],
)
def test_merge_raises_on_invalid_input_files(spark, output, files, message):
    with pytest.raises(InputError, match=message):
        merge_season_files(make_files_table(spark, files), output)


def test_read_file_folder_returns_file_names_and_contents(spark, tmp_path):
    folder = tmp_path / "season files"
    files = {
        **EDGE_CASE_FILES,
        "100%/no text_2020_clean.csv": "",
        "100%/nested.csv": "x",
    }
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    assert_same_rows(read_file_folder(spark, str(folder)), files.items())


@pytest.mark.parametrize("read", [read_file_folder, stream_file_folder])
@pytest.mark.parametrize("name", ["_b_2021_clean.csv", "deep/er/.b_2021_clean.csv"])
def test_hidden_file_raises_error_with_file_name(spark, tmp_path, read, name):
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / name).write_text("match_id\n1\n")
    with pytest.raises(InputError, match=name):
        read(spark, str(tmp_path))


@pytest.mark.usefixtures("tiny_limits")
def test_merge_handles_wide_files_without_data_loss(spark, output):
    extras = {f"h{i}": f"v{i}" for i in range(2001)}
    files = {
        "a_2020_clean.csv": f"{','.join(extras)},match_id,xpts_away,venue\n{','.join(extras.values())},1,2,here\n",
        "b_2020_clean.csv": "match_id,venue\n2,there\n",
    }
    wide, narrow = (
        merge_season_files(make_files_table(spark, files), output)
        .orderBy("match_id")
        .collect()
    )
    actual = wide.asDict() | {
        cell["name"]: cell["cell"] for cell in json.loads(wide.further_cells)
    }
    assert extras.items() < actual.items() and (
        wide.xpts_away,
        wide.venue,
        narrow.further_cells,
    ) == ("2", "here", None)
    assert (
        report_season_merge(make_files_table(spark, files), output)["final_rows"] == 2
    )
