"""Test the repair of outcome percentages, using synthetic malformed values."""

import csv
from pathlib import Path

import pytest

from formbook.errors import InputError
from formbook.jobs.clean import clean_files
from formbook.operators.chances import apply_repairs, with_repairs
from formbook.plans.scraped import clean_chances
from tests.support import make_table, read_report, to_tuples

REPAIR_CASES = [
    (("50%", "30%", "20%"), (50, 30, 20, None)),
    (("100", "60", "40"), (50, 30, 20, "scaled")),
    (("0%", "0", "0"), (0, 0, 0, "scaled")),
    (("5", "-5", "0"), (0, 0, 0, "scaled")),
    (("60", "<null>", "15"), (60, 25, 15, "one_missing_filled")),
    (("60", "40", None), (60, 40, 0, "one_missing_filled")),
    (("", "90", "30"), (0, 75, 25, "scale_overflow")),
    (("49.75", "-", "NaN"), (49.75, 25.12, 25.12, "two_missing_split")),
    ((None, "-10", None), (55, -10, 55, "two_missing_split")),
    ((None, "5-3", "150%"), (0, 0, 100, "two_missing_overflow")),
    ((None, "None", "null"), (33.33, 33.33, 33.34, "all_missing")),
]
SCRAPED_SCHEMA = "source_file string, line_no bigint, CHANCES_Home string, chances_AWAY string, note string"


def test_all_repair_types(spark):
    df = make_table(
        spark,
        dict(REPAIR_CASES),
        "chances_home string, chances_away string, chances_draw string",
    )
    assert to_tuples(apply_repairs(with_repairs(df))) == [
        repaired for _, repaired in REPAIR_CASES
    ]


def test_job_writes_files_in_line_order_and_overwrites_output(spark, output):
    clean_files(
        make_table(spark, [("old.csv", 1, "1", "1", None)], SCRAPED_SCHEMA), output
    )
    rows = [
        ("a_2020_matches.csv", 2, "10%", None, ' "x", y'),
        ("a_2020_matches.csv", 1, "50%", "30%", None),
    ]
    clean_files(
        make_table(spark, [*rows, ("../é" * 90, 1, None, None, None)], SCRAPED_SCHEMA),
        output,
    )

    partition_dirs = list(Path(output.path("cleaned")).glob("file=*"))
    assert len(partition_dirs) == 2
    part_files = sorted(
        Path(output.path("cleaned/file=a_2020_matches_clean.csv")).glob("*.csv")
    )
    written_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.open(newline=""))
    ]
    assert [
        (row["CHANCES_Home"], row["chances_draw"], row["note"]) for row in written_rows
    ] == [
        ("50.0", "20.0", ""),
        ("10.0", "45.0", ' "x", y'),
    ]
    report = read_report(output.folder)
    assert (report["rows_changed"], report["missing_before"]) == (
        3,
        {"home": 1, "away": 2, "draw": 3},
    )


def test_job_raises_on_missing_input_or_columns(spark, output, tmp_path):
    with pytest.raises(InputError, match="raw_matches not found"):
        clean_chances(spark, str(tmp_path))
    with pytest.raises(InputError, match="chances_away"):
        clean_files(make_table(spark, [], SCRAPED_SCHEMA).drop("chances_AWAY"), output)
