"""Tests for restarting staged runs and for the end-to-end pipeline from pages to predictions."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formbook.errors import InputError
from formbook.jobs.workflow import FROM_PAGES, FROM_SCRAPED_ROWS, Stage, run_stages
from formbook.plans import seasons
from formbook.plans.predictions import pages_to_predictions, split_files_to_models
from formbook.plans.training_sets import season_folder_to_split_files
from formbook.plans.training_sets_sql import (
    ENCODE_TEAMS,
    PREPARE_SPLITS,
    RAW_ROWS_TO_SPLITS,
)
from formbook.schema import STAT_COLUMNS
from tests import brute_force
from tests.support import assert_same_rows, run_sql, read_rows, to_tuples
from tests.test_softmax import ReferenceSoftmax


class FakePipeline:
    """A three-stage pipeline where each stage increments an ID and can be set to fail after writing bad output."""

    def __init__(self, output):
        self.output = output
        self.failing = None
        self.ran = []

    def run(self, start=0, only=None):
        self.ran = []
        stages = [Stage(name, self.add_one) for name in "abc"]
        return (
            run_stages(
                stages,
                lambda: self.output.spark.range(start, start + 1),
                self.output,
                only,
            )
            .first()
            .id
        )

    def add_one(self, df, stage_output):
        self.ran.append(stage_name := Path(stage_output.folder).name)
        stage_output.table(
            "matches",
            df.selectExpr(f"id + {100 if stage_name == self.failing else 1} AS id"),
        )
        if stage_name == self.failing:
            raise OSError("stopped")


def test_restart_skips_completed_stages_and_reruns_failed_stage(output):
    pipeline = FakePipeline(output)
    pipeline.failing = "b"
    with pytest.raises(OSError, match="stopped"):
        pipeline.run()
    with pytest.raises(InputError, match="stage c needs stage b"):
        pipeline.run(only="c")
    pipeline.failing = None
    assert (pipeline.run(), pipeline.ran) == (3, ["b", "c"])
    assert (pipeline.run(), pipeline.ran) == (3, [])


def test_rerunning_stage_invalidates_downstream_stages(output):
    pipeline = FakePipeline(output)
    pipeline.run()
    assert (pipeline.run(start=10, only="a"), pipeline.ran) == (11, ["a"])
    assert (pipeline.run(), pipeline.ran) == (13, ["b", "c"])
    with pytest.raises(InputError, match="no stage d"):
        pipeline.run(only="d")


def test_changed_input_invalidates_stage_output(spark, output, tmp_path):
    pipeline = FakePipeline(output)

    def run(filename):
        source = str(tmp_path / filename)
        stages = [Stage("a", pipeline.add_one)]
        return (
            run_stages(
                stages,
                lambda: spark.read.parquet(source),
                output,
                source_paths=[source],
            )
            .first()
            .id
        )

    for filename, value in (("first", 1), ("second", 10), ("second", 20)):
        pq.write_table(pa.table({"id": [value]}), tmp_path / filename)
        assert run(filename) == run(filename) == value + 1
    assert len(pipeline.ran) == 3
    with pytest.raises(InputError, match="not found"):
        run("third")


def test_builds_split_files_from_season_files_and_trains_all_models(
    spark, small_dir, output, tmp_path
):
    predictions_df = split_files_to_models(spark, small_dir, output.folder)
    features_df = season_folder_to_split_files(spark, small_dir, output.path("tables"))

    result_labels = {
        row[:2]: row.result
        for row in seasons.file_result_labels(spark, small_dir).collect()
    }
    most_complete_by_id = {}
    for file in sorted(
        brute_force.season_files(read_rows(small_dir, "season_files")),
        key=lambda file: file.name,
    ):
        for row_num, record in enumerate(file.records, 1):
            fields = file.standard(record)
            non_null_count = sum(fields[name] is not None for name in STAT_COLUMNS)
            if key := re.fullmatch(
                r"([0-9]{1,18})(\.0*)?", (fields["match_id"] or "").strip()
            ):
                stats = {
                    name: brute_force.decimal((fields[name] or "").replace("%", ""))
                    for name in STAT_COLUMNS
                }
                metadata = {
                    "source_file": file.name,
                    "season": file.season,
                    "label": result_labels[file.name, row_num],
                }
                if non_null_count > most_complete_by_id.get(int(key[1]), (-1,))[0]:
                    most_complete_by_id[int(key[1])] = non_null_count, {
                        **fields,
                        **stats,
                        **metadata,
                        "match_id": int(key[1]),
                    }
    deduplicated_table = pa.Table.from_pylist(
        [row for _, row in most_complete_by_id.values()]
    )
    pq.write_table(deduplicated_table, tmp_path / "match_archive.parquet")
    source_columns = ["match_id", "source_file", "season", *STAT_COLUMNS]
    assert_same_rows(
        features_df.select(*source_columns, "result"),
        to_tuples(deduplicated_table.select([*source_columns, "label"])),
    )
    for statement in (ENCODE_TEAMS, PREPARE_SPLITS):
        expected = run_sql(statement, tmp_path).drop_columns("result")
        assert_same_rows(features_df.select(expected.column_names), to_tuples(expected))
    assert list(Path(output.path("tables/features/matches")).glob("*.csv"))

    labeled_pdf = features_df.where("result IS NOT NULL").toPandas()
    holdout_pdf = labeled_pdf.query("split != 'train'")
    passthrough_columns = ["match_id", "split", "result"]
    expected = ReferenceSoftmax(labeled_pdf.query("split == 'train'")).predict(
        holdout_pdf, passthrough_columns
    )
    assert_same_rows(predictions_df.select(predictions_df.columns[:7]), expected, 1e-4)
    assert (
        predictions_df.dropna().count() == len(holdout_pdf)
        and predictions_df.columns[-1] == "boosted_predicted"
    )


@pytest.mark.parametrize(
    "stage", [*FROM_SCRAPED_ROWS, FROM_PAGES[-1]], ids=lambda stage: stage.name
)
def test_each_stage_validates_required_columns(spark, output, stage):
    with pytest.raises(InputError, match="column"):
        stage.run(spark.range(1), output)


def test_csv_stage_input_is_parsed_once_across_passes(spark, output):
    input_files_per_stage = []

    def copy_table(df, stage_output):
        input_files_per_stage.append(df.inputFiles())
        stage_output.table("matches", df)

    result_df = run_stages(
        [Stage("first", copy_table), Stage("second", copy_table)],
        lambda: spark.range(3),
        output.as_csv(),
    )
    assert_same_rows(result_df, [(0,), (1,), (2,)])
    assert input_files_per_stage == [[], []]
