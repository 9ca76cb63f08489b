"""Tests that streaming queries produce the same table regardless of batching, arrival order and restarts."""

import random
import shutil
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formbook.plans import incremental, incremental_sql
from formbook.sources.csv_files import stream_file_folder
from formbook.sources.keyed_table import KeyedTable
from formbook.streaming.matches import stream_season_files
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, read_rows


@contextmanager
def stopping(after_commit):
    """Inject a failure just before or after the next micro-batch's table commit, and expect the query to fail."""
    original_commit = KeyedTable.commit

    def failing_commit(table, rows, version):
        if after_commit:
            original_commit(table, rows, version)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "commit", failing_commit)
        yield


@pytest.fixture
def replay(spark, tmp_path, output):
    """Replay a table through a streaming query in two shuffled batches, injecting two failures into the second."""

    def run(query, source_dir, name):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        folder = tmp_path / f"{name}.parquet"
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        folder.mkdir()
        pq.write_table(table.take(shuffled_indices[::2]), folder / "first.parquet")
        query(spark, str(tmp_path), output.folder)
        pq.write_table(table.take(shuffled_indices[1::2]), folder / "second.parquet")
        for after_commit in (False, True):
            with stopping(after_commit):
                query(spark, str(tmp_path), output.folder)
        pq.write_table(table.slice(0, 0), folder / "empty.parquet")
        return query(spark, str(tmp_path), output.folder)

    return run


def test_first_seen_matches(replay, awkward_dir):
    actual_df = replay(
        incremental.stream_first_seen_matches, awkward_dir, "raw_matches"
    )
    assert_matches_sql(
        actual_df, incremental_sql.STREAM_FIRST_SEEN_MATCHES, awkward_dir
    )


def test_team_form(replay, awkward_dir):
    actual_df = replay(incremental.stream_team_form, awkward_dir, "match_archive")
    assert_matches_sql(actual_df, incremental_sql.STREAM_TEAM_FORM, awkward_dir)


def test_clean_chances_appends_each_row_exactly_once(
    spark, replay, awkward_dir, output
):
    actual_df = replay(incremental.stream_clean_chances, awkward_dir, "raw_matches")
    assert_matches_sql(actual_df, incremental_sql.STREAM_CLEAN_CHANCES, awkward_dir)
    expected_keys = [
        (row["source_file"], row["line_no"])
        for row in read_rows(awkward_dir, "raw_matches")
    ]
    assert_same_rows(
        spark.read.parquet(output.path("cleaned")).select("source_file", "line_no"),
        expected_keys,
    )


def test_forecasts_are_deduplicated_across_batches(replay, medium_dir, tmp_path):
    shutil.copy(f"{medium_dir}/match_archive.parquet", tmp_path)
    actual_df = replay(incremental.stream_forecast_accuracy, medium_dir, "forecasts")
    assert_matches_sql(actual_df, incremental_sql.STREAM_FORECAST_ACCURACY, medium_dir)


def test_invalid_match_pages_are_quarantined_exactly_once(
    spark, replay, medium_dir, output
):
    actual_df = replay(incremental.stream_match_pages, medium_dir, "match_pages")
    assert_same_rows(actual_df, incremental.stream_match_pages(spark, medium_dir))
    invalid_page_ids = [
        (page["page_id"],)
        for page in read_rows(medium_dir, "match_pages")
        if brute_force.bars_on(page) is None
        or not page["url"].startswith(f"{brute_force.SITE}/match/")
    ]
    assert_same_rows(
        spark.read.parquet(output.path("unusable_pages")).select("page_id"),
        invalid_page_ids,
    )


def test_season_merge(spark, replay, medium_dir, output):
    actual_df = replay(incremental.stream_season_merge, medium_dir, "season_files")
    assert_same_rows(
        actual_df, brute_force.merged_seasons(read_rows(medium_dir, "season_files"))
    )
    missing_id_df = spark.read.parquet(output.path("without_id")).select(
        "source_file", "record_no"
    )
    assert missing_id_df.count() == missing_id_df.distinct().count() > 0


def test_running_stream_ingests_new_files(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "b 2021_clean.csv").write_text("ignored")
    (landing_dir / "b_2021_clean.csv").write_text("match_id,xg_home\n1,0.1\n2,0.2\n")
    stream = stream_season_files(
        stream_file_folder(spark, str(landing_dir)), output, interval="100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        assert stream.table.read().count() == 2
        (tmp_path / "upload").write_text("XG_home,match_id\n0.9,1\n,2\n")
        (tmp_path / "upload").rename(landing_dir / "a redo_2021_clean.csv")
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    expected = [("1", "a redo_2021_clean.csv", "0.9"), ("2", "b_2021_clean.csv", "0.2")]
    assert_same_rows(
        stream.table.read().select("match_id", "source_file", "xg_home"), expected
    )
