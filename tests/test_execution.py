"""Test query execution: scans, shuffles and storage of intermediate results."""

import re
from types import SimpleNamespace

import pytest

from formbook.cli import get_named_queries
from formbook.runtime import new_scratch_path, run_concurrently, get_shared_dir
from tests.support import scans_of


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name):
        get_named_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def fake_cluster_session(conf):
    """Return a stub cluster session with only the attributes that `get_shared_dir` needs."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("team_match_rows", 0, 19),
        ("team_strength", 1, 4),
        ("team_rolling_form", 1, 19),
        ("chance_repair_summary", 1, 4),
        ("first_seen_matches", 1, 6),
        ("train_median_fill", 0, 18),
    ],
)
def test_plan_has_single_pruned_scan_and_no_extra_shuffles(
    plan_of, name, shuffles, columns
):
    plan = plan_of(name)
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (count_operators(plan, "Exchange"), len(read_schema.split(","))) == (
        shuffles,
        columns,
    )


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize(
    ("name", "table", "most"),
    [("clean_chances", "raw_matches", 2), ("rolling_features", "match_archive", 5)],
)
def test_job_input_scan_count_is_bounded(spark, awkward_dir, name, table, most):
    n_rows = spark.read.parquet(f"{awkward_dir}/{table}.parquet").count()
    with scans_of(spark, f"{table}.parquet") as rows_read:
        get_named_queries()[name](spark, awkward_dir).write.format("noop").mode(
            "append"
        ).save()
    # Sampling for range partitioning would show up as a scan that reads every row twice.
    assert 0 < len(rows_read) <= most and max(rows_read) == n_rows


def test_filters_do_not_repeat_expensive_parsing(plan_of):
    assert count_operators(plan_of("match_stat_bars"), "ArrowEvalPython") == 1
    assert count_operators(plan_of("page_extraction_audit"), "ArrowEvalPython") == 3
    assert not re.search("Condition.*regexp", plan_of("chance_repair_preview"))


def test_cluster_uses_shared_dir_without_local_fallback():
    assert new_scratch_path(
        fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_cluster_session({}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(300).count, spark.range(2).count) == [
        300,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
