"""Tests for chronological, stratified and approximate splits, and for approximate distinct counts."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.jobs.split import SplitSettings, read_splits, write_splits
from formbook.operators import splits
from formbook.plans import training_sets, training_sets_sql
from formbook.plans.common_sql import TEXT_ID
from formbook.plans.scraped import approx_distinct_counts
from tests.support import assert_same_rows, make_table, read_report, run_sql, to_tuples


def test_split_boundaries_use_floor_of_double_precision_product(spark):
    sizes = {380: (266, 57, 57), 90: (62, 14, 14), 2: (1, 0, 1), 1: (0, 0, 1)}
    rows = [(size, i**3 - 5000) for size in sizes for i in range(size)]
    split_df = splits.split_by_time(
        make_table(spark, rows, "size int, match_id bigint"), by=["size"]
    )
    counts_df = (
        split_df.groupBy("size")
        .pivot("split", ["train", "val", "test"])
        .count()
        .fillna(0)
    )
    assert_same_rows(counts_df, [(size, *expected) for size, expected in sizes.items()])


def test_split_job_imputes_from_train_and_writes_three_splits(spark, output):
    values = ["1", "2", None, "4", "5", None, "junk", None, "900", None]
    rows = [
        (str(match_id), value, "7" if match_id > 7 else None, None, None)
        for match_id, value in enumerate(values, 1)
    ]
    schema = "match_id string, a_shr5 string, late_shr5 string, home_matches_played_roll5 int, xg_home double"
    split_df = write_splits(make_table(spark, rows, schema), output)
    imputed = zip([1, 2, 3, 4, 5, 3, 3, 3, 900, 3], [0] * 7 + [7] * 3)
    assert sorted(to_tuples(split_df.drop("split"))) == [
        (n, *pair, 0, None) for n, pair in enumerate(imputed, 1)
    ]
    assert read_report(output.folder) == {"total": 10, "train": 7, "val": 1, "test": 2}
    assert_same_rows(
        read_splits(spark, output.folder)["val"], [("8", "3.0", "7.0", "0", None)]
    )
    with pytest.raises(InputError, match="lacks the splits train, val, test"):
        read_splits(spark, output.path("train"))


@pytest.mark.parametrize(("fill", "gap"), [("zero", 0.0), ("none", None)])
def test_split_job_applies_custom_settings(spark, output, fill, gap):
    features_df = make_table(
        spark, [(1, 5.0), (2, None)], "match_id bigint, a_shr3 double"
    )
    split_df = write_splits(
        features_df, output, SplitSettings(ends=(0.5, 1.0), history=3, fill=fill)
    )
    assert_same_rows(split_df, [(1, 5.0, "train"), (2, gap, "val")])
    assert read_splits(spark, output.folder)["test"].columns == ["match_id", "a_shr3"]


def test_read_splits_accepts_one_external_csv_per_split(spark, tmp_path):
    for name in ("train", "val", "test"):
        (tmp_path / f"league_2024_{name}.csv").write_bytes(
            f"match_id,note\r\n1,{name}\r\n".encode()
        )
    assert_same_rows(read_splits(spark, str(tmp_path))["val"], [("1", "val")])
    (tmp_path / "val.csv").write_text("match_id\n2\n")
    with pytest.raises(InputError, match="several files for the val split"):
        read_splits(spark, str(tmp_path))


def test_holdout_samples_20_percent_per_class_regardless_of_time_and_input_order(
    spark, medium_dir
):
    split_df = training_sets.stratified_holdout(spark, medium_dir)
    pdf = split_df.toPandas()
    for _, group in pdf.groupby("result"):
        assert (group.split == "test").sum() == round(0.2 * len(group))
    assert (
        0.45 < (pdf[pdf.split == "test"].match_id < pdf.match_id.median()).mean() < 0.55
    )
    assert_same_rows(
        splits.with_holdout(
            split_df.drop("split").orderBy(F.desc("match_id")).repartition(3)
        ),
        split_df,
    )


def test_folds_are_stratified_and_shuffled(spark, medium_dir):
    pdf = (
        training_sets.stratified_folds(spark, medium_dir)
        .toPandas()
        .sort_values("match_id")
    )
    labelled_train = run_sql(training_sets_sql.BALANCED_CLASS_WEIGHTS, medium_dir)
    assert list(pdf.match_id) == sorted(labelled_train["match_id"].to_pylist())
    fold_sizes = pd.crosstab(pdf.result, pdf.fold)
    assert list(fold_sizes.columns) == [0, 1, 2, 3]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert (
        (pdf.match_id < pdf.match_id.median())
        .groupby(pdf.fold)
        .mean()
        .between(0.45, 0.55)
        .all()
    )
    assert (pdf.groupby("result").fold.diff() % 4).value_counts(
        normalize=True
    ).max() < 0.3


def test_approx_split_is_chronological_with_ratios_within_tolerance(spark, medium_dir):
    pdf = (
        training_sets.approx_chronological_split(spark, medium_dir)
        .toPandas()
        .sort_values("match_id")
    )
    split_index = pdf.split.map({"train": 0, "val": 1, "test": 2})
    assert split_index.is_monotonic_increasing
    for max_index, cumulative_fraction in enumerate((0.70, 0.85)):
        assert (
            abs((split_index <= max_index).sum() - cumulative_fraction * len(pdf))
            <= 0.001 * len(pdf) + 2
        )


def test_approx_split_handles_ids_beyond_double_precision(spark):
    ids_df = spark.range(2**62, 2**62 + 100).toDF("match_id")
    counts_df = (
        splits.apply_split_boundaries(ids_df, splits.estimate_split_boundaries(ids_df))
        .groupBy("split")
        .count()
    )
    assert_same_rows(counts_df, [("train", 70), ("val", 15), ("test", 15)])


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    exact_sql = f"""
        SELECT coalesce(month, 'all'), count(*) // 2, count(DISTINCT id), count(DISTINCT team)
        FROM (SELECT strftime(scraped_at, '%Y-%m') AS month, {TEXT_ID} AS id, unnest([teams_home, teams_away]) AS team
              FROM raw_matches)
        GROUP BY ROLLUP (month)"""
    estimates = sorted(to_tuples(approx_distinct_counts(spark, medium_dir)))
    for estimate, expected in zip(
        estimates, sorted(to_tuples(run_sql(exact_sql, medium_dir))), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=3)
