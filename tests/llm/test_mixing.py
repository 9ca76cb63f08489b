"""Test per-source targets and truncation at each budget against a sequential reference implementation."""

import math
import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from formbook.llm import mixing
from formbook.llm.queries import mix_by_weight, source_mix
from formbook.llm.words import word_count
from tests.llm.corpus import uses_python_udf, split_words
from tests.support import assert_same_rows, make_table, read_rows


def compute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, remaining = (
        dict(zip(sources, cycle((5, 2, 1)))),
        {},
        sum(sizes.values()),
    )
    while weights:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 3 * sizes[source]]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 3.0 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_sampled_in_hash_order(mix_df):
    rows = sorted(
        mix_df.select(F.xxhash64(F.lit(0), "doc_id"), "size", "source").collect(),
        key=lambda row: row[:2],
    )
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = compute_targets(sizes)
    running_totals = Counter()
    expected = []
    for _, size, source in rows:
        epochs, remainder = divmod(
            math.floor(targets[source] + 0.5), sizes[source] or 1
        )
        sampled_size = epochs * size + min(
            size, max(0, remainder - running_totals[source])
        )
        expected.append((source, size, sizes[source], targets[source], sampled_size))
        running_totals[source] += size
    assert_same_rows(
        mix_df.select("source", "size", "source_size", "target", "taken"), expected
    )


@pytest.mark.usefixtures("tiny_limits")
def test_handles_skewed_source_and_cascading_epoch_caps(spark):
    rng = random.Random(0)
    sources = (
        ["A"] * 3
        + ["B"] * 900
        + ["a"] * 40
        + ["\uff26"] * 150
        + ["\U00010400"] * 300
        + [None] * 200
    )
    rows = [
        (doc_id, source, rng.randint(0, 50)) for doc_id, source in enumerate(sources)
    ] + [(-1, "empty", 0)]
    assert_sampled_in_hash_order(
        mix_by_weight(make_table(spark, rows, "doc_id long, source string, size long"))
    )


def test_preserves_columns_of_edge_case_rows(odd_docs):
    mix_df = mix_by_weight(odd_docs.withColumn("size", word_count(F.col("text"))))
    assert mix_df.columns == [*odd_docs.columns, "source_size", "target"]
    assert_sampled_in_hash_order(mix_df)


def test_skips_sources_without_weight_or_target_and_enforces_max_epochs(spark):
    rows = [(1, "a", 10), (2, "b", 90), (3, "c", 5), (4, "a", None), (5, "a", -3)]
    docs = make_table(spark, rows, "doc_id long, source string, size long")
    sources = (
        mixing.compute_source_sizes(docs)
        .filter("source != 'c'")
        .withColumn("weight", F.expr("if(source = 'a', 1, NULL)"))
    )
    mix_df = mixing.sample_to_targets(
        docs, mixing.compute_source_targets(sources, max_epochs=2.5)
    )
    assert_same_rows(
        mix_df.select("doc_id", "taken"), [(1, 25), (2, 0), (3, 0), (4, 0), (5, 0)]
    )


def test_explode_epochs_truncates_only_the_partial_epoch(spark):
    rows = [(" a  b\nc ", 3, 8), ("d e", 2, 0), (None, 0, 0)]
    exploded_df = mixing.explode_epochs(
        make_table(spark, rows, "text string, size long, taken long")
    )
    assert_same_rows(
        exploded_df.select("epoch", "text"),
        [(0, " a  b\nc "), (1, " a  b\nc "), (2, " a  b")],
    )


def test_query_counts_words_and_runs_without_python_udfs(spark, small_dir):
    mix_df = source_mix(spark, small_dir)
    expected = [
        (row["doc_id"], len(split_words(row["text"])))
        for row in read_rows(small_dir, "documents")
    ]
    assert_same_rows(mix_df.select("doc_id", "size"), expected)
    assert_sampled_in_hash_order(mix_df)
    assert not uses_python_udf(mix_df)
