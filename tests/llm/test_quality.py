"""Test the quality classifier on held-out data and the quality rules against a pure Python reference."""

import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm import queries
from formbook.llm.quality_classifier import (
    QualityModel,
    TrainingSettings,
    fit_linear_svm,
    log_count_ratios,
)
from formbook.llm.quality_rules import METRIC_COLUMNS, QualityRules, apply_quality_rules
from tests.llm.corpus import (
    TEXT_SCHEMA,
    edge_case_texts,
    generate_text,
    compute_text_metrics,
)
from tests.support import assert_same_rows, make_table, read_rows

LABELS = "doc_id long, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_coordinate_descent_finds_maximum_margin():
    rows = [(np.array([0]), np.array([value], np.float32)) for value in (3, 5, 1, -2)]
    is_positive = np.array([True, True, False, False])
    weights, bias = fit_linear_svm(
        rows,
        is_positive,
        1,
        TrainingSettings(cost=100, max_epochs=2000, tolerance=1e-5),
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_log_count_ratios_favour_class_with_higher_ngram_frequency():
    examples = [np.array(ngrams) for ngrams in ([0, 2], [0, 2], [0, 2], [1, 2])]
    ratios = log_count_ratios(examples, np.array([True, True, True, False]))
    assert ratios[:4] == pytest.approx([np.log(2), -np.log(2), 0, 0])


def test_held_out_accuracy(spark, medium_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert len(scored) == len(read_rows(medium_dir, "documents"))
    assert all(
        row.held_out == is_held_out(key) and row.predicted == (row.score >= 0.3)
        for key, row in scored.items()
    )
    labels = [
        label
        for label in read_rows(medium_dir, "labels")
        if is_held_out(label["doc_id"])
    ]
    for quality in (0, 1):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) > 0.9 * len(predictions)


def test_training_excludes_held_out_labels_and_limits_sample_size(spark):
    docs = make_table(
        spark,
        [
            (n, generate_text(n, 30) if n % 2 else generate_text(n, 30).upper())
            for n in range(60)
        ],
        TEXT_SCHEMA,
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    model = queries.fit_quality_model(
        docs, labels.withColumnRenamed("label", "quality")
    )
    assert model.n_examples == sum(not is_held_out(doc_id) for doc_id in range(60))
    assert (
        QualityModel.fit(docs, labels, TrainingSettings(max_examples=7)).n_examples == 7
    )
    assert (
        1
        < QualityModel.fit(docs, labels, TrainingSettings(max_ngrams=300)).n_examples
        < 6
    )


def test_classifier_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 0),
        (8, 0),
        (9, 1),
        (9, 1),
        (7, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 2),
        (None, 1),
        (77, 1),
    ]
    model = QualityModel.fit(odd_docs, make_table(spark, labels, LABELS))
    scores = model.score(odd_docs).select("doc_id", "score").collect()
    score_by_id = dict(scores)
    assert model.n_examples == 4 and len(scores) == odd_docs.count()
    assert (
        0
        < score_by_id[1]
        == score_by_id[2]
        == score_by_id[3]
        < 0.5
        < score_by_id[9]
        == score_by_id[10]
        < 1
    )

    single_class_model = QualityModel.fit(odd_docs, make_table(spark, [(9, 1)], LABELS))
    assert_same_rows(
        single_class_model.score(odd_docs).select("score").distinct(), [(2 / 3,)]
    )


def test_metrics_match_reference_on_edge_cases(spark, odd_docs, no_docs):
    extra_rows = [
        (20, "a b c a b c d\n\n \n \nx|y <z>\nx|y <z>\nx|y <z>\r"),
        (21, "c a b"),
        (22, "b b b b"),
    ]
    docs = odd_docs.unionByName(
        make_table(spark, extra_rows, TEXT_SCHEMA), allowMissingColumns=True
    )
    result_df = apply_quality_rules(docs, F.col("source")).select(
        "doc_id", *METRIC_COLUMNS, "clean_text"
    )
    assert_same_rows(
        result_df,
        [
            (key, *compute_text_metrics(text), text or "")
            for key, text in edge_case_texts() + extra_rows
        ],
    )
    assert apply_quality_rules(no_docs, F.col("source")).isEmpty()


@pytest.mark.usefixtures("tiny_limits")
def test_removes_per_host_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    notice = generate_text("notice", 70, 70)
    rare_line = generate_text("rare", 8)
    bodies = {
        doc_id: generate_text(doc_id, 10 if doc_id == 0 else 80) for doc_id in range(6)
    }
    rows = [
        (doc_id, f"Page {doc_id * 7}: {notice.upper()}\n{text}\n---", None)
        for doc_id, text in bodies.items()
    ]
    expected = [
        (doc_id, doc_id > 0, 1, f"{text}\n---") for doc_id, text in bodies.items()
    ]
    unchanged_rows = [
        (10, f"page 1 {notice}", "elsewhere"),
        *[(20 + i, generate_text("copy", 60), "copies") for i in range(9)],
        *[
            (30 + i, generate_text(i, 60) + f"\n{rare_line}" * (i < 4), "large")
            for i in range(20)
        ],
    ]
    expected += [(doc_id, True, 0, text) for doc_id, text, _ in unchanged_rows]
    docs = make_table(spark, rows + unchanged_rows, f"{TEXT_SCHEMA}, site string")
    result_df = apply_quality_rules(
        docs, F.col("site"), QualityRules(max_line_docs=3, max_line_percent=20)
    )
    assert_same_rows(
        result_df.select("doc_id", "kept", "n_removed_lines", "clean_text"), expected
    )


def test_rules_reject_short_or_repetitive_texts_and_keep_nearly_all_others(
    spark, medium_dir
):
    results = queries.quality_verdicts(spark, medium_dir).collect()
    metrics = [
        (row["doc_id"], *compute_text_metrics(row["text"]))
        for row in read_rows(medium_dir, "documents")
    ]
    assert_same_rows(
        [row[:7] for row in results],
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics],
    )
    assert not any(row.kept for row in results if row.base_failed)
    assert np.mean([row.kept for row in results if not row.base_failed]) > 0.99


def test_training_peak_heap_usage_stays_close_to_model_size():
    examples = [
        np.arange(start, start + 20_000, dtype=np.int32) for start in range(300)
    ]
    tracemalloc.start()
    try:
        model = QualityModel.fit_examples(
            examples, np.arange(300) < 150, TrainingSettings(max_epochs=1)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.25 * (model.ratios.nbytes + model.weights.nbytes)
