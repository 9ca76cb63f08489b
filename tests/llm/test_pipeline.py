"""End-to-end tests that each pipeline stage consumes the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from formbook.llm.byte_bpe import Vocabulary
from formbook.llm.queries import BYTE_VOCABULARY
from tests.llm.corpus import near_duplicate_groups, split_words
from tests.llm.test_secret_scan import find_high_confidence_spans
from tests.support import make_table, read_rows

LABELS = "doc_id long, quality int"


def read_stage_outputs(spark, data_dir, output_dir):
    corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    return [pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES]


def texts_of(table):
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def total_words(texts):
    return sum(len(split_words(text)) for _, text in texts)


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, tmp_path, vocabulary_file
):
    *tables, encoded = read_stage_outputs(spark, medium_dir, tmp_path)
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in tables
    )
    filtered, deduplicated, redacted, mixed = map(texts_of, tables)

    labels = read_rows(medium_dir, "labels")
    filtered_by_id = dict(filtered)
    assert sum(
        (row["doc_id"] in filtered_by_id) == row["quality"] for row in labels
    ) > 0.97 * len(labels)
    assert dict(deduplicated) == {
        doc_id: filtered_by_id[doc_id]
        for doc_id, *_, is_canonical in near_duplicate_groups(filtered)
        if is_canonical
    }
    redacted_by_id = dict(redacted)
    assert all(
        (redacted_by_id[doc_id] != text) == bool(find_high_confidence_spans(text))
        for doc_id, text in deduplicated
    )
    assert not any(find_high_confidence_spans(text) for text in redacted_by_id.values())

    assert abs(total_words(mixed) - total_words(redacted)) <= 10
    assert all(redacted_by_id[doc_id].startswith(text) for doc_id, text in mixed)
    assert 1 < max(Counter(doc_id for doc_id, _ in mixed).values()) <= 3
    assert tables[-1]["n_chars"].to_pylist() == [len(text) for _, text in mixed]
    tokens = {
        rank: token
        for token, rank in Vocabulary.load(
            vocabulary_file(BYTE_VOCABULARY)
        ).ranks.items()
    }
    decoded = [
        (row["doc_id"], b"".join(map(tokens.get, row["ids"])).decode())
        for row in encoded.to_pylist()
    ]
    assert sorted(decoded) == sorted(mixed)


def test_pipeline_handles_edge_cases_and_preserves_columns(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    make_table(spark, [(None, None)], LABELS).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *tables, encoded = read_stage_outputs(spark, tmp_path, tmp_path / "stages")
    assert all(
        table.column_names == odd_docs.columns
        and set(table["row"].to_pylist()) == {"mine"}
        for table in tables
    )
    assert list(map(len, tables[:3])) == [15, 12, 12] and len(encoded) == len(tables[3])
    assert abs(total_words(texts_of(tables[3])) - total_words(texts_of(tables[2]))) <= 1


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    make_table(spark, [], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    assert not any(map(len, read_stage_outputs(spark, tmp_path, tmp_path / "stages")))
