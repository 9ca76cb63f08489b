"""Quality rules: remove boilerplate lines repeated within a host, and reject documents with too little text left.

Only line hashes are shuffled. Counts use partial aggregation, so skewed keys, such as a line or host that occurs in
a third of all documents, add no extra cost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.errors import require_columns
from formbook.llm.batches import iter_text_slices
from formbook.llm.expressions import let
from formbook.llm.words import Words, mix64, shingle_hashes, word_count
from formbook.operators.lookup import Lookup
from formbook.runtime import materialize_to_parquet

SYMBOLS = "[#*$%&|<>]"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of a text's words covered by trigrams that repeat within that text."""
    max_line_docs: int = 5
    max_line_percent: float = 0.5
    """Remove a line if its document frequency within a host exceeds both `max_line_docs` and this percentage."""
    min_words_left: int = 25
    min_percent_left: int = 50
    """Reject a document if line removal leaves fewer than `min_words_left` words, or less than this percentage."""


DEFAULT_RULES = QualityRules()


def apply_quality_rules(
    docs: DataFrame, host: Column, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate `rules` on every row of `docs` (``doc_id``, ``text``), using `host` to identify each row's site.

    Returns ``doc_id``, the `METRIC_COLUMNS` of the original text, ``base_failed`` (too short or repetitive before
    cleaning), ``kept`` (passes the base checks and has enough text left), ``n_removed_lines``, ``n_words_left`` and
    ``clean_text``.

    Lines are compared after lowercasing, stripping whitespace and punctuation, and replacing numbers with a
    placeholder. Lines that normalise to an empty string are never removed. Identical texts from a host count as one
    document, so duplicates are left for deduplication instead of being removed as boilerplate.

    Null text is treated as empty and fails, and null is treated as its own host. Texts are never truncated. Ids may
    be duplicated or null, and other columns are ignored. Empty input produces empty output.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")

    @F.arrow_udf(", ".join(f"{name} long" for name in METRIC_COLUMNS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_text_metrics(batch).to_struct_array()
                for _, batch in iter_text_slices(texts)
            ]
        )

    texts = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64(host).alias("host"),
    )
    texts = texts.withColumn("page", F.xxhash64("host", "text"))
    cleaned = _remove_lines(_frequent_line_numbers(texts, rules).attach(texts))

    n_words = F.col("n_words")
    n_words_left = F.col("n_words") - F.col("n_removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words_left < rules.min_words_left) | (
        100 * n_words_left < rules.min_percent_left * n_words
    )
    return (
        cleaned.withColumn("measures", compute_metrics("text"))
        .select("*", "measures.*")
        .select(
            "doc_id",
            *METRIC_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & ~(too_few_words_left & (n_words_left < n_words))).alias(
                "kept"
            ),
            "n_removed_lines",
            n_words_left.alias("n_words_left"),
            "clean_text",
        )
    )


def compute_text_metrics(texts: pa.Array) -> pa.RecordBatch:
    """Compute the `METRIC_COLUMNS` for each text. Texts must be non-null."""
    words = Words.of(texts)
    columns = [
        np.diff(words.offsets),
        words.sum_by_text(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
        words.sum_by_text(
            pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()[words.codes]
        ),
        np.array([_count_repeated_lines(text) for text in texts.to_pylist()], np.int64),
        words.sum_by_text(_in_repeated_window(words)),
    ]
    return pa.record_batch(columns, names=METRIC_COLUMNS)


def _count_repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a boolean mask of the words covered by an n-gram that repeats within the same text."""
    text_indices = words.text_numbers()
    ngram_hashes = shingle_hashes(
        mix64(words.codes.astype(np.uint64) + np.uint64(1)), REPEAT_WINDOW
    )
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts] + text_indices[starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _normalise(line: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", ""), r"\p{N}+", "0"
    )


def _frequent_line_numbers(texts: DataFrame, rules: QualityRules) -> Lookup:
    """Build a lookup from ``page`` to ``removed``, the indices of its lines that exceed the frequency thresholds."""
    hashed = texts.select("host", "page", F.split("text", "\n").alias("lines"))
    hashed = hashed.select(
        "host", "page", F.posexplode("lines").alias("number", "line")
    )
    hashed = hashed.withColumn("line", F.xxhash64(_normalise(F.col("line"))))
    lines = materialize_to_parquet(hashed, "line-hashes").filter(
        F.col("line") != F.xxhash64(F.lit(""))
    )

    host_doc_counts = lines.groupBy("host").agg(
        F.count_distinct("page").alias("host_docs")
    )
    line_doc_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("page").alias("line_docs")
    )
    frequent_lines = (
        Lookup.compute(host_doc_counts, ["host"])
        .attach(line_doc_counts.filter(F.col("line_docs") > rules.max_line_docs))
        .filter(100 * F.col("line_docs") > rules.max_line_percent * F.col("host_docs"))
        .select("host", "line")
    )
    lines_to_remove = Lookup.compute(frequent_lines, ["host", "line"]).attach(
        lines, "inner"
    )
    return Lookup.compute(
        lines_to_remove.groupBy("page").agg(
            F.sort_array(F.collect_set("number")).alias("removed")
        ),
        ["page"],
    )


def _remove_lines(texts: DataFrame) -> DataFrame:
    """Add ``clean_text``, which omits the lines listed in ``removed``, and the counts of removed lines and words."""
    removed_indices = F.col("removed")

    def join_lines(lines: Column, indices: Column) -> Column:
        return F.array_join(
            F.transform(indices, lambda index: F.get(lines, index)), "\n"
        )

    def join_remaining_lines(lines: Column) -> Column:
        return join_lines(
            lines,
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_indices),
        )

    lines = F.when(removed_indices.isNotNull(), F.split("text", "\n"))
    return texts.withColumns(
        {
            "n_removed_lines": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
                "long"
            ),
            "n_removed_words": word_count(
                let(lines, lambda lines: join_lines(lines, removed_indices))
            ),
            "clean_text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
                let(lines, join_remaining_lines)
            ),
        }
    )
