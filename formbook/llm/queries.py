"""Table-level queries built on the corpus operators. Each query is a function ``(spark, data_dir) -> DataFrame``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.llm import mixing
from formbook.llm.batches import limit_batch_bytes
from formbook.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from formbook.llm.licence_scan import find_licences
from formbook.llm.main_text import extract_main_text, train_extractor
from formbook.llm.near_duplicates import group_near_duplicates
from formbook.llm.quality_classifier import QualityModel
from formbook.llm.quality_rules import apply_quality_rules
from formbook.llm.secret_scan import SECRET_PATTERNS, find_secrets
from formbook.llm.starter_pages import generate_synthetic_pages
from formbook.llm.token_files import read_token_files, write_token_files
from formbook.llm.vector_join import group_similar_vectors
from formbook.llm.words import word_count
from formbook.runtime import new_scratch_path, materialize_to_parquet
from formbook.sources.files import total_bytes
from formbook.sources.tables import read_table, table_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MIN_QUALITY = 0.3
MIN_COSINE = 0.9
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Spark's minimum input split size when reading files.
MIN_SPLIT_BYTES = 4 << 20


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, ads and comments."""
    pages = _read_for_python(spark, data_dir, "pages", "page_id", "url", "html")
    extracted = extract_main_text(
        pages, train_extractor(generate_synthetic_pages(spark))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.9 and mark the first in each cluster as kept."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with source weights 5, 2, 1."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    mix = mix_by_weight(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the 20% holdout set."""
    docs = _read_for_python(spark, data_dir, "documents", "doc_id", "text")
    scored = fit_quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences in each document, either as the full licence text or as a notice."""
    return find_licences(
        _read_table(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        F.size("matches").cast("long").alias("n_matches"),
        "is_licence_text",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning hashes of the token IDs and decoded text."""
    vocabulary = Vocabulary.load(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    encoded = encode_texts(
        _read_for_python(spark, data_dir, "documents", "doc_id", "text"), vocabulary
    )
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with per-pattern counts and a hash of the strong matches."""
    strong_kinds = [pattern.name for pattern in SECRET_PATTERNS if not pattern.is_weak]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(
        _read_table(spark, data_dir, "documents", "doc_id", "text"),
        with_lead=strong_kinds,
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ],
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    limit_batch_bytes(spark)
    output_path = output_dir or new_scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_path,
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
        by_word=True,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by 5-word shingle Jaccard similarity >= 0.75 and mark the first in each cluster as kept."""
    return group_near_duplicates(
        _read_for_python(spark, data_dir, "documents", "doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that are short, repetitive, or mostly boilerplate lines repeated within their source."""
    docs = _read_for_python(spark, data_dir, "documents", "doc_id", "source", "text")
    return apply_quality_rules(docs, host=F.col("source")).drop("clean_text")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on the ``quality`` labels, excluding the holdout set."""
    return QualityModel.fit(
        docs,
        labels.filter(~_is_held_out()).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )


def mix_by_weight(doc_sizes: DataFrame) -> DataFrame:
    """Sample a mix with the same total ``size`` as the input, assigning `SOURCE_WEIGHTS` to sources round-robin."""
    doc_sizes = materialize_to_parquet(doc_sizes, "sized-documents")
    weighted_sources = mixing.assign_round_robin_weights(
        mixing.compute_source_sizes(doc_sizes), SOURCE_WEIGHTS
    )
    return mixing.sample_to_targets(
        doc_sizes,
        mixing.compute_source_targets(weighted_sources, max_epochs=MAX_EPOCHS),
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve a vocabulary path under `tokenizer_dir`, falling back to the ``TOKENIZER_DIR`` environment variable."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(base_dir, name)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, key_col: str, *other_cols: str
) -> DataFrame:
    """Read the given columns, repartitioning by `key_col` if the table is too small to yield one task per core."""
    df = read_table(spark, data_dir, table).select(key_col, *other_cols)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        total_bytes(spark, table_path(data_dir, table)) < parallelism * MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism, key_col) if is_small else df


def _read_for_python(
    spark: SparkSession, data_dir: str, table: str, key_col: str, *other_cols: str
) -> DataFrame:
    limit_batch_bytes(spark)
    return _read_table(spark, data_dir, table, key_col, *other_cols)
