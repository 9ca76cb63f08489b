"""Corpus preprocessing pipeline: quality filtering, near-deduplication, secret redaction, source mixing, tokenization.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.batches import limit_batch_bytes
from formbook.llm.byte_bpe import Vocabulary, encode_texts
from formbook.llm.mixing import explode_epochs
from formbook.llm.near_duplicates import drop_near_duplicates
from formbook.llm.queries import (
    BYTE_VOCABULARY,
    MIN_QUALITY,
    fit_quality_model,
    mix_by_weight,
    tokenizer_file,
)
from formbook.llm.secret_scan import redact_secrets
from formbook.llm.words import word_count
from formbook.runtime import repartition_if_needed
from formbook.sources.output import Output
from formbook.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the classifier on the ``labels`` table and drop low-quality documents. Null text is treated as empty."""
    limit_batch_bytes(spark)
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return model.keep_good(repartition_if_needed(docs, "doc_id"), MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per cluster. Rows with no words or no id are not clustered."""
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def redact_credentials(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace credential components with a redaction marker. No rows are dropped, and null text stays null."""
    return _recompute_char_count(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of the word count.

    Copies keep the original ``doc_id``. At most one row per source is truncated, and rows with no words are dropped.
    """
    sized = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.struct("*").alias("document"),
    )
    resampled = explode_epochs(
        mix_by_weight(sized).withColumn("text", F.col("document.text"))
    )
    documents = resampled.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    )
    return _recompute_char_count(documents.select("document.*"))


def encode_to_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id, n_tokens, ids``. Null or empty text produces no token ids."""
    limit_batch_bytes(spark)
    encoded = encode_texts(docs, Vocabulary.load(tokenizer_file(BYTE_VOCABULARY)))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_credentials),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_to_ids),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next."""
    output = Output.at(spark, output_dir, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, data_dir))
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
