"""Use a Bloom filter to avoid shuffling most rows when few match a key set that is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.runtime import materialize
from formbook.settings import MAX_BROADCAST_BYTES

BYTES_PER_WORD = 32
MIN_WORDS = 256
BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose 64-bit `row_hash` may be in `hashes` and rows whose hash definitely is not.

    `hashes` must have a single column. Every row appears in exactly one output. The Bloom filter is stored as a
    table of 64-bit words that is small enough to broadcast; more hashes only raise the false positive rate.
    """
    n_words = max(
        MIN_WORDS, MAX_BROADCAST_BYTES.read(df.sparkSession) // BYTES_PER_WORD
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    probe_cols = {
        "_word": F.expr(f"pmod(shiftright(_hash, {6 * BITS_PER_KEY}), {n_words})"),
        "_bits": F.expr(mask_sql),
    }
    bitset = materialize(
        hashes.toDF("_hash")
        .withColumns(probe_cols)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    probed = (
        df.withColumn("_hash", row_hash)
        .withColumns(probe_cols)
        .join(F.broadcast(bitset), "_word", "left")
    )
    might_contain = F.expr("(_set & _bits) <=> _bits")
    temp_cols = ("_hash", "_set", *probe_cols)
    return probed.filter(might_contain).drop(*temp_cols), probed.filter(
        ~might_contain
    ).drop(*temp_cols)
