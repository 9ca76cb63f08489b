"""Prune near-duplicate candidates by counting shared shingles, without pairwise comparisons.

The union of two sets is at least as large as either set, so each document in a matching pair shares at least the
threshold fraction of its shingles with the other. A document that shares a smaller fraction with all other
components combined cannot match any of them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import iter_text_slices
from formbook.llm.shingle_tiles import SimilaritySettings, shingle_sets
from formbook.operators.lookup import Lookup
from formbook.runtime import materialize_to_parquet, shuffle_parallelism


def filter_by_shingle_overlap(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each ``node`` in `docs` (``node``, ``component``, ``text``) that could match another component.

    For a node with multiple texts, the total shared count is compared against its smallest shingle set, which
    can only add false positives.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        slices = (
            shingle_sets(text_slice, similarity.shingle_words)
            for _, text_slice in iter_text_slices(texts)
        )
        return pa.array(
            [hashes.view(np.int64) for sets in slices for hashes in sets],
            pa.list_(pa.int64()),
        )

    repartitioned = docs.repartition(shuffle_parallelism(docs.sparkSession), "node")
    doc_shingles = materialize_to_parquet(
        repartitioned.select(
            "node", "component", hash_shingles("text").alias("shingles")
        ),
        "shingle-sets",
    )
    shingles = doc_shingles.withColumn("n_shingles", F.size("shingles")).select(
        "node", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_shared")
    )
    return (
        Lookup.compute(shared_flags.filter("is_shared").select("shingle"), ["shingle"])
        .attach(shingles, "inner")
        .groupBy("node")
        .agg(
            (
                100 * F.count("*")
                >= similarity.min_percent * F.min("n_shingles").cast("long")
            ).alias("may_link")
        )
        .filter("may_link")
        .select("node")
    )
