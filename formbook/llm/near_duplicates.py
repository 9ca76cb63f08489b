"""Group near-duplicate documents with HyperMinHash.

1. Sketch each text once and deduplicate documents with identical shingle sets.
2. Assign similar documents to the same buckets by LSH banding of the sketch registers.
3. Compare each document with the leader (smallest id) of two of its buckets. This takes linear time and connects
   most of a large near-duplicate cluster.
4. Prune oversized buckets, where a passage shared by many documents brings unconnected components together. Keep a
   document only if enough of its shingles occur in another component. This bound is exact and takes linear time.
5. In buckets that still have multiple components, compare documents outside the largest component with all bucket
   members, in tiles of bounded size. No candidate pair is missed.

Each comparison first estimates similarity from the sketches. Text is shuffled to a tile only for documents that
pass this filter, and the match is then verified on the full shingle sets.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.errors import require_columns
from formbook.llm.batches import rebatch_by_key
from formbook.llm.components import EDGE_SCHEMA, connected_components, with_component
from formbook.llm.shared_shingles import filter_by_shingle_overlap
from formbook.llm.shingle_tiles import (
    BOTH,
    LEFT,
    RIGHT,
    SKETCH_SCHEMA,
    SimilaritySettings,
    screen,
    sketch_texts,
    verify,
)
from formbook.operators.lookup import Lookup
from formbook.runtime import materialize_to_parquet

DEFAULT_SIMILARITY = SimilaritySettings()
BLOCK_BYTES = 4 << 20
# Fixed overhead added to each document's text size, so blocks are bounded in document count as well as bytes.
DOCUMENT_BYTES = 16 << 10
# Replicating a sketch to more tiles than this costs more than shuffling the document's shingles once.
LARGE_BUCKET_BLOCKS = 16


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = DEFAULT_SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of `docs` (``doc_id``, ``text``).

    Each component is identified by its smallest id, and that document is kept. Rows with no words, null text or a
    null id match nothing and are kept. Rows that share an id are treated as one document with multiple texts, but
    each gets its own output row. Texts are never truncated and other columns are ignored. Empty input produces
    empty output. Each tile holds two blocks of about `block_bytes`; this setting does not affect the result.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketches = materialize_to_parquet(_compute_sketches(texts, similarity), "sketches")
    unique_sketches, duplicate_edges = _deduplicate_shingle_sets(
        sketches.filter("node IS NOT NULL AND n_shingles > 0")
    )
    members = materialize_to_parquet(
        _get_bucket_members(unique_sketches, similarity), "bucket-members"
    )
    candidates = Lookup.compute(members.select("node").distinct(), ["node"])
    registers = materialize_to_parquet(
        candidates.attach(
            unique_sketches.select("node", "n_shingles", "registers"), "inner"
        ),
        "registers",
    )
    candidate_texts = materialize_to_parquet(
        candidates.attach(texts, "inner").distinct(), "suspect-texts"
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_sketches = tiles.join(registers, "node")
        likely_matches = _map_tiles(
            tile_sketches,
            screen,
            similarity,
            tile_sketches.drop("n_shingles", "registers").schema,
        )
        return _map_tiles(
            likely_matches.join(candidate_texts, "node"),
            verify,
            similarity,
            EDGE_SCHEMA,
        )

    initial_components = connected_components(
        find_edges(_build_leader_tiles(members, block_bytes))
    )
    unresolved = _get_unresolved_members(
        with_component(members, initial_components),
        candidate_texts,
        similarity,
        block_bytes,
    )
    remaining_edges = find_edges(_build_remaining_tiles(unresolved, block_bytes))
    components = connected_components(
        initial_components.union(remaining_edges).union(duplicate_edges)
    )
    return with_component(sketches.select("node", "n_shingles"), components).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row per group found by `group_near_duplicates`, preserving all columns.

    If multiple rows share a retained id, keep one whose text sorts first. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    duplicate_ids = (
        groups.groupBy(F.col("doc_id").alias("node"), "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("node"), F.struct("*").alias("row")
    )
    duplicate_lookup = Lookup.compute(duplicate_ids.select("node", "kept"), ["node"])
    repeated_id_docs = duplicate_lookup.view(
        duplicate_lookup.table.filter("kept")
    ).attach(keyed_docs, "inner")
    deduplicated = repeated_id_docs.groupBy("node").agg(
        F.min_by("row", F.struct("row.text")).alias("row")
    )
    return (
        duplicate_lookup.attach(keyed_docs, "anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    @F.arrow_udf(SKETCH_SCHEMA)
    def sketch(texts: pa.Array) -> pa.Array:
        return sketch_texts(texts, similarity)

    estimated_bytes = F.octet_length("text").cast("long") + DOCUMENT_BYTES
    sketches = texts.select(
        "node", estimated_bytes.alias("weight"), sketch("text").alias("sketch")
    )
    return sketches.select("node", "weight", "sketch.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and edges from duplicates to their representative document."""
    digest_counts = sketches.groupBy("digest").agg(
        F.min("node").alias("component"), F.count("*").alias("copies")
    )
    duplicate_digests = Lookup.compute(
        digest_counts.filter("copies > 1").drop("copies"), ["digest"]
    )
    duplicates = duplicate_digests.attach(sketches, "inner")
    representatives = (
        duplicates.filter("node = component")
        .drop("component")
        .dropDuplicates(["digest"])
    )
    return duplicate_digests.attach(sketches, "anti").unionByName(
        representatives
    ), duplicates.select("node", "component")


def _get_bucket_members(
    sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the members of multi-document buckets, with the bucket's ``leader`` (min id) and ``load`` (total size)."""
    # Skip sets so small that even one extra shingle drops the similarity below the threshold.
    can_match = 100 * F.col("n_shingles") >= similarity.min_percent * (
        F.col("n_shingles") + 1
    )
    banded = sketches.filter(can_match).select(
        "node", "weight", F.explode("bands").alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.sum("weight").alias("load"),
        F.count("*").alias("n_members"),
    )
    return Lookup.compute(
        buckets.filter("n_members > 1").drop("n_members"), ["bucket"]
    ).attach(banded, "inner")


def _build_leader_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that pair each document with its lowest-id leader and with the leader of its smallest bucket."""
    leader_tile = F.struct(
        "leader",
        F.xxhash64("bucket", _block(F.ceil(F.col("load") / block_bytes))).alias("tile"),
    )
    assignments = (
        members.filter("node != leader")
        .groupBy("node")
        .agg(
            F.min(leader_tile).alias("smallest"),
            F.min_by(leader_tile, F.struct("load", "bucket")).alias("closest"),
        )
        .selectExpr(
            "node",
            "inline(if(smallest.leader = closest.leader, array(smallest), array(smallest, closest)))",
        )
    )
    tile_members = assignments.selectExpr(
        "tile", f"stack(2, {LEFT}, leader, {RIGHT}, node) AS (side, node)"
    )
    return tile_members.distinct().withColumn("component", F.col("node"))


def _get_unresolved_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    block_bytes: int,
) -> DataFrame:
    """Return members that may match another component in their bucket, joined to `_find_multi_component_buckets`."""
    members = members.select("bucket", "node", "component", "weight")
    unresolved_buckets = _find_multi_component_buckets(members)
    is_large = F.col("load") - F.col("main_load") > LARGE_BUCKET_BLOCKS * block_bytes
    large_buckets = unresolved_buckets.view(
        unresolved_buckets.table.filter(is_large).select("bucket")
    )
    if not large_buckets.table.isEmpty():
        candidates = large_buckets.attach(members, "inner")
        candidate_texts = Lookup.compute(
            candidates.select("node", "component").distinct(), ["node"]
        ).attach(texts, "inner")
        overlapping = Lookup.compute(
            filter_by_shingle_overlap(candidate_texts, similarity), ["node"]
        ).attach(candidates, "inner")
        members = materialize_to_parquet(
            large_buckets.attach(members, "anti").unionByName(overlapping),
            "thinned-members",
        )
        unresolved_buckets = _find_multi_component_buckets(members)
    return unresolved_buckets.attach(members, "inner")


def _find_multi_component_buckets(members: DataFrame) -> Lookup:
    """Return multi-component buckets with their size (``load``) and largest component (``main``, ``main_load``)."""
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("load"),
            F.max(F.struct("weight", "component")).alias("main"),
        )
        .filter("load > main.weight")
        .selectExpr(
            "bucket", "load", "main.component AS main", "main.weight AS main_load"
        )
    )
    return Lookup.compute(buckets, ["bucket"])


def _build_remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that cover every cross-component pair within each bucket.

    A small bucket becomes a single tile. Larger buckets are split into blocks, with the minor components numbered
    first and the largest component last. Blocks of the largest component do not need to be compared with each other.
    """
    in_main_block = (F.col("load") > block_bytes) & (
        F.col("component") == F.col("main")
    )
    n_minor_blocks = F.ceil((F.col("load") - F.col("main_load")) / block_bytes)
    n_main_blocks = F.when(
        F.col("load") > block_bytes, F.ceil(F.col("main_load") / block_bytes)
    ).otherwise(0)
    own_block = F.col("own_block")
    other_block = F.col("other_block")
    return (
        members.withColumn(
            "own_block",
            F.when(in_main_block, n_minor_blocks + _block(n_main_blocks)).otherwise(
                _block(n_minor_blocks)
            ),
        )
        .withColumn(
            "n_to_meet",
            F.when(in_main_block, n_minor_blocks).otherwise(
                n_minor_blocks + n_main_blocks
            ),
        )
        .withColumn("other_block", F.expr("explode(sequence(0L, n_to_meet - 1))"))
        .select(
            F.xxhash64(
                "bucket",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ).alias("tile"),
            F.when(own_block < other_block, LEFT)
            .when(own_block > other_block, RIGHT)
            .otherwise(BOTH)
            .alias("side"),
            "node",
            "component",
            "bucket",
        )
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, SimilaritySettings], pa.RecordBatch],
    similarity: SimilaritySettings,
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to batches of complete tiles. Tiles are batched because most contain only two documents."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (func(tiles, similarity) for tiles in rebatch_by_key(batches, "tile"))

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, schema)
    )
