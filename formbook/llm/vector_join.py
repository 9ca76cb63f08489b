"""An exact cosine similarity self-join, used to group near-duplicate vectors.

For unit vectors, a cosine of at least ``c`` is equivalent to a distance of at most ``sqrt(2 - 2c)``. Each vector is
assigned to the Voronoi cell of its nearest pivot (as a "resident"). By the triangle inequality, it can only have a
neighbour in another cell if the hyperplane bisecting the two pivots is within that distance, and only then is it
replicated to that cell (as a "visitor"). For each pair of cells, replication goes in one direction only. Cells are
joined independently, and large cells are split into tiles of bounded size.

Pivot pruning is effective to the extent that the vectors are clustered. Uniformly distributed high-dimensional
vectors are close to every hyperplane, so the cost becomes quadratic, as it does for any exact method.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError, require_columns
from formbook.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from formbook.operators.lookup import Lookup
from formbook.runtime import materialize_to_parquet, shuffle_parallelism

ROWS_PER_MATMUL = 512
PIVOT_ITERATIONS = 4
# Widens the radius enough to cover floating-point error in the distances.
TOLERANCE = 1e-7


@dataclass(frozen=True)
class PartitioningSettings:
    """Settings for partitioning the join. They affect performance only, not the result."""

    cell_rows: int = 2048
    """Target number of vectors per pivot, subject to `max_pivots`."""
    max_pivots: int = 2048
    sample_rows: int = 8192
    """Maximum number of vectors sampled to choose the pivots."""
    block_rows: int = 4096
    """Approximate rows on each side of a tile: residents on one side, residents or visitors on the other."""


DEFAULT_PARTITIONING = PartitioningSettings()


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    partitioning: PartitioningSettings = DEFAULT_PARTITIONING,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of `vectors` (``vec_id``, ``embedding``).

    Two rows are linked if their cosine similarity, in double precision, is at least `min_cosine`. Each connected
    component is identified by its smallest id, and that vector is kept. Identical vectors are deduplicated before
    the join, and links are only counted, so exact duplicates are never expanded into pairs.

    A vector that is null, empty or zero, has a null or non-finite element, or has a null id, has no links and is
    kept. Vectors of different dimensions are never linked. Duplicate rows are linked to each other, and rows that
    share an id share a component. Other columns are ignored, and empty input produces empty output.
    """
    require_columns(vectors, ["vec_id", "embedding"], "the vector table")
    if not -1 <= min_cosine <= 1:
        raise InputError("min_cosine must be from -1 to 1")
    nodes = vectors.select(F.col("vec_id").cast("long").alias("node"), "embedding")
    nodes = nodes.withColumn("key", F.when(_is_valid_vector(), _content_hash()))
    distinct = materialize_to_parquet(
        nodes.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        ),
        "distinct-vectors",
    )
    tile_links = materialize_to_parquet(
        _tiled_similarity_join(distinct, min_cosine, partitioning), "vector-links"
    )

    duplicate_links = distinct.filter("copies > 1").selectExpr(
        "key", "node", "copies - 1 AS n_links"
    )
    totals = (
        duplicate_links.unionByName(tile_links.drop("component"))
        .groupBy("key")
        .agg(F.min("node").alias("first_copy"), F.sum("n_links").alias("n_links"))
    )
    link_counts = materialize_to_parquet(
        Lookup.compute(totals, ["key"]).attach(nodes.drop("embedding")).drop("key"),
        "link-counts",
    )
    edges = tile_links.select("node", "component").union(
        link_counts.select("node", "first_copy")
    )
    return with_component(link_counts, connected_components(edges)).selectExpr(
        "node AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component AS component_id",
        "node <=> component AS kept",
    )


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Choose pivots by running spherical k-means on unit vectors, initialised with the first `n_pivots` of them."""
    pivots = sample[:n_pivots]
    for _ in range(PIVOT_ITERATIONS):
        sums = np.zeros_like(pivots)
        for _, batch in _iter_row_batches(sample):
            np.add.at(sums, np.argmax(batch @ pivots.T, axis=1), batch)
        pivots = np.where(sums.any(axis=1, keepdims=True), _l2_normalize(sums), pivots)
    return np.unique(pivots, axis=0)


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return, for each point, the cell of its nearest pivot followed by the cells it must be replicated to."""
    cells = np.arange(len(pivots), dtype=np.int32)
    sq_norms = np.einsum("ij,ij->i", pivots, pivots)
    assignments = []
    for _, batch in _iter_row_batches(points):
        similarity = batch @ pivots.T
        nearest = np.argmax(similarity, axis=1).astype(np.int32)[:, None]
        pivot_distances = np.sqrt(
            np.maximum(
                sq_norms[nearest] + sq_norms - 2 * pivots[nearest[:, 0]] @ pivots.T, 0
            )
        )
        near_plane = (
            similarity.max(axis=1, keepdims=True) - similarity
            <= radius * pivot_distances + TOLERANCE
        )
        can_replicate = (nearest != cells) & (
            (nearest < cells) == ((nearest + cells) % 2 == 1)
        )
        assignments += [
            np.concatenate([cell, cells[mask]])
            for cell, mask in zip(nearest, near_plane & can_replicate)
        ]
    return assignments


def _is_valid_vector() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        F.col("node").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _content_hash() -> Column:
    """Hash the embedding to 128 bits, so that collisions are negligible even among many billions of vectors."""
    return F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )


def _tiled_similarity_join(
    distinct: DataFrame, min_cosine: float, partitioning: PartitioningSettings
) -> DataFrame:
    """Return the link count and local connected component of each linked vector in each tile."""
    spark = distinct.sparkSession
    sample = (
        distinct.orderBy("key.high")
        .limit(partitioning.sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    n_pivots = min(
        math.ceil(distinct.count() / partitioning.cell_rows), partitioning.max_pivots
    )
    width = len(sample[0]) if n_pivots else 1
    pivots = (
        choose_pivots(_to_fixed_width_vectors(sample.combine_chunks(), width), n_pivots)
        if n_pivots
        else np.ones((1, 1))
    )
    pivots_bc = spark.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def assign_cells_udf(embeddings: pa.Array) -> pa.Array:
        cells = assign_cells(
            _to_fixed_width_vectors(embeddings, width),
            pivots_bc.value,
            math.sqrt(2 - 2 * min_cosine),
        )
        return pa.array(cells, pa.list_(pa.int32()))

    def join_tile(tile: pa.Table) -> pa.Table:
        return _links_in_tile(tile, min_cosine)

    assignments = materialize_to_parquet(
        distinct.withColumn("cells", assign_cells_udf("embedding")), "vector-cells"
    )
    tile_key = ["cell", "width", "resident_block", "probe_block"]
    return (
        _assign_tiles(assignments, partitioning.block_rows)
        .repartition(shuffle_parallelism(spark), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            join_tile,
            "key struct<high: long, low: long>, node long, n_links long, component long",
        )
    )


def _assign_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell into tiles, pairing every block of residents with every block of probes (all its vectors)."""
    entries = assignments.select(
        "*", F.posexplode("cells").alias("place", "cell")
    ).drop("cells")
    # One row per pivot, so this is small enough to broadcast.
    block_counts = entries.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("place") == 0) / block_rows).alias("n_resident_blocks"),
        F.ceil(F.count("*") / block_rows).alias("n_probe_blocks"),
    )
    entries = entries.join(
        F.broadcast(block_counts.filter("n_resident_blocks > 0")), "cell"
    )

    def replicate(df: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        return df.selectExpr(
            "key",
            "node",
            "copies",
            "embedding",
            "cell",
            "size(embedding) AS width",
            "place > 0 AS is_visitor",
            f"{hash_axis == 'probe'} AS is_probe",
            f"pmod(key.low, n_{hash_axis}_blocks) AS {hash_axis}_block",
            f"explode(sequence(0L, n_{explode_axis}_blocks - 1)) AS {explode_axis}_block",
        )

    return replicate(entries.filter("place = 0"), "resident", "probe").unionByName(
        replicate(entries, "probe", "resident")
    )


def _links_in_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Count links and find connected components within one tile.

    A pair of residents is compared twice, once with each as the probe, so the resident side only counts its links
    to visitors.
    """
    vectors = (
        tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    copies, nodes, is_visitor = (
        tile[name].to_numpy() for name in ("copies", "node", "is_visitor")
    )
    key_high, key_low = (field.to_numpy() for field in tile["key"].flatten())
    probes, residents = (
        np.flatnonzero(tile["is_probe"].to_numpy() == is_probe)
        for is_probe in (True, False)
    )
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _find_similar_pairs(
        vectors[probes], vectors[residents], min_cosine
    ):
        left, right = probes[left], residents[right]
        keys_differ = (key_high[left] != key_high[right]) | (
            key_low[left] != key_low[right]
        )
        left = left[keys_differ]
        right = right[keys_differ]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left] * is_visitor[left])
        old_roots, new_roots = local_connected_components(roots[left], roots[right])
        root_mapping = np.arange(len(tile))
        root_mapping[old_roots] = new_roots
        roots = root_mapping[roots]
    keys = pa.StructArray.from_arrays([key_high, key_low], ["high", "low"])
    return pa.table(
        {"key": keys, "node": nodes, "n_links": n_links, "component": nodes[roots]}
    ).filter(n_links > 0)


def _find_similar_pairs(
    probes: np.ndarray, residents: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the probe and resident indices of pairs whose cosine similarity is at least `min_cosine`.

    Similarities are computed in float32; pairs within rounding error of the threshold are rechecked in float64.
    """
    error_bound = (probes.shape[1] + 4) * float(np.finfo(np.float32).eps)
    residents_f32 = _l2_normalize(residents).astype(np.float32)
    for start, batch in _iter_row_batches(probes):
        approx_cosines = _l2_normalize(batch).astype(np.float32) @ residents_f32.T
        left, right = np.divmod(
            np.flatnonzero(approx_cosines >= min_cosine - error_bound),
            max(len(residents), 1),
        )
        is_linked = approx_cosines[left, right] > min_cosine + error_bound
        for _, borderline in _iter_row_batches(np.flatnonzero(~is_linked)):
            x = _rescale(batch[left[borderline]])
            y = _rescale(residents[right[borderline]])
            norm_products = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            is_linked[borderline] = (x * y).sum(axis=1) / norm_products >= min_cosine
        yield start + left[is_linked], right[is_linked]


def _to_fixed_width_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the embeddings, then truncate or zero-pad them to `width`.

    Truncation never increases the distance between two vectors, so no links are lost.
    """
    dims = embeddings.value_lengths().to_numpy()
    points = np.zeros((len(embeddings), width))
    for dim in np.unique(dims):
        vectors = embeddings.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
        points[dims == dim, :dim] = _l2_normalize(vectors)[:, :width]
    return points


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector's largest magnitude to near 1, so squares don't overflow or underflow.

    The scale factor is a power of two, which introduces no rounding error.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float64).tiny
    )


def _iter_row_batches(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (start, rows[start : start + ROWS_PER_MATMUL])
        for start in range(0, len(rows), ROWS_PER_MATMUL)
    )
