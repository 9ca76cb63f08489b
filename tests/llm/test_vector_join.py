"""Test the vector similarity join against a brute-force, all-pairs comparison."""

import math

import numpy as np
import pytest

from formbook.llm import queries, queries_sql
from formbook.llm.vector_join import (
    PartitioningSettings,
    assign_cells,
    choose_pivots,
    group_similar_vectors,
)
from tests.llm.corpus import connected_components
from tests.support import assert_matches_sql, assert_same_rows, make_table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, key string, node string"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(("width", "min_cosine"), [(3, 0.995), (8, 0.9)])
def test_join_matches_brute_force_across_cells_and_blocks(spark, width, min_cosine):
    rng = np.random.default_rng(width)
    base_vectors = rng.normal(size=(500, width))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[0] + 0.05 * rng.normal(size=(200, width)),
            [base_vectors[1]] * 60,
        ]
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= min_cosine) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = connected_components(np.argwhere(adjacency).tolist())
    expected = [
        (n, int(row.sum()), roots.get(n, n), roots.get(n, n) == n)
        for n, row in enumerate(adjacency)
    ]
    df = make_table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert_same_rows(
        group_similar_vectors(
            df, min_cosine, PartitioningSettings(cell_rows=50, block_rows=60)
        ),
        expected,
    )


def test_well_separated_clusters_are_not_replicated_across_cells():
    points = unit(
        np.tile(np.eye(16)[:4], (100, 1))
        + 0.02 * np.random.default_rng(0).normal(size=(400, 16))
    )
    assert set(
        map(len, assign_cells(points, choose_pivots(points, 4), radius=math.sqrt(0.2)))
    ) == {1}


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [math.nan, 1, 0],
        [math.inf, 1, 0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1, 0, 0]),
        (20, [1e-200, 0, 0]),
        (21, [1e200, 0, 0]),
        (22, [1, 0]),
        (23, [0, -1, 0]),
        (23, [0, -1, 0]),
        (30, [1, 0, 0, 0]),
        (31, [9, 3, 3, 1]),
        (32, [9, -3, -3, -1.000000001]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), None, 22, 32)]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(23, 1, 23, True)] * 2,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_same_rows(
        group_similar_vectors(
            make_table(spark, rows, VECTOR_SCHEMA),
            0.9,
            PartitioningSettings(cell_rows=2),
        ),
        expected,
    )
    assert group_similar_vectors(make_table(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, tmp_path):
    rows = enumerate(
        [*np.random.default_rng(1).normal(size=(300, 6)).tolist(), None, [0] * 6]
    )
    make_table(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_matches_sql(
        queries.embedding_duplicates(spark, str(tmp_path)),
        queries_sql.EMBEDDING_DUPLICATES,
        tmp_path,
    )
