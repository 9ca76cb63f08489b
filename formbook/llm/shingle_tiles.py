"""Per-task steps of near-duplicate detection: sketch texts and compare documents within a tile.

A tile is a bounded group of documents. Either its left side is compared with its right side, or all its documents
are compared with each other. Pairs are generated as index arrays in batches of a few thousand and are never
materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formbook.errors import InputError
from formbook.llm import hyperminhash
from formbook.llm.batches import iter_text_slices
from formbook.llm.words import Words, sorted_distinct, shingle_hashes

LEFT, RIGHT, BOTH = range(3)
PAIRS_PER_BATCH = 8192
SKETCH_SCHEMA = "n_shingles long, digest binary, registers binary, bands array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability about 2e-6, and the margin
    exceeds five standard errors of the Jaccard estimate. A lower threshold requires narrower bands.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_width: int = 5
    estimate_margin: float = 0.15
    """How far a pair's Jaccard estimate may fall below the threshold and still qualify for exact verification."""

    def __post_init__(self) -> None:
        if not 0 < self.n_bands * self.band_width <= hyperminhash.N_REGISTERS:
            raise InputError(
                f"the bands must use between 1 and {hyperminhash.N_REGISTERS} registers"
            )
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise InputError(
                "a shingle needs at least one word, and min_percent must be from 1 to 100"
            )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than `shingle_size` words yields a single shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    offsets = words.offsets.tolist()
    shingles = shingle_hashes(hashes, shingle_size)
    return [
        (
            sorted_distinct(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else shingle_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def sketch_texts(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Compute a sketch for each text, as a struct matching `SKETCH_SCHEMA`."""
    chunks = []
    for _, text_slice in iter_text_slices(texts):
        sets = shingle_sets(text_slice, similarity.shingle_words)
        registers = hyperminhash.sketch(sets)
        bands = hyperminhash.band_keys(
            registers, similarity.n_bands, similarity.band_width
        )
        fields = {
            "n_shingles": [len(hashes) for hashes in sets],
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
            "registers": [row.tobytes() for row in registers],
            "bands": list(bands),
        }
        chunks.append(pa.record_batch(fields).to_struct_array())
    return pa.concat_arrays(chunks)


def screen(tiles: pa.RecordBatch, similarity: SimilaritySettings) -> pa.RecordBatch:
    """Filter to documents whose sketches indicate a possible near duplicate in the same tile."""
    registers = np.frombuffer(
        b"".join(tiles["registers"].to_pylist()), np.uint16
    ).reshape(len(tiles), -1)
    is_candidate = np.zeros(len(tiles), bool)
    for left, right in _iter_candidate_pairs(
        tiles, registers, tiles["n_shingles"].to_numpy(), similarity
    ):
        is_candidate[left] = is_candidate[right] = True
    return tiles.drop_columns(["registers", "n_shingles"]).filter(is_candidate)


def verify(tiles: pa.RecordBatch, similarity: SimilaritySettings) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity and return one edge per component merge."""
    sets = [
        hashes
        for _, texts in iter_text_slices(tiles["text"])
        for hashes in shingle_sets(texts, similarity.shingle_words)
    ]
    sizes = np.array([len(hashes) for hashes in sets])
    components = tiles["component"].to_numpy().copy()
    merge_sources, merge_targets = [], []
    for left, right in _iter_candidate_pairs(
        tiles, hyperminhash.sketch(sets), sizes, similarity
    ):
        is_cross_component = components[left] != components[right]
        for i, j in zip(
            left[is_cross_component].tolist(), right[is_cross_component].tolist()
        ):
            if components[i] != components[j] and _are_similar(
                sets[i], sets[j], similarity.min_percent
            ):
                merge_sources.append(components[j])
                merge_targets.append(components[i])
                components[components == merge_sources[-1]] = merge_targets[-1]
    return pa.record_batch(
        {
            "node": np.array(merge_sources, np.int64),
            "component": np.array(merge_targets, np.int64),
        }
    )


def _are_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    merged = np.sort(np.concatenate([left, right]))
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= min_percent * (len(merged) - intersection_size)


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
    registers: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilaritySettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cross-component pairs that pass the set size and estimated Jaccard similarity filters.

    If `tiles` has a ``bucket`` column, each pair is emitted only in the bucket of its first matching band.
    """
    components = tiles["component"].to_numpy()
    is_bucketed = "bucket" in tiles.column_names
    band_keys = (
        hyperminhash.band_keys(registers, similarity.n_bands, similarity.band_width)
        if is_bucketed
        else None
    )
    for left, right in _iter_tile_pairs(
        tiles["tile"].to_numpy(), tiles["side"].to_numpy()
    ):
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        is_eligible = (components[left] != components[right]) & (
            100 * min_sizes >= similarity.min_percent * max_sizes
        )
        left = left[is_eligible]
        right = right[is_eligible]
        if is_bucketed:
            first_shared_band = np.argmax(band_keys[left] == band_keys[right], axis=1)
            in_current_bucket = (
                band_keys[left, first_shared_band] == tiles["bucket"].to_numpy()[left]
            )
            left = left[in_current_bucket]
            right = right[in_current_bucket]
        estimates = hyperminhash.estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_candidate = (
            estimates >= similarity.min_percent / 100 - similarity.estimate_margin
        )
        yield left[is_candidate], right[is_candidate]


def _iter_tile_pairs(
    tiles: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs to compare. Rows must be sorted by tile and side.

    Each row is paired with a contiguous range of rows that extends to the end of its tile.
    """
    tile_indices = np.cumsum(np.diff(tiles, prepend=tiles[0]) != 0)
    tile_ends = np.searchsorted(tile_indices, tile_indices, "right")
    side_ends = np.searchsorted(
        3 * tile_indices + sides, 3 * tile_indices + sides, "right"
    )
    right_starts = np.where(sides == BOTH, np.arange(len(tiles)) + 1, side_ends)
    pair_ends = np.cumsum(tile_ends - right_starts)
    for start in range(0, pair_ends[-1], PAIRS_PER_BATCH):
        pair_indices = np.arange(start, min(start + PAIRS_PER_BATCH, pair_ends[-1]))
        left = np.searchsorted(pair_ends, pair_indices, "right")
        yield left, tile_ends[left] - (pair_ends[left] - pair_indices)
