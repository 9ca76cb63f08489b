"""HyperMinHash sketches (Yu and Weber, 2017) of sets of 64-bit hashes.

The top 8 bits of a hash select a bucket. Each bucket's 16-bit register encodes the remaining bits of its minimum
hash as a leading-zero count and the 10 bits after the first set bit. An empty bucket stores 0.
"""

from collections.abc import Sequence

import numpy as np

from formbook.llm.words import GOLDEN_GAMMA, mix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_REGISTERS = 1 << BUCKET_BITS
# Number of bits read after the bucket bits, limited to what a double can represent exactly.
VALUE_BITS = 53


def sketch(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted array of hashes."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_indices = rows * N_REGISTERS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    values = (hashes[min_indices] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - VALUE_BITS
    )
    fractions, bit_lengths = np.frexp(values.astype(np.float64))
    mantissas = np.ldexp(fractions, MANTISSA_BITS + 1).astype(np.int32) & (
        (1 << MANTISSA_BITS) - 1
    )
    registers = np.zeros(len(hash_sets) * N_REGISTERS, np.uint16)
    registers[register_indices[min_indices]] = (
        VALUE_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(-1, N_REGISTERS)


def band_keys(registers: np.ndarray, n_bands: int, band_width: int) -> np.ndarray:
    """Compute one 64-bit LSH key per band of `band_width` registers in each sketch. Keys differ across bands."""
    bands = _densify_registers(registers, n_bands * band_width).reshape(
        len(registers), n_bands, band_width
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for offset in range(band_width):
        keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, offset])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity: the fraction of non-empty buckets that match, corrected for collisions."""
    both_empty = np.count_nonzero((left | right) == 0, axis=1)
    matches = np.count_nonzero(left == right, axis=1) - both_empty
    return (matches - expected_collisions(left_size, right_size)) / np.maximum(
        N_REGISTERS - both_empty, 1
    )


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between sketches of disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed, with a rate equal to the number of elements per bucket. The
    mantissa divides each octave (power-of-two interval) into equal cells, and two minima collide if they fall in
    the same cell.
    """
    totals, inverse = np.unique(
        np.maximum(left_size + right_size, 1), return_inverse=True
    )
    octave_starts = 0.5 ** np.arange(1, 33)
    survival_probs = np.exp(-np.outer(totals / N_REGISTERS, octave_starts))
    mean_cell_width = (
        (survival_probs - survival_probs**2) @ octave_starts / (1 << MANTISSA_BITS)
    )
    return left_size / totals[inverse] * right_size * mean_cell_width[inverse]


def _densify_registers(registers: np.ndarray, count: int) -> np.ndarray:
    """Return the first `count` registers, densified and tagged with their source bucket index.

    Each empty bucket is filled from the first non-empty bucket in its own fixed pseudorandom probe order. Two
    sketches then match at each position with probability equal to their Jaccard similarity, even for small sets.
    """
    sort_keys = mix64(np.arange(count * N_REGISTERS, dtype=np.uint64) * GOLDEN_GAMMA)
    probe_order = np.argsort(sort_keys.reshape(count, N_REGISTERS), axis=1)
    source_buckets = np.tile(np.arange(count), (len(registers), 1))
    rows, cols = np.nonzero(
        (registers[:, :count] == 0) & registers.any(axis=1, keepdims=True)
    )
    for candidates in probe_order.T:
        if not len(rows):
            break
        source_buckets[rows, cols] = candidates[cols]
        still_empty = registers[rows, candidates[cols]] == 0
        rows, cols = rows[still_empty], cols[still_empty]
    return (
        source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)
    ).astype(np.uint64)
