"""Tokenize texts with a cache, encoding each distinct piece once."""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from formbook.llm.batches import lengths_to_offsets

MAX_CACHED_LENGTH = 32


class PieceCache:
    """Token id cache for up to `capacity` short pieces. There is no eviction, since frequent pieces appear early.

    When broadcast, the cache is loaded once per Python worker and stays warm across tasks.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[list[int]]], capacity: int
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(
        self, pieces: list[str], codes: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return token ids per text. Text ``i`` consists of `pieces` indexed by ``codes[offsets[i]:offsets[i + 1]]``."""
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            cache_misses, self._encode([pieces[index] for index in cache_misses])
        ):
            packed_ids[index] = array("i", ids).tobytes()
        for index in cache_misses[: self._capacity - len(self._known)]:
            if len(pieces[index]) <= MAX_CACHED_LENGTH:
                self._known[pieces[index]] = packed_ids[index]
        piece_offsets = (
            lengths_to_offsets(
                np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            )
            // 4
        )
        ordered_ids = pa.ListArray.from_arrays(
            piece_offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        ).take(codes)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.to_numpy()[offsets], ordered_ids.values
        )
