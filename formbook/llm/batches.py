"""Utilities for limiting Arrow batch sizes and rebatching within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 4 << 20
# Per-row overhead, which bounds the row count of a slice even when its texts are empty.
ROW_BYTES = 1024


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `SLICE_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the first item, is below `max_size`."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // max_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about `max_bytes` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    for row_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, max_bytes
    ):
        yield row_slice, texts[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches. Groups must be of bounded size."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch[key].to_numpy()))
        if len(boundaries):
            yield pa.concat_batches([*buffered, batch[: boundaries[-1] + 1]])
            buffered, batch = [], batch[boundaries[-1] + 1 :]
        elif buffered and buffered[0][key][0] != batch[key][0]:
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
