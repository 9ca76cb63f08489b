"""The file format for tokenised documents. A shard consists of two files:

``NAME.bin``
    The concatenated token ids of all its documents, as little-endian unsigned integers of 2 or 4 bytes. It can be
    memory-mapped directly.
``NAME.idx``
    `HEADER`, followed by two Elias-Fano sequences: the document boundaries, and each ``doc_id`` as a delta from the
    first. Documents with a null id come last, so the second sequence may be shorter.
"""

import struct
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from formbook.llm.batches import lengths_to_offsets
from formbook.llm.elias_fano import EliasFano

MAGIC = b"EFTOKEN1"
HEADER = "<8sBq"
"""Struct format of the index header: `MAGIC`, the bytes per token id, and the first ``doc_id``."""


class ShardWriter:
    """Streams token ids to a shard. Documents must be appended in ``doc_id`` order."""

    def __init__(self, folder_url: str, name: str, id_bytes: int) -> None:
        self._files, folder = _resolve_filesystem(folder_url)
        self._files.create_dir(folder)
        self._path = f"{folder}/{name}"
        self._id_bytes = id_bytes
        self._stream = self._files.open_output_stream(f"{self._path}.bin")
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.name, self.n_docs, self.n_tokens = name, 0, 0

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._stream.write(token_ids.astype(f"<u{self._id_bytes}"))
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self.n_docs += len(lengths)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Close the token file and write the index."""
        self._stream.close()
        doc_ids = np.concatenate(self._doc_ids)
        first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        with self._files.open_output_stream(f"{self._path}.idx") as index:
            index.write(struct.pack(HEADER, MAGIC, self._id_bytes, first_doc_id))
            index.write(
                EliasFano.encode(
                    lengths_to_offsets(np.concatenate(self._lengths))
                ).to_bytes()
            )
            index.write(
                EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).to_bytes()
            )


@dataclass(frozen=True)
class Shard:
    """Random-access reader for a shard's documents, addressed by zero-based index."""

    files: FileSystem
    path: str
    id_bytes: int
    first_doc_id: int
    boundaries: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def open(cls, folder_url: str, name: str) -> "Shard":
        fs, folder = _resolve_filesystem(folder_url)
        with fs.open_input_stream(f"{folder}/{name}.idx") as stream:
            index = stream.readall()
        if not index.startswith(MAGIC):
            raise ValueError(f"{folder}/{name}.idx is not the index of a token shard")
        _, id_bytes, first_doc_id = struct.unpack_from(HEADER, index)
        boundaries, offset = EliasFano.from_bytes(index, struct.calcsize(HEADER))
        return cls(
            fs,
            f"{folder}/{name}",
            id_bytes,
            first_doc_id,
            boundaries,
            EliasFano.from_bytes(index, offset)[0],
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the token offsets of the documents in ``[start, end)``, plus the end offset of the last one."""
        return self.boundaries.select(np.arange(start, end + 1)).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        deltas = self.doc_id_steps.select(
            np.arange(start, min(end, self.doc_id_steps.count))
        )
        non_null_ids = pa.array(deltas.view(np.int64) + self.first_doc_id)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(end - start - len(non_null_ids), pa.int64())]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids of the documents in ``[start, end)``, reading only their byte range."""
        token_start, token_end = self.boundaries.select([start, end]).tolist()
        with self.files.open_input_file(f"{self.path}.bin") as file:
            data = file.read_at(
                (token_end - token_start) * self.id_bytes, token_start * self.id_bytes
            )
        return np.frombuffer(data, f"<u{self.id_bytes}", token_end - token_start)


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URL, which is unescaped and uses ``s3a`` for S3."""
    scheme, _, location = url.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
