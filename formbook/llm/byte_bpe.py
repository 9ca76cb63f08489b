"""Byte-level BPE encoding and decoding, with long texts split into overlapping chunks.

A split pattern divides a text into pre-tokens, and merges never cross their boundaries. A chunk that starts in the
middle of a pre-token is initially split incorrectly, but agrees with the previous chunk from their first shared
boundary onwards. Chunks are merged at that boundary, so the ids match those from encoding the text unchunked.
"""

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError, require_columns
from formbook.llm.batches import lengths_to_offsets, iter_text_slices
from formbook.llm.broadcasts import broadcast_with_code
from formbook.llm.piece_cache import PieceCache

# The split pattern of the GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of trailing pre-tokens in a chunk that can depend on the following text, e.g. "'ll" split after "'l".
UNSTABLE_PIECES = 2
# Keep batches small: as a Python string, a pre-token uses many times its length in memory.
BYTES_PER_BATCH = 1 << 20
PIECE_CACHE_SIZE = 250_000


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks (also the token ids) and a split pattern, which must cover all input and use no lookbehind."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local ``.tiktoken`` file with one Base64 token and rank per line. Only the driver needs the file."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Return ``doc_id, ids`` for every row of `docs` (``doc_id``, ``text``), without special tokens.

    Texts of at most `chunk_chars` bytes are encoded as a single chunk, without a shuffle. Longer texts are split
    into chunks that are pre-tokenised in parallel. Neither `chunk_chars` nor `overlap` affects the ids. Null or
    empty text yields an empty array. Duplicate rows and null document ids are allowed, other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")
    if chunk_chars < 1 or overlap < 0:
        raise InputError("chunk_chars must be positive, and overlap cannot be negative")
    splitter = regex.compile(vocabulary.pattern)
    cache = broadcast_with_code(docs.sparkSession, _build_piece_encoder(vocabulary))

    @F.arrow_udf("array<int>")
    def encode_unchunked(texts: pa.Array) -> pa.Array:
        batches = (
            batch.to_pylist() for _, batch in iter_text_slices(texts, BYTES_PER_BATCH)
        )
        return pa.concat_arrays(
            [_encode(map(splitter.findall, batch), cache.value) for batch in batches]
        )

    @F.arrow_udf("array<string>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                split_into_chunks(text, chunk_chars, overlap)
                for text in texts.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    @F.arrow_udf("array<int>")
    def get_pretoken_lengths(chunks: pa.Array) -> pa.Array:
        lengths = [
            np.fromiter(map(len, splitter.findall(chunk)), np.int32)
            for chunk in chunks.to_pylist()
        ]
        return pa.array(lengths, pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def encode_chunked(chunks: pa.Array, lengths: pa.Array) -> pa.Array:
        pretokens = (
            merge_chunk_pretokens(
                doc_chunks.as_py(), doc_lengths.as_py(), chunk_chars, splitter
            )
            for doc_chunks, doc_lengths in zip(chunks, lengths)
        )
        return _encode(pretokens, cache.value)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.octet_length("text") > chunk_chars
    encoded_long_texts = (
        texts.filter(is_long)
        .select(
            "doc_id",
            F.sha2("text", 256).alias("digest"),
            chunk_texts("text").alias("chunks"),
        )
        # With a non-outer explode, Spark would run the chunking UDF a second time to filter out empty arrays.
        .select(
            "doc_id", "digest", F.posexplode_outer("chunks").alias("number", "chunk")
        )
        # This shuffle distributes the chunks across tasks and deduplicates those from duplicate rows.
        .groupBy("doc_id", "digest", "number", "chunk")
        .agg(F.count("*").cast("int").alias("copies"))
        .withColumn("lengths", get_pretoken_lengths("chunk"))
        .groupBy("doc_id", "digest", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "chunk", "lengths"))).alias(
                "parts"
            )
        )
        .select("doc_id", "parts", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", encode_chunked("parts.chunk", "parts.lengths").alias("ids"))
    )
    return (
        texts.filter(~is_long)
        .select("doc_id", encode_unchunked("text").alias("ids"))
        .union(encoded_long_texts)
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated token bytes of each row's ``ids``.

    A null array decodes to empty bytes, and an unknown id raises an error. Any existing ``decoded`` column is
    replaced; other columns are preserved.
    """
    require_columns(encoded, ["ids"], "the table of token ids")
    token_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    token_lookup = pa.array(
        map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
    )
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(token_lookup)

    # Returning the ids makes this UDF their only consumer, so Spark can run it in the worker that encodes them.
    @F.arrow_udf("ids array<int>, decoded binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = broadcast_tokens.value.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        _, token_offsets, data = tokens.buffers()
        row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        byte_offsets = np.frombuffer(token_offsets, np.int32, len(tokens) + 1)[
            row_offsets
        ]
        decoded = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(byte_offsets), data]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result = decode("ids")
    return encoded.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def split_into_chunks(text: str, chunk_chars: int, overlap: int) -> list[str]:
    return [
        text[start : start + chunk_chars + overlap]
        for start in range(0, len(text), chunk_chars)
    ]


def merge_chunk_pretokens(
    chunks: Sequence[str],
    pretoken_lengths: Sequence[Sequence[int]],
    chunk_chars: int,
    splitter: "regex.Pattern",
) -> list[str]:
    """Merge per-chunk pre-tokens into the pre-tokens of the full text.

    If an overlap contains no shared boundary, e.g. inside a very long word, the text is rescanned from the last
    stable boundary until a shared one is found.
    """
    text = "".join(chunk[:chunk_chars] for chunk in chunks)
    boundaries = [0]
    for chunk_index, lengths in enumerate(pretoken_lengths):
        offsets = list(accumulate(lengths, initial=chunk_index * chunk_chars))
        stable_offsets = (
            offsets if offsets[-1] == len(text) else offsets[:-UNSTABLE_PIECES]
        )
        while stable_offsets and boundaries[-1] < stable_offsets[-1]:
            if (
                stable_offsets[bisect_left(stable_offsets, boundaries[-1])]
                == boundaries[-1]
            ):
                boundaries += stable_offsets[
                    bisect_right(stable_offsets, boundaries[-1]) :
                ]
            else:
                boundaries.append(splitter.match(text, boundaries[-1]).end())
    return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _build_piece_encoder(vocabulary: Vocabulary) -> PieceCache:
    encoder = tiktoken.Encoding(
        "one piece",
        pat_str="(?s).+",
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return PieceCache(
        lambda pretokens: map(encoder.encode_ordinary, pretokens), PIECE_CACHE_SIZE
    )


def _encode(pretokens_by_text: Iterable[list[str]], cache: PieceCache) -> pa.Array:
    arrays = [pa.array(pretokens, pa.string()) for pretokens in pretokens_by_text]
    dict_encoded = pa.concat_arrays(arrays).dictionary_encode()
    distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return cache.encode(
        distinct,
        dict_encoded.indices.to_numpy(),
        lengths_to_offsets([len(array) for array in arrays]),
    )
