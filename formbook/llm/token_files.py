"""Write a corpus as shards of token ids, and read them back.

The output folder contains ``shards`` (see `token_shards`) and ``manifest``, a Parquet table with each shard's name
and global token offset. Every task attempt writes to unique file names, and Spark commits the manifest, so files
left by failed or speculative attempts are never read.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formbook.errors import InputError, require_columns
from formbook.llm.batches import slice_by_size, iter_text_slices
from formbook.llm.broadcasts import broadcast_with_code
from formbook.llm.piece_cache import PieceCache
from formbook.llm.token_shards import Shard, ShardWriter
from formbook.llm.words import Words
from formbook.operators.windows import with_exclusive_running_totals
from formbook.runtime import materialize_to_parquet, shuffle_parallelism
from formbook.sources import files
from formbook.sources.tables import read_parquet

MAX_SHARD_DOCS = 1 << 20
TEXTS_PER_CALL = 2048
WORDS_PER_TEXT = 256
WORD_SEPARATOR = "\x01"
WORD_CACHE_SIZE = 1_200_000
DOCS_PER_READ = 8192
IDS_PER_READ = 1 << 20
# A tokenizer that discards whitespace produces the same ids for this text whether it is encoded whole or by word.
SPACING_PROBE = " It's  a\tprobe,\n\nwith 12 words \r\n"

Encoder = Callable[[pa.Array], pa.ListArray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    shard_ids: int = 1 << 28,
) -> DataFrame:
    """Tokenise `docs` (``doc_id``, ``text``) into a new `folder` in ``doc_id`` order, and return the manifest.

    `tokenizer_file` is a local file in the tokenizers library's format. `eos_id` is appended to each document; no
    other special tokens are added. With `by_word`, each distinct word is tokenised once, which is many times faster
    but requires a tokenizer that discards whitespace and never merges across it. Shards roll over at a document
    boundary soon after reaching `shard_ids` tokens. Executors write with PyArrow, so `folder` must be accessible to
    them through a PyArrow filesystem.

    Texts are never truncated, and a null or empty text is encoded as just `eos_id`. Every row is written: duplicate
    ids are ordered by text, and null ids sort last. Other columns are ignored, and empty input produces no shards.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")
    spark = docs.sparkSession
    manifest_path = files.join_path(folder, "manifest")
    if files.exists(spark, manifest_path):
        raise InputError(f"{folder} holds token files already; choose another folder")
    if not 0 <= eos_id < 1 << 31:
        raise InputError(f"{eos_id} cannot be a token id")
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_bytes = 2 if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    encoder = broadcast_with_code(
        spark,
        _build_word_encoder(tokenizer) if by_word else _build_text_encoder(tokenizer),
    )
    shards_url = files.qualify_path(spark, files.join_path(folder, "shards"))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so the tokenizer's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded_slices = _iter_encoded_slices(batches, encoder.value, eos_id)
        for shard_index, first_slice in enumerate(encoded_slices):
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}"
            writer = ShardWriter(shards_url, name, id_bytes)
            for doc_ids, lengths, token_ids in chain([first_slice], encoded_slices):
                writer.append(doc_ids, lengths, token_ids)
                if writer.n_tokens >= shard_ids or writer.n_docs >= MAX_SHARD_DOCS:
                    break
            writer.finish()
            yield pa.record_batch(
                {
                    "shard": [name],
                    "n_docs": [writer.n_docs],
                    "n_tokens": [writer.n_tokens],
                }
            )

    sort_key = F.col("doc_id").asc_nulls_last()
    shards = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(shuffle_parallelism(spark), sort_key)
        .sortWithinPartitions(sort_key, "text")
        .mapInArrow(write_partition, "shard string, n_docs long, n_tokens long")
    )
    manifest = with_exclusive_running_totals(
        materialize_to_parquet(shards, "shards"),
        [],
        [F.col("shard")],
        {"start": F.col("n_tokens")},
    )
    manifest.write.parquet(manifest_path)
    return read_parquet(spark, manifest_path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for every document in `folder`.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers,
    regardless of their width on disk, and includes the EOS token.
    """
    manifest = read_parquet(
        spark, files.join_path(folder, "manifest"), "the manifest of the token files"
    )
    shards_url = files.qualify_path(spark, files.join_path(folder, "shards"))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(
                    Shard.open(shards_url, entry["shard"]), entry["start"]
                )

    repartitioned = manifest.select("shard", "start").repartition(
        shuffle_parallelism(spark)
    )
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenise_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    for start in range(0, len(texts), TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + TEXTS_PER_CALL], add_special_tokens=False
        ):
            yield encoding.ids


def _tokenise_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[list[int]]:
    """Yield each word's token ids, joining words with a separator to amortise the tokenizer's per-text overhead.

    Falls back to encoding a batch word by word if the separator's id doesn't appear exactly once per word.
    """
    [separator_ids] = _tokenise_texts(tokenizer, [WORD_SEPARATOR])
    for start in range(0, len(words), WORDS_PER_TEXT):
        batch = words[start : start + WORDS_PER_TEXT]
        [token_ids] = _tokenise_texts(
            tokenizer, [f" {WORD_SEPARATOR} ".join([*batch, ""])]
        )
        ends = (
            np.flatnonzero(np.array(token_ids) == separator_ids[0]).tolist()
            if len(separator_ids) == 1
            else []
        )
        if len(ends) == len(batch):
            yield from [
                token_ids[prev_end + 1 : end]
                for prev_end, end in zip([-1, *ends], ends)
            ]
        else:
            yield from _tokenise_texts(tokenizer, batch)


def _build_text_encoder(tokenizer: Tokenizer) -> Encoder:
    return lambda texts: pa.array(
        _tokenise_texts(tokenizer, texts.to_pylist()), pa.list_(pa.int32())
    )


def _build_word_encoder(tokenizer: Tokenizer) -> Encoder:
    full_text_ids, *per_word_ids = _tokenise_texts(
        tokenizer, [SPACING_PROBE, *SPACING_PROBE.split()]
    )
    if full_text_ids != list(chain(*per_word_ids)):
        raise InputError(
            "this tokenizer encodes white space, so it cannot be applied by word"
        )
    cache = PieceCache(lambda words: _tokenise_words(tokenizer, words), WORD_CACHE_SIZE)

    def encode(texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        return cache.encode(words.spellings(), words.codes, words.offsets)

    return encode


def _iter_encoded_slices(
    batches: Iterable[pa.RecordBatch], encode: Encoder, eos_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ``doc_id`` values, token counts and concatenated token ids for each slice of documents."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            encoded = encode(texts)
            offsets = encoded.offsets.to_numpy()
            yield batch["doc_id"][rows], np.diff(offsets) + 1, np.insert(
                encoded.values.to_numpy(), offsets[1:], eos_id
            )


def _read_shard(shard: Shard, shard_start: int) -> Iterator[pa.RecordBatch]:
    for first_doc in range(0, len(shard), DOCS_PER_READ):
        offsets = shard.offsets(first_doc, min(first_doc + DOCS_PER_READ, len(shard)))
        for rows in slice_by_size(np.diff(offsets), IDS_PER_READ):
            bounds = offsets[rows.start : rows.stop + 1]
            token_ids = shard.ids(first_doc + rows.start, first_doc + rows.stop).astype(
                "<u4"
            )
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(
                        first_doc + rows.start, first_doc + rows.stop
                    ),
                    "start": shard_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(token_ids, bounds[1:-1] - bounds[0])
                    ],
                }
            )
