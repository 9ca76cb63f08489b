"""Test byte-level BPE against tiktoken, and token files against the tokenizers library."""

import base64
import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from formbook.errors import InputError
from formbook.llm import queries
from formbook.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    split_into_chunks,
    decode_ids,
    encode_texts,
    merge_chunk_pretokens,
)
from formbook.llm.elias_fano import EliasFano
from formbook.llm.token_files import read_token_files, write_token_files
from formbook.llm.token_shards import Shard
from tests.llm.corpus import edge_case_texts
from tests.support import assert_same_rows, make_table, read_rows

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "'ll",
    "s",
    "l",
    "word",
    "é\U00010400",
    "12",
    "!",
    "\u00a0",
]


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file):
    return Vocabulary.load(vocabulary_file(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encode(vocabulary_file):
    lines = Path(vocabulary_file(queries.BYTE_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@hypothesis_settings
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    st.integers(1, 12),
    st.integers(0, 10),
)
def test_merged_chunk_pretokens_match_full_text_pretokens(text, chunk_chars, overlap):
    splitter = regex.compile(SPLIT_PATTERN)
    chunks = split_into_chunks(text, chunk_chars, overlap)
    lengths = [list(map(len, splitter.findall(chunk))) for chunk in chunks]
    assert merge_chunk_pretokens(
        chunks, lengths, chunk_chars, splitter
    ) == splitter.findall(text)


def test_ordinary_text_chunks_resynchronise_without_rescanning():
    splitter = regex.compile(SPLIT_PATTERN)
    text = "It's one more ordinary line,  with 12 words.\n" * 40
    chunks = split_into_chunks(text, 101, 40)
    lengths = [list(map(len, splitter.findall(chunk))) for chunk in chunks]
    assert merge_chunk_pretokens(
        chunks, lengths, 101, splitter=None
    ) == splitter.findall(text)


@pytest.mark.parametrize("chunk_chars", [20, 65_536])
def test_encoding_matches_tiktoken_and_round_trips_on_edge_cases(
    odd_docs, vocabulary, encode, chunk_chars
):
    encoded_df = encode_texts(odd_docs, vocabulary, chunk_chars, overlap=16)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in edge_case_texts()
    ]
    assert_same_rows(decode_ids(encoded_df, vocabulary), expected)


def test_decoding_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary):
    def decode_rows(*rows):
        df = make_table(spark, [(ids,) for ids in rows], "ids array<int>")
        return [bytes(row.decoded) for row in decode_ids(df, vocabulary).collect()]

    assert decode_rows([vocabulary.ranks[b"\xc3"]], None, []) == [b"\xc3", b"", b""]
    with pytest.raises(PythonException):
        decode_rows([10**6])


def test_round_trip_query(spark, small_dir, encode):
    def summarise(text):
        ids = encode(text)
        return len(ids), *[
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        ]

    expected = [
        (row["doc_id"], *summarise(row["text"]))
        for row in read_rows(small_dir, "documents")
    ]
    result_df = queries.byte_bpe_round_trip(spark, small_dir)
    # Short texts need one UDF node to encode and decode; long texts need three: chunk, pre-tokenise, encode/decode.
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 4
    )
    assert_same_rows(result_df, expected)


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)).map(sorted))
def test_elias_fano_round_trip(values):
    data = EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    sequence, end = EliasFano.from_bytes(b"x" + data, 1)
    assert (
        sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
        and end == len(data) + 1
    )


def test_elias_fano_is_near_space_bound_and_selects_across_empty_blocks():
    lengths = np.random.default_rng(0).integers(1, 1000, size=20_000)
    lengths[7000] = 5_000_000
    offsets = np.cumsum(lengths)
    sequence = EliasFano.encode(offsets)
    assert (sequence.select(np.arange(len(offsets))) == offsets).all()
    assert 8 * len(sequence.to_bytes()) / len(offsets) < np.log2(lengths.mean()) + 2.2


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(queries.WORD_TOKENIZER, True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_token_files_store_edge_case_rows_in_order(
    spark, odd_docs, tmp_path, vocabulary_file, name, by_word, end_id
):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    output_dir = tmp_path / "100% tokens"
    sorted_docs = sorted(
        edge_case_texts(), key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in sorted_docs
    ]
    manifest = write_token_files(
        odd_docs, str(output_dir), vocabulary_file(name), end_id, by_word, shard_ids=100
    )
    (output_dir / "shards" / "00000000-000000-lost.bin").write_bytes(
        b"left by a lost executor"
    )

    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (key, offset, len(row), np.array(row, "<u4").tobytes())
        for (key, _), offset, row in zip(sorted_docs, offsets, ids)
    ]
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)
    shard_names = sorted(row.shard for row in manifest.collect())
    raw_bytes = b"".join(
        (output_dir / "shards" / f"{shard}.bin").read_bytes() for shard in shard_names
    )
    assert np.frombuffer(raw_bytes, "<u2" if end_id == 2 else "<u4").tolist() == sum(
        ids, []
    )
    last_shard = Shard.open(f"file://{output_dir}/shards", shard_names[-1])
    assert last_shard.ids(len(last_shard) - 1, len(last_shard)).tolist() == ids[-1]


def test_writer_accepts_empty_input_and_rejects_incompatible_tokenizer_or_existing_output(
    spark, no_docs, tmp_path, vocabulary_file
):
    with pytest.raises(InputError, match="encodes white space"):
        write_token_files(
            no_docs,
            str(tmp_path),
            vocabulary_file("byte_bpe_50k.json"),
            2,
            by_word=True,
        )
    write_token_files(
        no_docs, str(tmp_path), vocabulary_file(queries.WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(InputError, match="already"):
        write_token_files(
            no_docs, str(tmp_path), vocabulary_file(queries.WORD_TOKENIZER), 2
        )


def test_token_file_query(spark, small_dir, vocabulary_file):
    tokenizer = Tokenizer.from_file(vocabulary_file(queries.WORD_TOKENIZER))
    expected, offset = [], 0
    for row in sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, small_dir), expected)
