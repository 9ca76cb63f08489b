"""Split text into words on ASCII whitespace, and hash words and shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.llm.batches import lengths_to_offsets

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(f"{NON_WHITESPACE}+")
    ).cast("long")


def truncate_words(text: Column, n_words: Column) -> Column:
    """Truncate `text` after its first `n_words` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(
            F.split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})"),
            1,
            n_words.cast("int"),
        ),
        "",
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded against a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    """The words of text ``i`` are ``codes[offsets[i] : offsets[i + 1]]``."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split `texts`, which must not contain nulls, into words."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    def spellings(self) -> list[str]:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word."""
        return hash_strings(self.vocabulary)[self.codes]

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[self.offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix in which every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return one hash per sliding window of `shingle_size` consecutive hashes, ordered by start position."""
    n_shingles = max(len(hashes) - shingle_size + 1, 0)
    combined = np.zeros(n_shingles, np.uint64)
    for offset in range(shingle_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_shingles]
    return mix64(combined)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. Equivalent to ``np.unique``, but several times faster on short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
