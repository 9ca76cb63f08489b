"""Classify text quality with an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of n-grams over lowercased words and word shapes. A shape encodes a word's case
and punctuation and whether it repeats the previous word, so junk is detected even in unseen words. Each binary
feature is scaled by its log-count ratio between good and bad texts, and a linear model with hinge loss is fitted
by dual coordinate descent (Hsieh et al., 2008). A sigmoid converts the margin to a probability.
"""

import mmap
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import require_columns
from formbook.llm.batches import lengths_to_offsets, iter_text_slices
from formbook.llm.broadcasts import broadcast_with_code
from formbook.llm.words import (
    Words,
    hash_strings,
    mix64,
    sorted_distinct,
    shingle_hashes,
)
from formbook.runtime import materialize_to_parquet

FEATURE_BITS = 21
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 4)
# Word shapes collapse each run of a character class into a single placeholder.
SHAPE_REPLACEMENTS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
# Hold out every fifth example for calibration, since margins are overconfident on the training examples.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and hyperparameters for single-process training."""

    max_examples: int = 20_000
    """Maximum number of labelled documents, sampled by a hash of their id."""
    max_ngrams: int = 12_000_000
    """Sampling also stops once the total n-gram count reaches this limit. Each n-gram takes 8 bytes."""
    cost: float = 1.0
    max_epochs: int = 30
    tolerance: float = 0.05
    seed: int = 0


DEFAULT_TRAINING = TrainingSettings()


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    """Log-count ratio of each hashed n-gram, or 0 if unseen."""
    weights: np.ndarray
    bias: float
    sigmoid: tuple[float, float]
    """Slope and intercept that convert a margin to log odds."""
    n_examples: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = DEFAULT_TRAINING,
    ) -> "QualityModel":
        """Train on a bounded sample of `docs` (``doc_id``, ``text``) joined to `labels` (``doc_id``, ``label``).

        Labels are 1 for good and 0 for bad. Other labels, null ids and ids with conflicting labels are skipped.
        Duplicate ids use the text that sorts first. With fewer than two classes, the model predicts the smoothed
        fraction of good examples for every text.
        """
        require_columns(docs, ["doc_id", "text"], "the document table")
        require_columns(labels, ["doc_id", "label"], "the label table")
        return cls.fit_examples(
            *_sample_training_data(docs, labels, settings), settings
        )

    @classmethod
    def fit_examples(
        cls,
        examples: Sequence[np.ndarray],
        is_good: np.ndarray,
        settings: TrainingSettings,
    ) -> "QualityModel":
        """Train on n-gram sets produced by `extract_ngram_features`."""
        if is_good.all() or not is_good.any():
            zeros = np.zeros(1 << FEATURE_BITS, np.float32)
            log_odds = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))
            return cls(zeros, zeros, 0.0, (0.0, log_odds), len(examples))
        train_indices, calibration_indices = _split_for_calibration(is_good)
        train_examples = [examples[i] for i in train_indices]
        ratios = log_count_ratios(train_examples, is_good[train_indices])
        rows = list(
            zip(
                train_examples,
                _allocate_mmap_arrays(list(map(len, train_examples)), ratios.dtype),
            )
        )
        for ngrams, values in rows:
            values[:] = _scale_features(ngrams, ratios)
        weights, bias = fit_linear_svm(
            rows, is_good[train_indices], len(ratios), settings
        )
        margins = _compute_margins(
            [examples[i] for i in calibration_indices], ratios, weights, bias
        )
        return cls(
            ratios,
            weights,
            bias,
            _fit_sigmoid(margins, is_good[calibration_indices]),
            len(examples),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        slope, intercept = self.sigmoid
        return _sigmoid(
            slope
            * _compute_margins(
                extract_ngram_features(texts), self.ratios, self.weights, self.bias
            )
            + intercept
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is good. Null text is treated as empty.

        Rows are scored independently. An existing ``score`` column is overwritten and other columns are preserved.
        Empty input produces empty output.
        """
        require_columns(docs, ["text"], "the document table")
        broadcast_model = broadcast_with_code(docs.sparkSession, self)

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(texts))

        return docs.withColumn("score", predict_probability("text"))

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return rows that score at least `min_score`, with their original columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("score") >= min_score).select("row.*")


def extract_ngram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct hashed n-grams of each text, plus a feature for its log-scale word count."""
    for _, batch in iter_text_slices(texts):
        words = Words.of(batch)
        word_hashes, shape_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[
            words.codes
        ], _shape_hashes(words)
        hashed_ngrams = [
            (
                width,
                (shingle_hashes(hashes, width) >> np.uint64(64 - FEATURE_BITS)).astype(
                    np.int32
                ),
            )
            for hashes, widths in (
                (word_hashes, WORD_NGRAMS),
                (shape_hashes, SHAPE_NGRAMS),
            )
            for width in widths
        ]
        offsets = words.offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            text_ngrams = [
                ngrams[start : max(start, end - width + 1)]
                for width, ngrams in hashed_ngrams
            ]
            yield sorted_distinct(
                np.concatenate(
                    [*text_ngrams, [(end - start).bit_length()]], dtype=np.int32
                )
            )


def log_count_ratios(examples: Sequence[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's frequency in good texts to its frequency in bad texts.

    Smoothing is proportional to class size, so rare n-grams are not biased towards either class.
    """
    counts = _allocate_mmap_arrays([1 << FEATURE_BITS] * 2, np.float32)
    for ngrams, label in zip(examples, is_good):
        counts[int(label)][ngrams] += 1
    class_sizes = np.bincount(is_good, minlength=2).astype(np.float32)
    for rates, class_size in zip(counts, class_sizes):
        rates /= class_size
        rates += 1 / class_sizes.min()
    bad_rates, good_rates = counts
    return np.log(np.divide(good_rates, bad_rates, out=good_rates))


def fit_linear_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    is_good: np.ndarray,
    n_features: int,
    settings: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Fit sparse (indices, values) rows by dual coordinate descent. The bias is the weight of a constant 1 feature."""
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    signs = np.where(is_good, 1.0, -1.0).tolist()
    duals = [0.0] * len(rows)
    hessian_diagonal = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = signs[i] * (float(weights[indices] @ values) + bias) - 1
            dual = min(
                max(duals[i] - gradient / hessian_diagonal[i], 0.0), settings.cost
            )
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[indices] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < settings.tolerance:
            break
    return weights, bias


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return n-grams and labels for documents sampled in hash order until `max_examples` or `max_ngrams` is reached."""

    @F.arrow_udf("binary")
    def serialize_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [ngrams.tobytes() for ngrams in extract_ngram_features(texts)], pa.binary()
        )

    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .withColumn("draw", F.xxhash64(F.lit(settings.seed), "doc_id"))
        .orderBy("draw")
        .limit(settings.max_examples)
    )
    grouped_texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
    )
    examples = materialize_to_parquet(
        grouped_texts.agg(serialize_ngrams(F.min("text")).alias("ngrams")),
        "quality-examples",
    )
    lengths, last_hash, total_ngrams = {}, None, 0
    for last_hash, label, n_bytes in sorted(
        examples.select("draw", "label", F.octet_length("ngrams")).collect()
    ):
        lengths[last_hash, label] = n_bytes // 4
        total_ngrams += n_bytes // 4
        if total_ngrams >= settings.max_ngrams:
            break
    ngrams = dict(zip(lengths, _allocate_mmap_arrays(list(lengths.values()), np.int32)))
    for sample_hash, label, ngram_bytes in examples.filter(
        F.col("draw") <= F.lit(last_hash)
    ).toLocalIterator():
        ngrams[sample_hash, label][:] = np.frombuffer(ngram_bytes, np.int32)
    return list(ngrams.values()), np.array([label == 1 for _, label in ngrams], bool)


def _allocate_mmap_arrays(
    lengths: list[int], dtype: np.dtype | type
) -> list[np.ndarray]:
    """Allocate zeroed arrays in one anonymous mmap. Unlike freed heap memory, it is returned to the OS after training."""
    offsets = lengths_to_offsets(lengths).tolist()
    values = np.frombuffer(
        mmap.mmap(-1, max(offsets[-1], 1) * np.dtype(dtype).itemsize), dtype
    )
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def _shape_hashes(words: Words) -> np.ndarray:
    shapes = words.vocabulary
    for pattern, replacement in SHAPE_REPLACEMENTS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.text_numbers(), prepend=-1) == 0
    )
    return mix64(hash_strings(shapes))[words.codes] + is_repeat


def _split_for_calibration(is_good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return training and calibration indices. If a class is too small to split, use all examples for both."""
    holdout = [
        np.flatnonzero(is_good == label)[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
        for label in (False, True)
    ]
    all_indices = np.arange(len(is_good))
    if not all(map(len, holdout)):
        return all_indices, all_indices
    return np.setdiff1d(all_indices, np.concatenate(holdout)), np.concatenate(holdout)


def _scale_features(ngrams: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return a text's scaled features, L2-normalised so that margins are comparable across text lengths."""
    values = ratios[ngrams]
    return values / (np.sqrt(values @ values) or 1)


def _compute_margins(
    examples: Iterable[np.ndarray], ratios: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    return (
        np.array(
            [weights[ngrams] @ _scale_features(ngrams, ratios) for ngrams in examples],
            np.float64,
        )
        + bias
    )


def _fit_sigmoid(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Label smoothing keeps the slope finite on separable classes."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predictions = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (predictions * (1 - predictions)) @ inputs + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (predictions - targets))
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
