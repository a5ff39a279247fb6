"""Text quality scoring with heuristic metrics and a classifier over hashed n-grams.

The classifier is a logistic regression on the relative frequencies of word and character n-grams.
Its margin is therefore computed by averaging looked-up weights, so scoring builds no feature vectors.
Platt scaling on a held-out set converts margins to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.batches import add_columns, utf8
from tillroll.llm.labelled import sample_labelled_documents
from tillroll.llm.logistic import SparseRows, calibrate, fit_logistic, sigmoid

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
FEATURE_BITS = 18

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# One in every N texts is held out of training and used to calibrate the probabilities.
_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed feature and an intercept, already scaled to calibrated log odds of high quality."""

    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add each full text's quality metrics, its ``probability`` of high quality, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in trigrams that occur more than once). A text fails the base rules if it has too
    few words or too many repeated ones, and is kept if it passes them and reaches ``min_probability``.

    Existing columns with these names are overwritten. A null or empty text gets 0 for every metric and fails.
    Only ``text`` is read, so duplicate rows get the same result. Empty input returns no rows.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> tuple:
        batch = _TokenizedBatch(texts)
        mean_weights = (
            arrays.sum_per_text(broadcast_weights.value[features], offsets)
            / np.maximum(np.diff(offsets), 1)
            for features, offsets in batch.ngrams()
        )
        return *batch.measures(), sigmoid(intercept + sum(mean_weights))

    schema = (
        "".join(f"{name} BIGINT, " for name in METRIC_COLUMNS) + "probability DOUBLE"
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    passed = ~base_failed & (F.col("probability") >= thresholds.min_probability)
    return add_columns(documents, schema, lambda: score_batch, utf8()).withColumns(
        {"base_failed": base_failed, "kept": passed}
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3_000,
    max_bytes: int = 8 << 20,
) -> QualityModel:
    """Train the classifier on ``labels`` (``doc_id``, ``quality``), where 1 means high quality.

    Spark extracts features from a ``sample_labelled_documents`` sample capped at ``max_rows`` and ``max_bytes``,
    which also bounds driver memory during training. Without labels, every probability is 0.5.
    """
    sample_df = sample_labelled_documents(
        documents, labels, "quality", max_rows, max_bytes
    )
    features_df = add_columns(
        sample_df,
        "features ARRAY<INT>, values ARRAY<FLOAT>",
        lambda: _extract_features,
        F.col("text"),
    )
    is_holdout = F.pmod("draw", F.lit(_CALIBRATION_MODULUS)) == 0

    def collect_examples(df: DataFrame) -> tuple[SparseRows, np.ndarray]:
        table = df.drop("text").toArrow().sort_by("draw")
        features, offsets = arrays.flatten_list_array(
            table["features"].combine_chunks()
        )
        values = table["values"].combine_chunks().flatten()
        return (
            SparseRows(features.to_numpy(), values.to_numpy(), offsets),
            table["label"].to_numpy(),
        )

    weights, intercept = fit_logistic(
        *collect_examples(features_df.filter(~is_holdout)), size=1 << FEATURE_BITS
    )
    holdout_features, holdout_labels = collect_examples(features_df.filter(is_holdout))
    slope, bias = calibrate(holdout_features.times(weights) + intercept, holdout_labels)
    return QualityModel((slope * weights).astype(np.float32), slope * intercept + bias)


def _extract_features(texts: pa.Array) -> tuple:
    """Return each text's distinct feature indices and their frequencies, normalised per n-gram type."""
    keys, frequencies = [], []
    for features, offsets in _TokenizedBatch(texts).ngrams():
        keys.append(
            arrays.repeat_per_value(np.arange(len(texts)) << FEATURE_BITS, offsets)
            | features
        )
        keys[-1], counts = np.unique(keys[-1], return_counts=True)
        frequencies.append(counts / np.diff(offsets)[keys[-1] >> FEATURE_BITS])
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    features = keys % (1 << FEATURE_BITS)
    values = np.bincount(inverse, np.concatenate(frequencies))
    return arrays.build_list_array(
        features.astype(np.int32), offsets
    ), arrays.build_list_array(values.astype(np.float32), offsets)


class _TokenizedBatch:
    """A batch of texts, tokenized and hashed once for both metrics and feature extraction."""

    def __init__(self, texts: pa.Array):
        self._texts = texts.to_pylist()
        self._words = arrays.split_words(*arrays.flatten_binary_array(texts))
        self._hashes = self._words.hashes()
        decoded = [text.decode(errors="replace") for text in self._texts]
        self._characters = np.frombuffer(
            "".join(decoded).encode("utf-32-le"), np.uint32
        )
        self._character_bounds = arrays.sizes_to_offsets(list(map(len, decoded)))

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram type, yield the feature index at every position and the per-text offsets."""
        yield from _hash_ngrams(
            self._hashes.astype(np.uint32), self._words.bounds, WORD_NGRAMS
        )
        yield from _hash_ngrams(
            self._characters, self._character_bounds, CHARACTER_NGRAMS
        )

    def measures(self) -> tuple:
        starts, offsets = arrays.sliding_windows(self._words.bounds, _REPEAT_WINDOW)
        window_ids, _ = arrays.factorize_per_text(
            arrays.rabin_karp(self._hashes, starts, starts + _REPEAT_WINDOW), offsets
        )
        repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
        is_repeated = arrays.intervals_to_mask(
            repeat_starts, repeat_starts + _REPEAT_WINDOW, len(self._hashes)
        )
        return (
            np.diff(self._words.bounds),
            arrays.sum_per_text(
                ~arrays.is_space(self._characters), self._character_bounds
            ),
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in self._texts],
            [_count_repeated_lines(text) for text in self._texts],
            arrays.sum_per_text(is_repeated, self._words.bounds),
        )


def _hash_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, sizes: tuple
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed n-grams of each size. Trailing n-grams are zero-padded so that none crosses a text boundary."""
    last_positions = offsets[1:][np.diff(offsets) > 0] - 1
    hashes = np.zeros(len(symbols), np.uint32)
    for size in range(1, max(sizes) + 1):
        hashes = (hashes + symbols) * np.uint32(0x9E3779B1)
        if size in sizes:
            yield (hashes >> 32 - FEATURE_BITS).astype(np.int64), offsets
        symbols = np.roll(symbols, -1)
        symbols[last_positions] = 0


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
