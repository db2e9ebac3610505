"""Filter documents with heuristic rules and a calibrated logistic regression on hashed n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from earlyrisk.llm.batches import Columns, to_valid_utf8, with_computed_columns
from earlyrisk.llm.logistic import PlattCalibrator, fit_logistic, sample_labelled_docs
from earlyrisk.llm.ragged import RaggedArray
from earlyrisk.llm.text_statistics import SYMBOLS, TextStatistics

WORD_NGRAMS, CHARACTER_NGRAMS = 2, 3
CALIBRATION_FOLDS = 3

# Fibonacci hashing: an odd multiplier near 2**32 / golden ratio distributes products evenly over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_pct: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """Calibrated linear model with ``2 ** bucket_bits`` hash buckets each for word and character n-grams."""

    bucket_bits: int
    weights: np.ndarray
    calibration: PlattCalibrator

    def probabilities(self, statistics: TextStatistics) -> np.ndarray:
        margins = [
            (features * self.weights).sum()
            for features in ngram_features(statistics, self.bucket_bits)
        ]
        return self.calibration.probabilities(np.array(margins, np.float64))


def ngram_features(
    statistics: TextStatistics, bucket_bits: int
) -> Iterator[np.ndarray]:
    """Yield the square roots of the relative frequencies of each text's hashed word and character n-grams."""
    words = RaggedArray(
        statistics.words.hashes().astype(np.uint32), statistics.words.codes.offsets
    )
    for word_hashes, text in zip(words, statistics.texts.to_pylist()):
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ngram_inputs = [(word_hashes, WORD_NGRAMS), (code_points, CHARACTER_NGRAMS)]
        yield np.sqrt(
            np.concatenate(
                [
                    _bucket_frequencies(tokens, max_n, bucket_bits)
                    for tokens, max_n in ngram_inputs
                ]
            )
        )


def _bucket_frequencies(tokens: np.ndarray, max_n: int, bucket_bits: int) -> np.ndarray:
    hashes = [tokens * _HASH_MULTIPLIER]
    for shift in range(1, max_n):
        hashes.append((hashes[-1][:-1] ^ tokens[shift:]) * _HASH_MULTIPLIER)
    buckets = np.concatenate(hashes) >> (32 - bucket_bits)
    return np.bincount(buckets, minlength=2**bucket_bits).astype(np.float32) / max(
        len(buckets), 1
    )


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    bucket_bits: int = 12,
    penalty: float = 1e-4,
) -> NgramModel:
    """Fit a classifier for ``labels.quality`` on the full text of at most ``max_examples`` labelled documents.

    Executors reduce each example to ``2 ** (bucket_bits + 1)`` features, which bounds
    the data collected to the driver. The per-fold models are averaged and then
    calibrated on their out-of-fold predictions. If either class is missing, every
    text gets the smoothed positive rate, which is 0.5 when there are no labels.
    """

    def featurise(texts: pa.Array) -> Columns:
        features = ngram_features(TextStatistics(texts), bucket_bits)
        return {"features": [zlib.compress(row, 1) for row in features]}

    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sample_labelled_docs(docs, labels, max_examples)), "doc_id"
    )
    examples = labelled_docs.groupBy("doc_id", "quality").agg(
        F.min(to_valid_utf8()).alias("text")
    )
    sample = (
        with_computed_columns(examples, col("text"), featurise, "features binary")
        .drop("text")
        .toArrow()
    )
    sample = sample.sort_by([("quality", "ascending"), ("doc_id", "ascending")])

    def decompress_features(mask: np.ndarray) -> np.ndarray:
        rows = (
            np.frombuffer(zlib.decompress(row.as_py()), np.float32)
            for row in sample["features"].filter(mask)
        )
        return np.fromiter(rows, (np.float32, 2 ** (bucket_bits + 1)), mask.sum())

    quality = sample["quality"].to_numpy()
    folds = np.arange(len(quality)) % CALIBRATION_FOLDS
    margins = np.zeros(len(quality))
    models = []
    for fold in range(CALIBRATION_FOLDS):
        held_out = folds == fold
        models.append(
            fit_logistic(
                decompress_features(~held_out), quality[~held_out], penalty
            ).astype(np.float32)
        )
        margins[held_out] = decompress_features(held_out) @ models[-1]
    return NgramModel(
        bucket_bits, np.mean(models, axis=0), PlattCalibrator.fit(margins, quality)
    )


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag computed from the full ``text``, without a shuffle.

    ``n_words`` counts tokens separated by ASCII whitespace, and ``word_chars``
    counts their code points. ``n_symbols`` counts characters in ``SYMBOLS``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in trigrams that occur more than once in the
    text. ``base_failed`` flags too few words or too much repetition. A row is
    ``kept`` if it passes these rules and the model's ``probability`` meets the threshold.

    Null text is treated as empty and fails. Rows are evaluated independently, regardless
    of id. Other columns are preserved, and empty input gives empty output.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        statistics = TextStatistics(texts)
        n_words = statistics.n_words
        n_repeat_words = statistics.repeated_words(3)
        base_failed = (n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeat_pct * n_words
        )
        probability = model.probabilities(statistics)
        return {
            "n_words": n_words,
            "word_chars": statistics.word_chars,
            "n_symbols": statistics.count_of(SYMBOLS),
            "n_dup_lines": statistics.duplicate_lines(),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= thresholds.min_probability),
            "probability": probability,
        }

    return with_computed_columns(docs, to_valid_utf8(), evaluate_batch, _VERDICT_SCHEMA)
