"""Rank documents with a Bradley-Terry model and filter them at a corpus-wide quantile.

A document's strength is a linear function of its features. Document A is preferred
to document B with probability ``sigmoid(strength_a - strength_b)``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    lit,
    xxhash64,
)

from earlyrisk.llm.batches import Columns, to_valid_utf8, with_computed_columns
from earlyrisk.llm.logistic import PlattCalibrator, fit_logistic, sample_labelled_docs
from earlyrisk.llm.ragged import RaggedArray
from earlyrisk.llm.text_statistics import SYMBOLS, TextStatistics
from earlyrisk.operators.quantiles import quantile, compute_cumulative_counts

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    string.punctuation,
    SYMBOLS,
    " ",
    "\n",
    *string.punctuation,
]
# Lower bound on the scale, so that normalisation does not amplify noise in near-constant features.
_MIN_FEATURE_SCALE = 0.05


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Compute length, character frequency and repetition features for each text."""
    statistics = TextStatistics(texts)
    n_words = np.maximum(statistics.n_words, 1)
    n_chars = np.maximum(statistics.n_chars, 1)
    class_counts = [
        *map(statistics.count_of, _CHARACTER_CLASSES),
        statistics.non_ascii_chars(),
    ]
    return np.column_stack(
        [
            np.log1p(statistics.n_words),
            1 / np.sqrt(n_words),
            np.log1p(statistics.word_chars / n_words),
            *[np.sqrt(count / n_chars) for count in class_counts],
            *[statistics.repeated_words(window) / n_words for window in (1, 2, 3)],
            statistics.stuttered_words() / n_words,
            statistics.duplicate_lines() / (statistics.count_of("\n") + 1),
        ]
    )


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column computed from the full ``text``. Null text is treated as empty."""

    def featurise(texts: pa.Array) -> Columns:
        features = _extract_features(texts).astype(np.float32)
        return {
            "features": RaggedArray.of_sizes(
                features.ravel(), [features.shape[1]] * len(features)
            ).lists
        }

    return with_computed_columns(
        docs, to_valid_utf8(), featurise, "features array<float>"
    )


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with a calibrator that maps strength to the probability of label 1."""

    weights: list[float]
    calibration: PlattCalibrator

    def strength(self) -> Column:
        return sum(
            (
                col("features")[index] * weight
                for index, weight in enumerate(self.weights)
            ),
            lit(0.0),
        )


def sample_preference_pairs(
    labels: np.ndarray, pairs_per_example: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the winners (label 1) and losers (label 0) of randomly sampled pairs.

    Each majority-class row appears in ``pairs_per_example`` pairs. Minority-class rows are used about equally often.
    """
    class_indices = [np.flatnonzero(labels == label) for label in (1, 0)]
    size = max(map(len, class_indices)) if all(map(len, class_indices)) else 0
    rng = np.random.default_rng(seed)
    winners, losers = (
        [np.resize(rng.permutation(rows), size) for _ in range(pairs_per_example)]
        for rows in class_indices
    )
    return np.concatenate(winners), np.concatenate(losers)


def fit_pairwise_weights(
    winner_features: np.ndarray, loser_features: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimise the logistic loss on the differences between winner and loser features."""
    differences = winner_features - loser_features
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), _MIN_FEATURE_SCALE)
    return fit_logistic(differences / scale, np.ones(len(differences)), penalty) / scale


def fit_ranker(
    features_df: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    pairs_per_example: int = 8,
    penalty: float = 1e-3,
    seed: int = 42,
) -> Ranker:
    """Fit a ranker that prefers ``quality`` 1 to 0, using at most ``max_examples`` labelled documents.

    If either class is missing, no pairs can be formed and all documents get the same strength.
    """
    sample = _collect_training_examples(
        features_df, sample_labelled_docs(features_df, labels, max_examples)
    )
    quality = sample["quality"].to_numpy()
    winners, losers = sample_preference_pairs(quality, pairs_per_example, seed)
    if not len(winners):
        return Ranker([], PlattCalibrator.fit(np.zeros(len(quality)), quality))
    features = np.stack(sample["features"].to_numpy()).astype(np.float64)
    weights = fit_pairwise_weights(features[winners], features[losers], penalty)
    return Ranker(weights.tolist(), PlattCalibrator.fit(features @ weights, quality))


def fit_ranker_on_pairs(
    features_df: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` (``winner``, ``loser``) preference pairs of document ids.

    Pairs with a null or unknown id are ignored. Preferences do not reveal the fraction of low-quality
    documents, so pass ``drop_fraction`` to ``rank_documents``; otherwise it will be 0.5.
    """
    sampled_pairs = (
        pairs.select("winner", "loser")
        .dropna()
        .orderBy(xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    doc_ids = sampled_pairs.select(
        explode(array("winner", "loser")).alias("doc_id")
    ).distinct()
    sample = _collect_training_examples(features_df, doc_ids)
    features = dict(zip(sample["doc_id"].to_pylist(), sample["features"].to_numpy()))
    feature_pairs = [
        (features[a], features[b])
        for a, b in sampled_pairs.collect()
        if a in features and b in features
    ]
    weights = (
        fit_pairwise_weights(
            *np.array(feature_pairs, np.float64).swapaxes(0, 1), penalty
        ).tolist()
        if feature_pairs
        else []
    )
    return Ranker(weights, PlattCalibrator(0.0, 0.0))


def _collect_training_examples(
    features_df: DataFrame, bounded_sample: DataFrame
) -> pa.Table:
    """Join the sample to its ``features`` on ``doc_id`` and collect it. Duplicate ids use the minimum feature array."""
    examples = features_df.select("doc_id", "features").join(
        broadcast(bounded_sample), "doc_id"
    )
    deduplicated = examples.groupBy(bounded_sample.columns).agg(
        F.min("features").alias("features")
    )
    return deduplicated.toArrow().sort_by("doc_id")


def rank_documents(
    features_df: DataFrame,
    ranker: Ranker,
    drop_fraction: float | None = None,
    score_at_cut: float = 0.5,
) -> DataFrame:
    """Add ``strength``, a ``score`` between 0 and 1, and a ``kept`` flag to each row.

    The cutoff is the exact ``drop_fraction`` quantile of strength over all rows,
    including duplicates. ``drop_fraction`` defaults to the fraction of low-quality
    documents predicted by the ranker. ``score`` is the probability of being preferred
    to a fixed reference, chosen so that a row at the cutoff scores ``score_at_cut``.
    Rows tied with the cutoff are kept. Other columns are preserved, and empty input
    gives empty output. ``features_df`` is scanned up to three times, so materialize it first.
    """
    ranked = features_df.withColumn("strength", ranker.strength())
    strengths = ranked.select(
        col("strength").alias("value"), lit("corpus").alias("scope")
    )
    if drop_fraction is None:
        low_quality_prob = 1 / (
            1
            + exp(
                col("value") * ranker.calibration.slope + ranker.calibration.intercept
            )
        )
        drop_fraction = round(strengths.agg(avg(low_quality_prob)).first()[0] or 0.0, 6)
    cutoff = (
        compute_cumulative_counts(strengths, ["scope"])
        .agg(quantile(float(drop_fraction)))
        .first()[0]
        or 0.0
    )

    score = score_at_cut / (
        score_at_cut + (1 - score_at_cut) * exp(cutoff - col("strength"))
    )
    return ranked.withColumns({"score": score, "kept": score >= score_at_cut})
