"""A quality classifier: logistic regression on hashed word n-grams, fitted by FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses a per-feature learning rate and keeps a
weight at exactly 0 until its accumulated gradient exceeds the L1 penalty. The model is therefore
sparse, and scoring is a sparse dot product.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from panelcast.llm.arrays import run_start_mask
from panelcast.llm.labelled import (
    LabelledSample,
    SampleLimits,
    SparseRows,
    draw_sample,
    sigmoid,
)
from panelcast.llm.tasks import make_text_udf
from panelcast.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    WordRule,
    hash_terms,
    ngram_hashes,
)

# Case and symbol sequences are strong quality signals, so both are preserved.
WORDS_AND_SYMBOLS = WordRule(WHITE_SPACE, symbols=NOT_ALPHANUMERIC, lower=False)
# Sentinel hash for a repeated word. Words never contain spaces, so no real word is this term.
(DITTO,) = hash_terms([b"same again"])


@dataclass(frozen=True)
class QualitySettings:
    """Feature hashing (up to ``max_n``-grams in ``2 ** bits`` buckets) and optimiser settings."""

    max_n: int = 2
    bits: int = 20
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.3
    l2: float = 0.01
    epochs: int = 3
    sample: SampleLimits = SampleLimits()


def _extract_features(
    texts: pa.Array, settings: QualitySettings
) -> tuple[SparseRows, np.ndarray]:
    """Return hashed n-grams and the square roots of their frequencies, giving rows unit L2 norm.

    A word that repeats the previous one is replaced by the ``DITTO`` sentinel, so what the model
    learns about repetition generalises to all words.
    """
    words = WORDS_AND_SYMBOLS.split(texts)
    is_run_start = np.append(run_start_mask(words.ids), True)
    is_run_start[words.offsets] = True
    hashes = np.where(is_run_start[:-1], words.hashes(), DITTO)
    ngrams = [
        ngram_hashes(hashes, words.offsets, n) for n in range(1, settings.max_n + 1)
    ]
    features = SparseRows.of(ngrams, settings.bits)
    frequencies = features.counts / features.row_sums(features.counts)[features.rows]
    return features, np.sqrt(frequencies, dtype=np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the intercept and at most ``2 ** bits`` non-zero weights."""

    settings: QualitySettings
    intercept: float
    slots: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text, taken as a whole, is of good quality."""
        features, values = _extract_features(texts, self.settings)
        dense_weights = np.zeros(1 << self.settings.bits, np.float32)
        dense_weights[self.slots] = self.weights
        return sigmoid(
            self.intercept + features.row_sums(dense_weights[features.slots] * values)
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column of scores from 0 to 1, computed only from the full, untruncated text.

        Null or empty text is scored by the intercept alone. Identical texts get identical scores.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            spark, lambda t: pa.array(broadcast_model.value.probabilities(t)), "double"
        )
        return score_udf(text)


def _build_examples(
    texts: pa.Array, settings: QualitySettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's feature indices and values, with a constant bias feature prepended."""
    features, values = _extract_features(texts, settings)
    starts = features.offsets[:-1]
    indices = np.insert(features.slots, starts, 1 << settings.bits)
    splits = (starts + np.arange(features.n_rows))[1:]
    return list(
        zip(np.split(indices, splits), np.split(np.insert(values, starts, 1), splits))
    )


def fit_ftrl(sample: LabelledSample, settings: QualitySettings) -> QualityModel:
    """Fit the model in ``epochs`` passes over the sample, updating after every example."""
    examples = [
        e
        for batch in sample.map(lambda texts: _build_examples(texts, settings))
        for e in batch
    ]
    adjusted_gradients = np.zeros((1 << settings.bits) + 1)
    gradient_norms = np.zeros_like(adjusted_gradients)

    def compute_weights(gradients: np.ndarray, norms: np.ndarray) -> np.ndarray:
        thresholded = np.clip(gradients, -settings.l1, settings.l1) - gradients
        return thresholded / ((settings.beta + norms) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for (indices, values), label in zip(examples, sample.labels, strict=True):
            gradients, norms = adjusted_gradients[indices], gradient_norms[indices]
            weights = compute_weights(gradients, norms)
            gradient = (sigmoid((weights * values).sum()) - label) * values
            new_norms = np.sqrt(norms**2 + gradient**2)
            proximal_term = (new_norms - norms) / settings.alpha * weights
            adjusted_gradients[indices], gradient_norms[indices] = (
                gradients + gradient - proximal_term,
                new_norms,
            )

    weights = compute_weights(adjusted_gradients, gradient_norms)
    nonzero_indices = np.flatnonzero(weights[:-1])
    return QualityModel(
        settings, float(weights[-1]), nonzero_indices, weights[nonzero_indices]
    )


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a label; 1 means good quality.

    ``settings.sample`` limits the training set. Null ids and labels are skipped, null text is
    treated as empty, duplicate labels are averaged and other columns are ignored. If there are no
    labelled documents, every text scores 0.5.
    """
    return fit_ftrl(draw_sample(documents, labels, label, settings.sample), settings)
