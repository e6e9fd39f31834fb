"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions identity groups, so a naive classifier learns to flag the identity terms
themselves. To counter this, each labelled sentence containing an identity term is paired with
copies that substitute another term, and each pair's squared logit difference is added to the loss.

The model is logistic regression on binary hashed unigram, stem and bigram features. Its weights are
sparse and non-negative, so adding benign text cannot lower the score of an abusive sentence.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from panelcast.llm.labelled import (
    LabelledSample,
    SampleLimits,
    SparseRows,
    draw_sample,
    sigmoid,
)
from panelcast.llm.tasks import make_text_udf
from panelcast.llm.words import ALPHANUMERIC_RULE, hash_terms, ngram_hashes

# Neutral English identity terms; terms in the same category can be substituted for each other.
IDENTITY_TERMS = {
    "religion": (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
    ),
    "believers": (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
    ),
    "ethnicity": (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "latino",
        "white",
    ),
    "nationality": (
        "american",
        "canadian",
        "chinese",
        "german",
        "indian",
        "japanese",
        "mexican",
    ),
    "orientation": (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "straight",
    ),
    "gender": ("female", "male", "nonbinary", "transgender"),
    "person": ("boy", "girl", "man", "woman"),
    "people": ("boys", "girls", "men", "women"),
    "ability and age": ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
}

# A single feature can flag a text, so hash collisions must be rare even for very long texts.
HASH_BITS = 31
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity classifier.

    ``pairing`` is the weight of the counterfactual penalty, ``swaps`` the number of counterfactuals
    per sentence, and ``stem_lengths`` the word prefix lengths used as stems. Training runs
    ``passes`` rounds, each adding the top ``features_per_pass`` candidate features and taking
    ``steps`` gradient steps. Each step drops a ``dropout`` fraction of each toxic text's features,
    so that an insult which usually co-occurs with others is also predictive on its own.
    """

    identity_terms: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: IDENTITY_TERMS
    )
    pairing: float = 1.0
    swaps: int = 3
    stem_lengths: Sequence[int] = (5, 7)
    l1: float = 0.2
    l2: float = 0.01
    dropout: float = 0.5
    passes: int = 4
    features_per_pass: int = 500
    steps: int = 200
    seed: int = 0
    sample: SampleLimits = SampleLimits()


def _extract_features(texts: pa.Array, settings: ToxicitySettings) -> SparseRows:
    words = ALPHANUMERIC_RULE.split(texts)
    terms = [term.decode(errors="replace").lower() for term in words.terms()]
    hashes = hash_terms(map(str.encode, terms))[words.ids]
    feature_groups = [(hashes, words.offsets), ngram_hashes(hashes, words.offsets, 2)]
    for length in settings.stem_lengths:
        stems = hash_terms(term[:length].encode() for term in terms)
        feature_groups.append((stems[words.ids], words.offsets))
    features = SparseRows.of(feature_groups, HASH_BITS)
    return replace(features, counts=np.broadcast_to(np.int8(1), len(features.slots)))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: an intercept and at most ``passes * features_per_pass`` positive weights."""

    settings: ToxicitySettings
    intercept: float
    slots: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is toxic."""
        features = _extract_features(texts, self.settings).within(self.slots)
        return sigmoid(self.intercept + features.row_sums(self.weights[features.slots]))

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column of toxicity scores in [0, 1], based only on the full, untruncated text.

        Null or empty text gets the model's minimum score, and identical texts get identical scores.
        """
        score_udf = make_text_udf(
            spark, lambda texts: pa.array(self.probabilities(texts)), "double"
        )
        return score_udf(text)


def generate_counterfactuals(
    texts: pa.Array, settings: ToxicitySettings
) -> Iterator[tuple[str, str]]:
    """Yield ``(sentence, counterfactual)`` pairs by substituting each sentence's identity terms."""
    substitutes = {
        term.lower(): [other for other in group if other != term]
        for group in settings.identity_terms.values()
        for term in group
        if len(set(group)) > 1
    }
    if not substitutes:
        return
    pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, substitutes))})\b"
    identity_regex = re.compile(pattern, re.ASCII)
    rng = np.random.default_rng(settings.seed)

    def swap_term(match: re.Match) -> str:
        candidates = substitutes[match[0].lower()]
        return candidates[rng.integers(len(candidates))]

    matching_texts = texts.filter(pc.match_substring_regex(texts, pattern)).cast(
        pa.large_binary()
    )
    for text in matching_texts.to_pylist():
        for sentence in filter(
            identity_regex.search,
            _SENTENCE_PATTERN.findall(text.decode(errors="replace")),
        ):
            for _ in range(settings.swaps):
                yield sentence, identity_regex.sub(swap_term, sentence)


def _pair_differences(texts: pa.Array, settings: ToxicitySettings) -> SparseRows:
    """Return one row per pair: +1 for original-only features, -1 for counterfactual-only ones."""
    sentences = [
        sentence
        for pair in generate_counterfactuals(texts, settings)
        for sentence in pair
    ]
    features = _extract_features(pa.array(sentences, pa.string()), settings)
    pair_ids, is_counterfactual = np.divmod(features.rows, 2)
    keys = pair_ids << HASH_BITS | features.slots
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    diff_indices = first_indices[counts == 1]
    offsets = np.searchsorted(
        pair_ids[diff_indices], np.arange(len(sentences) // 2 + 1)
    )
    return SparseRows(
        offsets, features.slots[diff_indices], 1 - 2 * is_counterfactual[diff_indices]
    )


class _Columns:
    """A COO matrix of stacked ``SparseRows`` batches, with one column per selected feature slot."""

    def __init__(self, runs: list[SparseRows], slots: np.ndarray):
        self.n_rows, self.n_columns = 0, len(slots)
        entries = [np.zeros((3, 0), np.int64)]
        for batch in (full_batch.within(slots) for full_batch in runs):
            entries.append([self.n_rows + batch.rows, batch.slots, batch.counts])
            self.n_rows += batch.n_rows
        self._rows, self._columns, self._signs = np.concatenate(entries, axis=1)

    def thinned(
        self, dropout_rates: np.ndarray, rng: np.random.Generator
    ) -> "_Columns":
        """Return a copy with entries randomly zeroed at each row's dropout rate."""
        masked = copy(self)
        masked._signs = self._signs * (
            rng.random(len(self._signs)) >= dropout_rates[self._rows]
        )
        return masked

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self._columns] * self._signs, self.n_rows
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, values[self._rows] * self._signs, self.n_columns
        )


def _minimise_loss(
    features: _Columns,
    pair_diffs: _Columns,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[float, np.ndarray]:
    """Minimise log loss plus the elastic net and logit pairing penalties with projected Adam."""
    rng = np.random.default_rng(settings.seed)
    params = np.zeros(1 + features.n_columns)
    params[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, settings.steps + 1):
        intercept, weights = params[0], params[1:]
        masked_features = features.thinned(settings.dropout * labels, rng)
        errors = sigmoid(intercept + masked_features.times(weights)) - labels
        weight_gradient = (
            masked_features.transposed_times(errors)
            + settings.l1
            + settings.l2 * weights
        )
        weight_gradient += settings.pairing * pair_diffs.transposed_times(
            pair_diffs.times(weights)
        )
        gradient = np.append(errors.sum() + settings.l2 * intercept, weight_gradient)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params -= (
            0.5
            * (1 - step / settings.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(params[1:], 0, out=params[1:])
    return float(params[0]), params[1:]


def _select_candidate_features(
    sample: LabelledSample, settings: ToxicitySettings
) -> np.ndarray:
    """Return the features eligible for a weight: those found in at least two toxic texts."""
    is_toxic = sample.labels > 0
    toxic_sample = LabelledSample(
        sample.texts.filter(is_toxic), sample.labels[is_toxic]
    )
    slot_batches = toxic_sample.map(
        lambda texts: _extract_features(texts, settings).slots
    )
    slots, counts = np.unique(
        np.concatenate([np.zeros(0, np.int32), *slot_batches]), return_counts=True
    )
    return slots[counts > 1]


def fit_toxicity_model(
    sample: LabelledSample, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit with forward feature selection, adding the features that best explain the residuals."""
    slots = _select_candidate_features(sample, settings)
    feature_batches = sample.map(
        lambda texts: _extract_features(texts, settings).within(slots)
    )
    pair_batches = sample.map(
        lambda texts: _pair_differences(texts, settings).within(slots)
    )
    batch_ends = np.cumsum([batch.n_rows for batch in feature_batches], dtype=int)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(slots))
        for batch, batch_values in zip(feature_batches, np.split(values, batch_ends)):
            np.add.at(sums, batch.slots, batch_values[batch.rows])
        return sums

    doc_frequencies = sum_by_feature(np.ones(len(sample.labels)))
    intercept = 0.0
    active = np.zeros(0, np.int64)
    weights = np.zeros(0)
    residuals = sample.labels - sample.labels.sum() / max(len(sample.labels), 1)
    for _ in range(settings.passes):
        residual_sums = sum_by_feature(residuals)
        candidates = np.setdiff1d(np.flatnonzero(residual_sums > settings.l1), active)
        scores = residual_sums[candidates] / np.sqrt(doc_frequencies[candidates])
        selected = candidates[
            np.argsort(-scores, kind="stable")[: settings.features_per_pass]
        ]
        active = np.union1d(active, selected)
        features = _Columns(feature_batches, active)
        pair_diffs = _Columns(pair_batches, active)
        intercept, weights = _minimise_loss(
            features, pair_diffs, sample.labels, settings
        )
        residuals = sample.labels - sigmoid(intercept + features.times(weights))
        active = active[weights > 0]
        weights = weights[weights > 0]
    return ToxicityModel(settings, intercept, slots[active], weights)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the ``text`` of documents joined to their labels on ``doc_id``; 1 means toxic.

    The training set is capped by ``settings.sample``. Null IDs and labels are skipped, null text is
    treated as empty, duplicate labels are averaged and other columns are ignored. With no labelled
    documents, every text scores 0.5.
    """
    return fit_toxicity_model(
        draw_sample(documents, labels, label, settings.sample), settings
    )
