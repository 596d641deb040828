"""Word-level toxic span detection with a conditional random field (CRF).

Each word's features include the word itself, its prefixes and its suffix, so unseen forms of an
insult are recognised by their stem. The CRF marginals determine the offsets of toxic spans. Two
logistic regression models score each document: one on the mean marginal over all words, the other
on the maximum sum of marginals in any 100-word window. The document gets the higher score, so a
toxic passage cannot be diluted by any amount of clean text.

The CRF is trained on word-level labels. When only document-level labels are available, a word is
labelled toxic if it occurs in a toxic document and has a feature that is far more frequent in toxic
documents than in clean ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.llm.arrays import (
    run_start_mask,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
)
from sortyard.llm.crf import ChainCrf
from sortyard.llm.frames import Columns, apply_text_udf, ensure_parallelism
from sortyard.llm.texts import Texts, Words, tokenize_lowercase
from sortyard.llm.training import SampleLimits, draw_labelled_sample, minimize

SAMPLE_LIMITS = SampleLimits(documents=4000, text_bytes=6 << 20)

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
_PREFIX_BYTES = (3, 4, 5, 6, 7, 8, 10)
_SUFFIX_BYTES = 4
_FEATURE_BITS = 21

# A feature is a toxicity cue if its frequency ratio (toxic to clean documents) and its
# log-likelihood ratio against chance both reach these thresholds.
_CUE_RATIO = 6.0
_CUE_EVIDENCE = 9.0

# Ignore marginals below this threshold so that many harmless words cannot add up to a high score.
_NEGLIGIBLE_THRESHOLD = 0.05
_PASSAGE_WORDS = 100

_REGULARIZATION = 0.3
_MAX_ITERATIONS = 40
_SCORE_REGULARIZATION = 0.1
_PREDICTION_SCHEMA = (
    "toxicity double, spans array<struct<start: int, end: int, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF over a fixed-size hashed feature space, plus the weights used to score documents."""

    crf: ChainCrf
    score_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SAMPLE_LIMITS,
    ) -> ToxicityModel:
        """Train on document-level ``labels`` with columns ``doc_id`` and ``label`` (1 for toxic).

        The training sample is capped by ``limits``, split evenly between the classes. Rows with a
        null ID, text or label are ignored. A model trained without toxic words flags nothing.
        """
        texts, doc_labels, _ = draw_labelled_sample(
            documents, labels, limits, balanced=True
        )
        words = tokenize_lowercase(texts, _WORD_CHARACTERS)
        return cls._fit_words(words, _infer_word_labels(words, doc_labels), doc_labels)

    @classmethod
    def fit_spans(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SAMPLE_LIMITS,
    ) -> ToxicityModel:
        """Like ``fit``, but ``labels`` has ``doc_id`` and ``spans`` (empty for a clean text).

        Each span has ``start`` and ``end`` character offsets. Words starting inside it are toxic.
        """
        labels = labels.withColumn("label", F.array_size("spans") > 0)
        texts, doc_labels, details = draw_labelled_sample(
            documents, labels, limits, "spans", balanced=True
        )
        words = tokenize_lowercase(texts, _WORD_CHARACTERS)
        starts = texts.characters_before(words.spans.starts)
        word_labels = np.zeros(len(starts), bool)
        offsets = words.spans.offsets
        for doc_slice, spans in zip(
            map(slice, offsets, offsets[1:]), details["spans"].to_pylist()
        ):
            for span in spans:
                word_labels[doc_slice] |= (span["start"] <= starts[doc_slice]) & (
                    starts[doc_slice] < span["end"]
                )
        return cls._fit_words(words, word_labels, doc_labels)

    @classmethod
    def _fit_words(
        cls, words: Words, word_labels: np.ndarray, doc_labels: np.ndarray
    ) -> ToxicityModel:
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        if not word_labels.any():
            return cls(ChainCrf(weights - 1, np.zeros(3)), np.array([[-np.inf, 0]] * 2))
        active_ids, features = _WordFeatures.of(words).compacted()
        is_doc_start = run_start_mask(words.spans.owners)
        crf = ChainCrf.fit(
            features, is_doc_start, word_labels, _REGULARIZATION, _MAX_ITERATIONS
        )
        weights[active_ids] = crf.weights
        doc_features = _build_logistic_features(
            words, crf.marginals(features, is_doc_start)
        )
        score_weights = np.array(
            [_fit_logistic(inputs, doc_labels) for inputs in doc_features]
        )
        return cls(ChainCrf(weights, crf.moves), score_weights)

    def tag(self, documents: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score in [0, 1] and the ``spans`` of words with a marginal above 0.5.

        Each span has character offsets and the maximum ``probability`` of its words. Null texts
        and texts without words score 0. Rows are tagged independently on their full ``text``, with
        no truncation or deduplication. Existing output columns are overwritten, and empty input
        produces empty output.
        """
        return ensure_parallelism(documents).withColumns(
            apply_text_udf(documents.sparkSession, self.judge, _PREDICTION_SCHEMA)
        )

    def judge(self, texts: Texts) -> Columns:
        words = tokenize_lowercase(texts, _WORD_CHARACTERS)
        doc_indices = words.spans.owners
        marginals = self.crf.marginals(
            _WordFeatures.of(words), run_start_mask(doc_indices)
        ).round(9)
        log_odds = (
            _build_logistic_features(words, marginals) * self.score_weights[:, None]
        ).sum(axis=2)
        scores = _sigmoid(log_odds.max(axis=0))
        is_toxic = marginals > 0.5
        run_starts = np.flatnonzero(run_start_mask(doc_indices, is_toxic))
        run_ends = np.append(run_starts, len(doc_indices))[1:] - 1
        is_toxic_run = is_toxic[run_starts]
        spans = texts.spans(
            words.spans.starts[run_starts[is_toxic_run]],
            words.spans.ends[run_ends[is_toxic_run]],
        )
        return {
            "toxicity": scores.round(9) * (np.diff(words.spans.offsets) > 0),
            "spans": to_list_array(
                spans.offsets,
                start=texts.characters_before(spans.starts),
                end=texts.characters_before(spans.ends),
                probability=np.maximum.reduceat(marginals, run_starts)[is_toxic_run],
            ),
        }


@dataclass(frozen=True)
class _WordFeatures:
    """Feature IDs per vocabulary entry (``numbers``) and the vocabulary ID per token (``words``)."""

    numbers: np.ndarray
    words: np.ndarray
    size: int

    @classmethod
    def of(cls, words: Words) -> _WordFeatures:
        vocabulary = words.vocabulary
        starts, ends = vocabulary.starts, vocabulary.ends
        lengths = np.minimum(ends - starts, 20)
        hashes = [
            np.zeros(len(vocabulary), np.uint64),
            splitmix64(lengths),
            vocabulary.hashes(starts, ends),
            vocabulary.hashes(np.maximum(starts, ends - _SUFFIX_BYTES), ends),
        ]
        for size in _PREFIX_BYTES:
            # The trailing separator distinguishes a short word from the prefix of a longer one.
            hashes.append(
                vocabulary.hashes(starts, np.minimum(starts + size, ends + 1))
            )
        feature_ids = [
            splitmix64(values + salt) >> (64 - _FEATURE_BITS)
            for salt, values in enumerate(hashes)
        ]
        return cls(np.array(feature_ids, np.int32), words.ids, 1 << _FEATURE_BITS)

    def compacted(self) -> tuple[np.ndarray, _WordFeatures]:
        """Return the active feature IDs and a copy of the features reindexed to contiguous IDs."""
        active_ids, compact_ids = np.unique(self.numbers, return_inverse=True)
        return active_ids, _WordFeatures(
            compact_ids.reshape(self.numbers.shape), self.words, len(active_ids)
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return weights.take(self.numbers).sum(axis=0, dtype=float).take(self.words)

    def totals(self, values: np.ndarray) -> np.ndarray:
        word_totals = np.bincount(self.words, values, self.numbers.shape[1])
        return np.bincount(
            self.numbers.ravel(), np.tile(word_totals, len(self.numbers)), self.size
        )


def _infer_word_labels(words: Words, doc_labels: np.ndarray) -> np.ndarray:
    """Infer word-level toxicity labels from document-level labels.

    Occurrences of a word are deduplicated by document and by pair of neighbouring words, so
    repetition and near-duplicates of one toxic text do not inflate its counts.
    """
    features = _WordFeatures.of(words)
    doc_indices = words.spans.owners
    neighbours = np.roll(words.ids, 1), np.roll(words.ids, -1)
    dedup_mask = _is_first_occurrence(doc_indices, words.ids) & _is_first_occurrence(
        words.ids, *neighbours
    )
    in_toxic_doc = doc_labels[doc_indices]
    toxic_counts, clean_counts = (
        features.totals(dedup_mask & mask) for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    prior = (np.count_nonzero(dedup_mask & in_toxic_doc) + 1) / (
        np.count_nonzero(dedup_mask) + 2
    )
    is_cue = toxic_counts * (1 - prior) >= _CUE_RATIO * prior * (clean_counts + 0.5)
    positives = toxic_counts[is_cue]
    negatives = clean_counts[is_cue]
    rate = positives / (positives + negatives + 1e-9)
    log_likelihood_ratio = positives * np.log(rate / prior) + negatives * np.log(
        (1 - rate) / (1 - prior)
    )
    is_cue[is_cue] = log_likelihood_ratio >= _CUE_EVIDENCE
    return in_toxic_doc & is_cue[features.numbers].any(axis=0)[words.ids]


def _is_first_occurrence(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first occurrence of each distinct row."""
    return ~pd.DataFrame(dict(enumerate(columns))).duplicated().to_numpy()


def _build_logistic_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build the inputs of both logistic models: an intercept and one log-scaled feature per text.

    The features are the expected toxic word counts of the average and the most toxic passage.
    """
    offsets = words.spans.offsets
    candidates = np.flatnonzero(marginals >= _NEGLIGIBLE_THRESHOLD)
    word_counts = np.diff(offsets)
    doc_indices = words.spans.owners[candidates]
    toxic_fraction = np.bincount(
        doc_indices, marginals[candidates], len(word_counts)
    ) / np.maximum(word_counts, 1)
    # Integer prefix sums are exact, so a score does not depend on the other texts in the block.
    prefix_sums = lengths_to_offsets(
        np.rint(marginals[candidates] * 1e9).astype(np.int64)
    )
    window_ends = np.searchsorted(
        candidates, np.minimum(candidates + _PASSAGE_WORDS, offsets[doc_indices + 1])
    )
    max_window_sums = np.zeros(len(word_counts))
    np.maximum.at(
        max_window_sums,
        doc_indices,
        (prefix_sums[window_ends] - prefix_sums[:-1]) / 1e9,
    )
    features = np.log1p(toxic_fraction * _PASSAGE_WORDS), np.log(max_window_sums + 0.25)
    return np.array(
        [np.column_stack([np.ones(len(word_counts)), feature]) for feature in features]
    )


def _fit_logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ weights
        loss = np.logaddexp(0, logits).sum() - logits[labels].sum()
        gradient = (_sigmoid(logits) - labels) @ inputs
        return (
            loss + _SCORE_REGULARIZATION / 2 * weights @ weights,
            gradient + _SCORE_REGULARIZATION * weights,
        )

    return minimize(objective, np.zeros(inputs.shape[1]), _MAX_ITERATIONS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
