"""Quality classifier that labels each line good or bad with a conditional random field (CRF).

A line's features are its character class distribution, length and repetition, plus the same
metrics for the previous and next lines. All features are language-independent. A document's
quality is the length-weighted mean probability that its lines are good.

Training only needs document-level labels. Lines inherit their document's label, and each training
chain concatenates a few documents so that the model also sees transitions between labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sortyard.llm.arrays import run_start_mask, to_list_array, splitmix64
from sortyard.llm.crf import ChainCrf
from sortyard.llm.frames import Columns, apply_text_udf, ensure_parallelism
from sortyard.llm.texts import SEPARATOR, Spans, Texts, character_kinds
from sortyard.llm.training import SampleLimits, draw_labelled_sample

SAMPLE_LIMITS = SampleLimits(documents=4000, text_bytes=6 << 20)

_PUNCTUATION = r"[,;:'\"()\p{Pd}\p{Pi}\p{Pf}]"
# Character classes, numbered from 1. Everything else, such as markup and emoji, is class 0.
_CHARACTER_CLASSES = (
    r"[\p{L}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    _PUNCTUATION,
    r"\p{STerm}",
    r"\s",
)
_UPPER, _SENTENCE_END, _SPACE = 2, 5, 6

_NUM_BINS = 16
_DOCUMENTS_PER_CHAIN = 3
_REGULARIZATION = 2.0
_MAX_ITERATIONS = 80
_PREDICTION_SCHEMA = (
    "quality double, lines array<struct<start: int, end: int, good: double>>"
)


@dataclass(frozen=True)
class QualityModel:
    """Line-level document quality model with a fixed size of a few hundred parameters."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SAMPLE_LIMITS,
    ) -> QualityModel:
        """Train on a sample of the labelled documents, bounded by ``limits``.

        ``labels`` has the columns ``doc_id`` and ``label`` (1 for good). Rows with a null id, text
        or label are ignored. If no rows remain, the model predicts 0.5 for every line.
        """
        texts, is_good, _ = draw_labelled_sample(documents, labels, limits)
        lines, metrics = _compute_line_metrics(texts)
        is_first = run_start_mask(lines.owners // _DOCUMENTS_PER_CHAIN)
        features = _LineFeatures(metrics, is_first)
        return cls(
            ChainCrf.fit(
                features,
                is_first,
                is_good[lines.owners],
                _REGULARIZATION,
                _MAX_ITERATIONS,
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``quality`` (0 to 1) and ``lines`` (character offsets and ``good`` probability).

        Blank lines are skipped, so a null, empty or blank text has no lines and quality 0. Each
        row is scored independently on its full ``text``, regardless of length or duplicates.
        Existing columns with the output names are replaced. Empty input gives empty output.
        """
        return ensure_parallelism(documents).withColumns(
            apply_text_udf(documents.sparkSession, self.judge, _PREDICTION_SCHEMA)
        )

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose quality is at least ``threshold``, leaving the columns unchanged."""
        quality = apply_text_udf(documents.sparkSession, self.judge, "quality double")[
            "quality"
        ]
        return documents.where(quality >= threshold)

    def judge(self, texts: Texts) -> Columns:
        lines, metrics = _compute_line_metrics(texts)
        text_indices = lines.owners
        is_first = run_start_mask(text_indices)
        good_probs = self.crf.marginals(
            _LineFeatures(metrics, is_first), is_first
        ).round(9)
        start = texts.characters_before(lines.starts)
        end = texts.characters_before(lines.ends)
        total_length = np.bincount(text_indices, end - start, len(texts))
        weighted_sum = np.bincount(text_indices, good_probs * (end - start), len(texts))
        return {
            "quality": weighted_sum / np.maximum(total_length, 1),
            "lines": to_list_array(
                lines.offsets, start=start, end=end, good=good_probs
            ),
        }


class _LineFeatures:
    """Binned, thermometer-encoded metrics for each line and its two neighbours."""

    def __init__(self, metrics: list[np.ndarray], first: np.ndarray) -> None:
        # The square root gives small ratios finer bins. Bin 0 marks a missing neighbour.
        bins = (
            1 + np.sqrt(np.minimum(metric, 1)) * (_NUM_BINS - 2) for metric in metrics
        )
        current_bins = np.array([metric_bins.astype(np.uint8) for metric_bins in bins])
        previous_bins = np.roll(current_bins, 1, axis=1) * ~first
        next_bins = np.roll(current_bins * ~first, -1, axis=1)
        self._levels = np.concatenate([current_bins, previous_bins, next_bins])
        self.size = len(self._levels) * _NUM_BINS

    def scores(self, weights: np.ndarray) -> np.ndarray:
        cumulative_weights = weights.reshape(-1, _NUM_BINS).cumsum(axis=1)
        return sum(
            table.take(bins) for table, bins in zip(cumulative_weights, self._levels)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        bin_totals = np.array(
            [np.bincount(bins, values, _NUM_BINS) for bins in self._levels]
        )
        return bin_totals[:, ::-1].cumsum(axis=1)[:, ::-1].ravel()


def _compute_line_metrics(texts: Texts) -> tuple[Spans, list[np.ndarray]]:
    """Return the trimmed spans of non-blank lines and their metrics, scaled from 0 to about 1."""
    class_ids = texts.per_byte(character_kinds(*_CHARACTER_CLASSES))
    words = texts.runs(class_ids != _SPACE)
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(texts.data == SEPARATOR))
    word_offsets = np.unique(np.append(line_breaks, 0))
    first_words = word_offsets[:-1]
    word_counts = np.diff(word_offsets)
    lines = texts.spans(words.starts[first_words], words.ends[word_offsets[1:] - 1])
    bounds = np.column_stack([lines.starts, lines.ends]).ravel()

    def byte_fraction(class_id: int) -> np.ndarray:
        return (
            np.add.reduceat(class_ids == class_id, bounds, dtype=np.int32)[::2]
            / lines.lengths
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, first_words, dtype=np.int32) / word_counts

    word_keys = texts.hashes(words.starts, words.ends) + np.repeat(
        splitmix64(first_words), word_counts
    )
    line_keys = texts.hashes(lines.starts, lines.ends) + splitmix64(lines.owners)
    return lines, [
        *(byte_fraction(class_id) for class_id in range(len(_CHARACTER_CLASSES) + 1)),
        word_fraction(~run_start_mask(word_keys)),
        word_fraction(pd.Index(word_keys).duplicated()),
        word_fraction(words.lengths <= 3),
        word_fraction(class_ids[words.starts] == _UPPER),
        np.square(np.log2(lines.lengths) / 12),
        1.0 * (class_ids[lines.ends - 1] == _SENTENCE_END),
        1.0 * pd.Index(line_keys).duplicated(keep=False),
    ]
