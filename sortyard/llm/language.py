"""Language identification that labels the spans of mixed-language text.

A word's script narrows the candidates to the languages written in it. Each candidate is scored
with naive Bayes over the word's character n-grams. The Viterbi algorithm then finds the best
language for every word, with a penalty for each switch, so that a foreign sentence starts a new
span but a loanword does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.llm.arrays import (
    run_start_mask,
    expand_ranges,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from sortyard.llm.frames import Columns, map_blocks, apply_text_udf, ensure_parallelism
from sortyard.llm.texts import (
    SEPARATOR,
    Texts,
    Words,
    character_kinds,
    tokenize_lowercase,
)

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 2000
MAX_LANGUAGES = 256
SWITCH_PENALTY = 20.0

# Unicode scripts. A mixed-script word takes the last listed, so kana separates Japanese from Chinese.
_SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya "
    "Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Ethiopic Khmer "
    "Mongolian Han Hangul Katakana Hiragana"
).split()
# Class 1 is a combining mark, and class 2 is a letter of any unlisted script.
_CHARACTER_CLASSES = (
    r"\p{M}",
    r"\p{L}",
    *(rf"[^\P{{L}}\P{{Script={script}}}]" for script in _SCRIPTS),
)
_MARK_CLASS = 1
_WORD_CHARACTERS = r"[\p{L}\p{M}]"
# A language is considered to use a script if at least this fraction of its words do.
_MIN_SCRIPT_FRACTION = 0.01

_MAX_NGRAM_SIZE = 4
_NGRAM_HASH_BITS = 17
# Feature layout: n-gram hash buckets first, then word counts per character class.
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_FEATURES_PER_LANGUAGE = _NGRAM_BUCKETS + len(_CHARACTER_CLASSES) + 1
# Interpolation weight of the cross-language mean in each language's n-gram distribution.
_SMOOTHING = 0.02
_EXCLUDED_SCORE = -1e4
_SCORE_BYTES = 16 << 20
# Long texts are split about once per chunk; only its first few words are probed for a split point.
_CHUNK_WORDS = 512
_PROBED_WORDS = 48
_PREDICTION_SCHEMA = (
    "language string, confidence double, "
    "spans array<struct<start: int, end: int, language: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities (half a megabyte per language) and the scripts each language uses."""

    languages: list[str]
    gram_scores: np.ndarray
    written_in: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE
    ) -> LanguageModel:
        """Fit on n-gram counts from the ``text`` of about ``per_language`` documents per ``lang``.

        Documents are sampled by a hash of their id and text, and counted map-side. Rows with a null
        language or text are ignored. Raises ``ValueError`` above ``MAX_LANGUAGES`` languages.
        """
        labeled = documents.select("doc_id", "text", "lang").filter(
            F.col("lang").isNotNull()
        )
        doc_counts = (
            labeled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        languages = [language for language, _ in doc_counts]
        language_id = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        doc_count = F.lit([doc_count for _, doc_count in doc_counts]).cast(
            "array<bigint>"
        )[language_id]
        sample = labeled.filter(
            F.pmod(F.xxhash64("doc_id", "text"), doc_count) < per_language
        )
        sample = sample.select(
            language_id.alias("language"), F.make_valid_utf8("text").alias("text")
        )
        totals = (
            map_blocks(
                ensure_parallelism(sample), _count_features, "cell bigint, count bigint"
            )
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(languages), _FEATURES_PER_LANGUAGE), np.float32)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        return cls._from_counts(languages, counts)

    @classmethod
    def _from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        has_data = counts.any(axis=1)
        if not has_data.any():
            return cls(
                [UNDETERMINED],
                np.zeros((_NGRAM_BUCKETS, 1)),
                np.zeros((_FEATURES_PER_LANGUAGE - _NGRAM_BUCKETS, 1), bool),
            )
        parts = np.hsplit(counts[has_data], [_NGRAM_BUCKETS])
        ngram_probs, script_probs = (
            part / part.sum(axis=1, keepdims=True) for part in parts
        )
        log_probs = np.log(
            (1 - _SMOOTHING) * ngram_probs
            + _SMOOTHING * ngram_probs.mean(axis=0)
            + 1e-7
        )
        trained_languages = [
            language for language, has_words in zip(languages, has_data) if has_words
        ]
        return cls(
            trained_languages,
            np.ascontiguousarray(log_probs.T),
            script_probs.T >= _MIN_SCRIPT_FRACTION,
        )

    def identify(
        self, documents: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add the dominant ``language`` by letter count, a ``confidence``, and language ``spans``.

        Spans use character offsets. Confidence is the language's fraction of the letters times its
        probability on those letters. Ties resolve to the first language in sort order. Text in a
        script that no trained language uses also gets that language, with confidence 0. Null text
        or text without letters is ``und`` with confidence 0, as is all text if the model is empty.

        Each row is classified independently on its full ``text``, regardless of length or
        duplicates. Existing output columns are overwritten, and empty input produces empty output.
        """
        predict = partial(self.judge, switch_penalty=switch_penalty)
        block_bytes = _SCORE_BYTES // max(len(self.languages), 4)
        predictions = apply_text_udf(
            documents.sparkSession, predict, _PREDICTION_SCHEMA, block_bytes
        )
        return ensure_parallelism(documents).withColumns(predictions)

    def judge(self, texts: Texts, switch_penalty: float = SWITCH_PENALTY) -> Columns:
        words, vocab_chars = _extract_words(texts)
        text_indices = words.spans.owners
        num_languages = len(self.languages)
        scores = self._score_vocabulary(vocab_chars)[words.ids]
        path = viterbi_decode(scores, words.spans.offsets, switch_penalty)

        def sum_by_language(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_indices * num_languages + path, values, len(texts) * num_languages
            ).reshape(-1, num_languages)

        has_known_script = self.written_in.any(axis=1)[vocab_chars.scripts]
        letter_counts = sum_by_language(
            (vocab_chars.sizes * has_known_script)[words.ids]
        )
        total_letters = np.bincount(
            text_indices, vocab_chars.sizes[words.ids], len(texts)
        )
        dominant = letter_counts.argmax(axis=1)
        is_dominant = path == dominant[text_indices]
        log_likelihoods = np.array(
            [
                np.bincount(text_indices, column * is_dominant, len(texts))
                for column in scores.T
            ]
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        probability = likelihoods[dominant, np.arange(len(texts))] / likelihoods.sum(
            axis=0
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        is_span_start = run_start_mask(text_indices, path)
        spans = texts.spans(
            words.spans.starts[is_span_start],
            words.spans.ends[np.roll(is_span_start, -1)],
        )
        return {
            "language": labels.take(
                np.where(total_letters > 0, dominant, num_languages)
            ),
            "confidence": (
                probability * letter_counts.max(axis=1) / np.maximum(total_letters, 1)
            ).round(9),
            "spans": to_list_array(
                spans.offsets,
                start=texts.characters_before(spans.starts),
                end=texts.characters_before(spans.ends),
                language=labels.take(path[is_span_start]),
            ),
        }

    def _score_vocabulary(self, vocab_chars: _VocabularyCharacters) -> np.ndarray:
        """Score each distinct word per language; all scores are 0 if no language uses its script."""
        char_scores = sum(
            self.gram_scores.take(buckets, axis=0) * within_word[:, None]
            for buckets, within_word in vocab_chars.grams()
        )
        # Each character appears in n-grams of every size, so scale down to avoid overcounting.
        scores = (
            np.add.reduceat(char_scores, vocab_chars.offsets[:-1]) / _MAX_NGRAM_SIZE
        )
        candidates = self.written_in[vocab_chars.scripts]
        return np.where(candidates, scores, _EXCLUDED_SCORE) * candidates.any(
            axis=1, keepdims=True
        )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each sequence's state path with the highest sum of ``scores`` minus switch penalties.

    Long sequences are split at points that cannot change the path. All segments are then decoded
    in lockstep. They are sorted longest first, so the active segments always form a prefix.
    """
    lengths = np.diff(
        np.union1d(offsets, _find_safe_split_points(scores, offsets, switch_penalty))
    )
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = expand_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(length_ranks, lengths)
    path_scores = np.empty(scores.shape[::-1])
    path_scores[:, packed_indices] = scores.T
    bounds = step_offsets.tolist()
    transitions = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
    ]
    for prev_step, next_step in transitions:
        prev_scores = path_scores[:, prev_step]
        path_scores[:, next_step] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores) - switch_penalty
        )
    states = path_scores.argmax(axis=0)
    keep_state = path_scores >= path_scores.max(axis=0) - switch_penalty
    positions = np.arange(len(states))
    for prev_step, next_step in reversed(transitions):
        next_states = states[next_step]
        np.copyto(
            states[prev_step],
            next_states,
            where=keep_state[next_states, positions[prev_step]],
        )
    return states[packed_indices]


def _find_safe_split_points(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Find at most one split point per chunk where the best paths on both sides must agree.

    A safe point lies in a run of words with the same best state, where the run's margin over all
    other states exceeds the switch penalty on each side. The left path then ends in that state and
    the right path starts in it, regardless of the rest of the sequence.
    """
    probe_indices = np.flatnonzero(
        np.arange(len(scores)) % _CHUNK_WORDS < _PROBED_WORDS
    )
    probe_scores = scores[probe_indices]
    chunk_ids = probe_indices // _CHUNK_WORDS
    best_states = probe_scores.argmax(axis=1)
    other_scores = np.where(
        np.arange(probe_scores.shape[1]) == best_states[:, None], -np.inf, probe_scores
    )
    margins = np.minimum(
        probe_scores.max(axis=1) - other_scores.max(axis=1), switch_penalty + 1
    )
    is_run_start = run_start_mask(
        chunk_ids,
        np.searchsorted(offsets, probe_indices, "right"),
        best_states,
        margins > 0,
    )
    run_ids = np.cumsum(is_run_start) - 1
    left_margins = np.cumsum(margins, dtype=float) - margins
    left_margins -= left_margins[is_run_start][run_ids]
    right_margins = np.bincount(run_ids, margins)[run_ids] - left_margins
    is_safe = np.minimum(left_margins, right_margins) > switch_penalty
    return probe_indices[is_safe][run_start_mask(chunk_ids[is_safe])]


class _VocabularyCharacters:
    """The code points of distinct words. Each word's range includes a leading separator."""

    def __init__(self, vocabulary: Texts) -> None:
        self._points = np.roll(vocabulary.code_points, 1)
        self.offsets = np.append(
            np.flatnonzero(self._points == SEPARATOR), len(self._points)
        )
        self.sizes = np.diff(self.offsets) - 1
        char_classes = character_kinds(*_CHARACTER_CLASSES).take(self._points)
        self.scripts = np.maximum.reduceat(char_classes, self.offsets[:-1])

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the hash bucket at each position and a within-word mask."""
        hashes = np.zeros(len(self._points), np.uint64)
        within_word = np.ones(len(self._points), bool)
        for shift in range(_MAX_NGRAM_SIZE):
            code_points = np.roll(self._points, -shift)
            hashes = splitmix64(hashes + code_points)
            yield (hashes >> (64 - _NGRAM_HASH_BITS)).view(np.int64), within_word
            if shift:
                within_word = within_word & (code_points != SEPARATOR)


def _extract_words(texts: Texts) -> tuple[Words, _VocabularyCharacters]:
    """Return the words that contain a letter, along with the vocabulary's characters."""
    spans, ids, vocabulary = tokenize_lowercase(texts, _WORD_CHARACTERS)
    vocab_chars = _VocabularyCharacters(vocabulary)
    has_letter = vocab_chars.scripts[ids] > _MARK_CLASS
    return (
        Words(
            texts.spans(spans.starts[has_letter], spans.ends[has_letter]),
            ids[has_letter],
            vocabulary,
        ),
        vocab_chars,
    )


def _count_features(batch: pa.RecordBatch) -> Columns:
    language_ids = batch["language"].to_numpy()
    feature_indices = []
    counts = []
    for language_id in np.unique(language_ids):
        words, vocab_chars = _extract_words(
            Texts(batch["text"].filter(language_ids == language_id))
        )
        word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
        char_weights = word_counts[offsets_to_parent_indices(vocab_chars.offsets)]
        totals = np.bincount(
            _NGRAM_BUCKETS + vocab_chars.scripts.astype(int),
            word_counts,
            _FEATURES_PER_LANGUAGE,
        )
        for buckets, within_word in vocab_chars.grams():
            totals += np.bincount(
                buckets, char_weights * within_word, _FEATURES_PER_LANGUAGE
            )
        feature_indices.append(
            language_id * _FEATURES_PER_LANGUAGE + np.flatnonzero(totals)
        )
        counts.append(totals[totals > 0])
    return {"cell": np.concatenate(feature_indices), "count": np.concatenate(counts)}
