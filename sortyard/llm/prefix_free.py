"""Prefix-free parsing (Boucher et al., 2019) and the suffix ordering derived from it.

A window of text is a trigger if its minimum rolling hash is at either end. A phrase runs from one
trigger to the end of the next, so no phrase suffix is a proper prefix of another. Two corpus
suffixes can therefore be compared by the phrase suffixes they start with, breaking ties on the
parse that follows. Sorting the small dictionary of distinct phrases and one suffix per phrase is
enough to order all suffixes.

Repeat detection only needs that order up to a fixed depth. These triggers, known as closed
syncmers, are dense enough that every string of that length contains one. Suffixes that match up to
the depth therefore start in phrases with the same closing trigger, so the sort can be partitioned
by trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sortyard.llm.arrays import (
    get_string_buffers,
    run_start_mask,
    merge_ranges,
    lengths_to_offsets,
)
from sortyard.llm.texts import Spans, Texts

_HASHED_BYTES = 8


class Phrases(NamedTuple):
    """Phrase occurrences, with the hash (``trigger``) and offset (``at``) of each closing trigger.

    A phrase's suffixes start up to ``lead`` bytes before the trigger. Truncated to the sort depth,
    they extend no further than ``end``.
    """

    trigger: np.ndarray
    at: np.ndarray
    lead: np.ndarray
    end: np.ndarray

    def take(self, indices: np.ndarray) -> Phrases:
        return Phrases(*(column[indices] for column in self))


class PrefixFreeParser:
    """Prefix-free parser for sorting suffixes by their first ``depth`` bytes.

    Attributes:
        window: the trigger length in bytes.
        reach: the number of bytes outside the first trigger in a suffix truncated to ``depth``.
    """

    def __init__(self, depth: int) -> None:
        if depth < 2 * _HASHED_BYTES:
            raise ValueError(f"repeats must be at least {2 * _HASHED_BYTES} bytes long")
        self.depth = depth
        self.window = (depth + _HASHED_BYTES + 1) // 2
        self.reach = depth - self.window

    def phrases(self, texts: Texts) -> Phrases:
        """Return the phrases in which a suffix of at least ``depth`` bytes starts."""
        positions = self._triggers(texts)
        text_indices = texts.owners(positions)
        after_previous = np.insert(positions[:-1] + 1, 0, 0)[: len(positions)]
        lead = np.minimum(
            positions - np.maximum(after_previous, texts.starts[text_indices]),
            self.reach,
        )
        end = np.minimum(positions + self.depth, texts.ends[text_indices])
        long_enough = end - positions + lead >= self.depth
        positions = positions[long_enough]
        lead = lead[long_enough]
        end = end[long_enough]
        return Phrases(
            texts.hashes(positions, positions + self.window).view(np.int64),
            positions,
            lead,
            end,
        )

    def _triggers(self, texts: Texts) -> np.ndarray:
        span = self.window - _HASHED_BYTES + 1
        if len(texts.data) < self.window:
            return np.empty(0, np.int64)
        hashes = (texts.octets * 0x9E3779B97F4A7C15 >> 32).astype(np.uint32)
        window_min, covered = hashes, 1
        while step := min(covered, span - covered):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        return np.flatnonzero(
            (window_min == hashes[: len(window_min)])
            | (window_min == hashes[span - 1 :])
        )

    def collapse(self, texts: Texts, phrases: Phrases) -> tuple[Phrases, Spans]:
        """Deduplicate phrase occurrences that match to the full depth.

        Returns the remaining phrases and the spans of all matching occurrences, which are known
        repeats. This keeps periodic and heavily duplicated text out of shuffles.
        """
        starts = phrases.at - phrases.lead
        lengths = phrases.end - starts
        candidates = np.flatnonzero(pd.Index(phrases.trigger).duplicated(keep=False))
        hashes = texts.hashes(starts[candidates], phrases.end[candidates])
        _, first_indices, groups = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        originals = candidates[first_indices[groups]]
        is_match = (candidates != originals) & (
            lengths[candidates] == lengths[originals]
        )
        duplicates = candidates[is_match]
        originals = originals[is_match]
        for offset in range(0, self.depth + self.reach, 8):
            step = np.minimum(offset, lengths[duplicates] - 8)
            is_match = (
                texts.octets[starts[duplicates] + step]
                == texts.octets[starts[originals] + step]
            )
            duplicates = duplicates[is_match]
            originals = originals[is_match]
        repeated = np.append(duplicates, originals)
        spans = texts.spans(*merge_ranges(starts[repeated], phrases.end[repeated]))
        return phrases.take(np.delete(np.arange(len(starts)), duplicates)), spans

    def suffix_order(
        self, triggers: np.ndarray, left_contexts: pa.Array, right_contexts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the suffix array of the occurrences, one section per distance from the trigger.

        Args:
            triggers: the hash of each occurrence's closing trigger.
            left_contexts: the phrase's bytes before that trigger.
            right_contexts: up to ``reach`` bytes after that trigger.

        Yields:
            The distance, the indices of occurrences with a suffix at that distance (ordered so
            that equal suffixes are adjacent), and a mask of the suffixes that differ from their
            predecessor within ``depth`` bytes.
        """
        phrases = _SortedStrings(triggers, pc.binary_reverse(left_contexts), self.reach)
        parse = _SortedStrings(triggers, right_contexts, self.reach)
        parse_order = np.argsort(parse.ranks, kind="stable")
        for distance in range(self.reach + 1):
            parse_order = parse_order[phrases.lengths[parse_order] >= distance]
            right_length = self.reach - distance
            indices = parse_order[parse.lengths[parse_order] >= right_length]
            # The phrases are reversed, so ranking their prefixes ranks the dictionary's suffixes.
            dictionary_ranks = phrases.prefix_ranks(distance)[phrases.ranks[indices]]
            order = np.argsort(dictionary_ranks, kind="stable")
            indices = indices[order]
            parse_ranks = parse.prefix_ranks(right_length)[parse.ranks[indices]]
            yield distance, indices, run_start_mask(
                dictionary_ranks[order], parse_ranks
            )


class _SortedStrings:
    """Sorted distinct strings per trigger, with their longest common prefix (LCP) array."""

    def __init__(self, triggers: np.ndarray, strings: pa.Array, width: int) -> None:
        offsets, data = get_string_buffers(strings)
        self.lengths = np.diff(offsets)
        sort_keys = np.zeros((len(triggers), 8 + width), np.uint8)
        sort_keys[:, :8] = triggers.view(np.uint8).reshape(-1, 8)
        sort_keys[:, 8:][np.arange(width) < self.lengths[:, None]] = data
        distinct, self.ranks = np.unique(
            sort_keys.view(f"V{8 + width}").ravel(), return_inverse=True
        )
        sort_keys = distinct.view(np.uint8).reshape(-1, 8 + width)
        self._common = (sort_keys[1:] != sort_keys[:-1]).argmax(axis=1) - 8

    def prefix_ranks(self, length: int) -> np.ndarray:
        """Return the dense rank of each distinct string by trigger and first ``length`` bytes."""
        return lengths_to_offsets(self._common < length)
