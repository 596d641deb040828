"""Shingle sets and their parity sketches.

A parity sketch XORs each shingle into a bucket selected by its hash. Shingles common to two sets
affect both sketches equally, so the Hamming distance between the sketches is at most the size of
the symmetric difference. This bound is deterministic rather than probabilistic, so neither filter
here produces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from sortyard.llm.arrays import (
    run_start_mask,
    expand_ranges,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from sortyard.llm.texts import Texts, byte_class

_WORD_BYTE_CLASS = rb"[^\x20\x09-\x0D]"
# Extra blocks keep tiny sets from emitting a key for an empty block, on which they would all collide.
_SPARE_BLOCKS = 16
_BITS_PER_SHINGLE = 4


def shingle_sets(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted hashes of each text's distinct shingles."""
    texts.fold_ascii()
    words = texts.runs(byte_class(_WORD_BYTE_CLASS).take(texts.data))
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded_offsets = words.offsets + shingle_words * np.arange(len(texts) + 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], word_counts)] = texts.hashes(
        words.starts, words.ends
    )
    hashes = splitmix64(padded)
    for shift in range(1, shingle_words):
        hashes = splitmix64(hashes[:-1] + padded[shift:])
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = hashes[expand_ranges(padded_offsets[:-1], shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(shingles, offsets_to_parent_indices(offsets))
    )
    return np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]


class JaccardThreshold:
    """Candidate filtering and verification for a Jaccard threshold, in exact integer arithmetic."""

    def __init__(self, threshold: float) -> None:
        if not 0.01 <= threshold <= 1:
            raise ValueError("the threshold must lie between 0.01 and 1")
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def block_keys(
        self, offsets: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return blocking key offsets and values. Similar sets share at least ``shared_keys`` keys.

        Set sizes between consecutive powers of two form a band, and a pair is matched in the band
        of its larger set, where both sketches have the same number of 64-bit blocks. At most
        ``_difference`` blocks differ, so by the pigeonhole principle each set only needs to emit
        that many plus a margin, in a globally consistent order (prefix filtering). Emitting the
        fullest blocks first minimizes false positives.
        """
        sizes = np.diff(offsets)
        min_band, max_band = (
            np.frexp(size)[1] for size in (sizes, sizes + self._difference(sizes))
        )
        band_counts = (max_band - min_band + 1) * (sizes > 0)
        set_ids = np.repeat(np.arange(len(sizes)), band_counts)
        bands = expand_ranges(min_band, band_counts)
        block_counts = self._offered(1 << bands) + _SPARE_BLOCKS
        sketch_offsets = lengths_to_offsets(block_counts)

        hashes = shingles[expand_ranges(offsets[set_ids], sizes[set_ids])]
        block_ids = (hashes >> 33).view(np.int64) * np.repeat(
            block_counts, sizes[set_ids]
        ) >> 31
        block_sizes = np.bincount(
            block_ids + np.repeat(sketch_offsets[:-1], sizes[set_ids]),
            minlength=sketch_offsets[-1],
        )
        prefix_xor = np.bitwise_xor.accumulate(np.insert(hashes, 0, 0))[
            lengths_to_offsets(block_sizes)
        ]
        parities = prefix_xor[1:] ^ prefix_xor[:-1]

        block_order = np.argsort(
            (offsets_to_parent_indices(sketch_offsets) << 32) - block_sizes,
            kind="stable",
        )
        key_counts = self._offered(sizes[set_ids])
        selected_blocks = block_order[expand_ranges(sketch_offsets[:-1], key_counts)]
        band_block_ids = selected_blocks + np.repeat(
            (bands << 40) - sketch_offsets[:-1], key_counts
        )
        keys = splitmix64(parities[selected_blocks] + splitmix64(band_block_ids)).view(
            np.int64
        )
        return lengths_to_offsets(key_counts)[lengths_to_offsets(band_counts)], keys

    def shared_keys(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of blocking keys that a set shares with any similar set."""
        return self._margin(-(-sizes * self._part // self._whole))

    def connect(self, sets: Sequence[np.ndarray], num_connected: int) -> np.ndarray:
        """Label each set with the smallest index in its connected component of similar sets.

        The first ``num_connected`` sets are known to be connected. A pair is verified only if it
        is not already connected and it passes the bit sketch filter.
        """
        sizes, sketches = _compute_sizes_and_sketches(sets)
        labels = np.arange(len(sets))
        labels[:num_connected] = 0
        for i in range(max(num_connected, 1), len(sets)):
            candidates = self._near(sizes, sketches, i, i)
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                difference = len(np.setxor1d(sets[i], sets[j], assume_unique=True))
                if self._reached(sizes[i] + sizes[j], difference):
                    min_label, max_label = sorted(labels[[i, j]])
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels

    def links(
        self,
        sets: Sequence[np.ndarray],
        earlier_groups: Sequence[np.ndarray],
        split_index: int | None,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set's index, the indices of earlier similar sets, and the intersection sizes.

        Pairs that share an entry of ``earlier_groups`` are skipped. If ``split_index`` is given,
        sets at or after it are compared only with sets before it.
        """
        sizes, sketches = _compute_sizes_and_sketches(sets)
        shingle_table = _SetTable(sets)
        group_table = _SetTable(earlier_groups)
        for i in range(split_index or 0, len(sets)):
            candidates = self._near(
                sizes, sketches, i, i if split_index is None else split_index
            )
            candidates = candidates[group_table.overlaps(i, candidates) == 0]
            overlaps = shingle_table.overlaps(i, candidates)
            total_size = sizes[candidates] + sizes[i]
            is_similar = self._reached(total_size, total_size - 2 * overlaps)
            yield i, candidates[is_similar], overlaps[is_similar]

    def _near(
        self, sizes: np.ndarray, sketches: np.ndarray, index: int, end: int
    ) -> np.ndarray:
        """Return the sets before ``end`` that pass the sketch filter for ``index``, nearest first."""
        distances = np.bitwise_count(sketches[:end] ^ sketches[index]).sum(
            axis=1, dtype=int
        )
        distances = np.maximum(distances, abs(sizes[:end] - sizes[index]))
        candidates = np.flatnonzero(
            self._reached(sizes[:end] + sizes[index], distances)
        )
        return candidates[np.argsort(distances[candidates], kind="stable")]

    def _reached(self, total_size: np.ndarray, difference: np.ndarray) -> np.ndarray:
        return self._whole * (total_size - difference) >= self._part * (
            total_size + difference
        )

    def _difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set and any similar set."""
        return sizes * (self._whole - self._part) // self._part

    def _margin(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of blocks a set emits beyond the maximum that can differ."""
        return 1 + (self._difference(sizes) + 3) // 4

    def _offered(self, sizes: np.ndarray) -> np.ndarray:
        return self._difference(sizes) + self._margin(sizes)


def bit_sketch(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Return a uint64-packed bitmap with each bit set if an odd number of ``shingles`` hash to it."""
    bucket_counts = np.bincount(
        (shingles % num_bits).view(np.int64), minlength=num_bits
    )
    return np.packbits(bucket_counts & 1).view(np.uint64)


def _compute_sizes_and_sketches(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(shingles) for shingles in sets])
    num_bits = 64 * (1 + int(sizes.max()) * _BITS_PER_SHINGLE // 64)
    return sizes, np.array([bit_sketch(shingles, num_bits) for shingles in sets])


class _SetTable:
    """Dictionary-encoded sets for vectorized one-to-many intersection counts."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(values) for values in sets])
        self._offsets = lengths_to_offsets(self._sizes)
        distinct, self._elements = np.unique(np.concatenate(sets), return_inverse=True)
        self._marked_by = np.full(len(distinct), -1, np.int32)

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        self._marked_by[
            self._elements[self._offsets[index] : self._offsets[index + 1]]
        ] = index
        sizes = self._sizes[other_indices]
        is_shared = (
            self._marked_by[
                self._elements[expand_ranges(self._offsets[other_indices], sizes)]
            ]
            == index
        )
        return np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)])
