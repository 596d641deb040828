"""Blocks of texts stored as a single byte array for vectorized processing within a task."""

from __future__ import annotations

import sys
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sortyard.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    expand_ranges,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
)

SEPARATOR = ord("\n")

# Mask n selects the first n bytes of a little-endian 64-bit integer.
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_OCTETS_PER_BATCH = 1 << 18


class Spans(NamedTuple):
    """Sorted half-open byte ranges in a block, with ``offsets`` that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)


class Texts:
    """A buffer of UTF-8 texts, each followed by a newline. Nulls are treated as empty.

    Attributes:
        data: the concatenated bytes.
        offsets: the start offset of each text in ``data``, followed by the length of ``data``.
        octets: the eight bytes starting at each position, viewed as a 64-bit integer.
    """

    def __init__(self, column: pa.Array) -> None:
        offsets, data = get_string_buffers(column)
        padded = np.append(
            np.insert(data, offsets[1:], SEPARATOR), np.zeros(7, np.uint8)
        )
        self.data = padded[:-7]
        self.offsets = offsets + np.arange(len(offsets))
        self.octets = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:] - 1

    def fold_ascii(self) -> None:
        """Lowercase ASCII letters in place, leaving all other bytes unchanged."""
        self.data += (self.data - ord("A") < 26) * np.uint8(32)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal byte runs where ``mask`` is true. It must be false at newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(boundaries[::2], boundaries[1::2])

    def split(self, mask: np.ndarray) -> tuple[Spans, pa.Array]:
        """Return the spans from ``runs`` along with the bytes of each run."""
        runs = self.runs(mask)
        return runs, to_binary_array(lengths_to_offsets(runs.lengths), self.data[mask])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each range."""
        lengths = ends - starts
        hashes = splitmix64(self._octets_before(starts, ends)) + splitmix64(lengths) * 3
        long_ranges = np.flatnonzero(lengths > 8)
        extra_octets = (lengths[long_ranges] - 1) // 8
        for batch in slice_by_size(extra_octets, _OCTETS_PER_BATCH):
            range_indices = np.repeat(long_ranges[batch], extra_octets[batch])
            octet_indices = expand_ranges(1, extra_octets[batch])
            octets = self._octets_before(
                starts[range_indices] + 8 * octet_indices, ends[range_indices]
            )
            group_starts = lengths_to_offsets(extra_octets[batch])[:-1]
            hashes[long_ranges[batch]] += np.add.reduceat(
                splitmix64(octets + splitmix64(octet_indices)), group_starts
            )
        return hashes

    def _octets_before(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.octets[starts] & _PREFIX_MASKS[np.minimum(ends - starts, 8)]

    @cached_property
    def code_points(self) -> np.ndarray:
        """All Unicode code points, including separators. The bytes must be valid UTF-8."""
        return np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def per_byte(self, table: np.ndarray) -> np.ndarray:
        """Look up each code point in ``table`` and repeat the entry for each of its bytes."""
        entries = table.take(self.code_points)
        char_indices = self._continuations - np.arange(1, len(self._continuations) + 1)
        return np.insert(entries, char_indices, entries[char_indices])

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the block to character offsets within each text."""
        starts = self.starts[self.owners(positions)]
        continuation_counts = np.searchsorted(self._continuations, [starts, positions])
        return positions - starts - (continuation_counts[1] - continuation_counts[0])


class Words(NamedTuple):
    """Dictionary-encoded words of a block. Word ``i`` is entry ``ids[i]`` of ``vocabulary``."""

    spans: Spans
    ids: np.ndarray
    vocabulary: Texts


def tokenize_lowercase(texts: Texts, pattern: str) -> Words:
    """Split texts into lowercased runs of the Unicode character class ``pattern``.

    Per-word computations are best done once per vocabulary entry.
    """
    spans, words = texts.split(texts.per_byte(character_class(pattern)))
    encoded = words.view(pa.large_string()).dictionary_encode()
    return Words(
        spans, encoded.indices.to_numpy(), Texts(pc.utf8_lower(encoded.dictionary))
    )


@cache
def byte_class(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table of the byte values matching a regex character class."""
    return np.array(
        [regex.match(pattern, bytes([value])) is not None for value in range(256)]
    )


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table of the code points matching a regex character class."""
    return character_kinds(pattern) > 0


@cache
def character_kinds(*patterns: str) -> np.ndarray:
    """Map each code point to the 1-based index of its last matching class, or 0 if none match."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = str(code_points, "utf-32-le", "surrogatepass")
    class_ids = np.zeros(len(code_points), np.uint8)
    for class_id, pattern in enumerate(patterns, start=1):
        for run in regex.finditer(f"{pattern}+", characters):
            class_ids[run.start() : run.end()] = class_id
    return class_ids
