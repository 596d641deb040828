"""Minimum bin slack packing (Gupta and Ho, 1999) on a histogram of lengths.

Each sequence starts with the longest remaining piece. Subset-sum dynamic programming on a bitset
finds the multiset of lengths that best fills the remaining capacity, and that pattern is repeated
while enough pieces are available. Runtime depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

SLOT_SCHEMA = (
    "size bigint, first_rank bigint, end_rank bigint, skip bigint, length bigint, "
    "first_sequence bigint, first_offset bigint, per_sequence bigint"
)


class Slot(NamedTuple):
    """Placement of the pieces of a given ``size`` with ranks in ``[first_rank, end_rank)``.

    Each piece contributes ``length`` tokens, starting at token ``skip``. Pieces are packed
    contiguously from ``first_offset``, ``per_sequence`` to a sequence, starting at
    ``first_sequence``.
    """

    size: int
    first_rank: int
    end_rank: int
    skip: int
    length: int
    first_sequence: int
    first_offset: int
    per_sequence: int


@dataclass(eq=False)
class _PieceGroup:
    """``count`` consecutively ranked pieces of one ``size``, each with ``length`` tokens left."""

    length: int
    count: int
    size: int
    first_rank: int = 0

    def place(
        self, length: int, per_sequence: int, sequences: range, offset: int
    ) -> Slot:
        first_rank = self.first_rank
        num_placed = per_sequence * len(sequences)
        self.first_rank += num_placed
        self.count -= num_placed
        skip = self.size - self.length
        return Slot(
            self.size,
            first_rank,
            first_rank + num_placed,
            skip,
            length,
            sequences.start,
            offset,
            per_sequence,
        )


def solve_subset_sum(items: Iterable[tuple[int, int]], capacity: int) -> Counter[int]:
    """Select from ``(length, count)`` items to maximize the total length within ``capacity``.

    Returns the selected count per item index. Ties are broken in favor of earlier items.
    """
    capacity_mask = (2 << capacity) - 1
    reachable_sums, history = 1, []
    for index, (length, count) in enumerate(items):
        remaining = min(count, capacity // length)
        step = 1
        if remaining:
            history.append((index, length, reachable_sums))
        while remaining:
            step = min(step, remaining)
            reachable_sums |= (reachable_sums << step * length) & capacity_mask
            remaining, step = remaining - step, 2 * step
        if reachable_sums >> capacity:
            break
    total = reachable_sums.bit_length() - 1
    selected = Counter()
    for index, length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            total -= length
            selected[index] += 1
    return selected


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Slot]:
    """Pack all pieces in a size-to-count histogram into sequences numbered from 0.

    If the best pattern leaves more than ``max_slack`` tokens unused, another piece is split to
    fill the slack, and its remainder is requeued for packing.
    """
    groups = [
        _PieceGroup(size, histogram[size], size)
        for size in sorted(histogram, reverse=True)
    ]
    slots, sequences = [], range(0)
    while groups := [group for group in groups if group.count]:
        longest = groups[0]
        available = (
            (group.length, group.count - (group is longest)) for group in groups
        )
        selected = Counter([0]) + solve_subset_sum(available, capacity - longest.length)
        pattern = Counter(
            {groups[index]: selected[index] for index in sorted(selected)}
        )
        slack = capacity - sum(
            group.length * per_sequence for group, per_sequence in pattern.items()
        )
        split_candidates = (group for group in groups if group.count > pattern[group])
        split_group = next(split_candidates, None) if slack > max_slack else None
        required_counts = pattern + Counter([split_group] if split_group else [])
        num_repeats = min(
            group.count // per_sequence
            for group, per_sequence in required_counts.items()
        )
        sequences = range(sequences.stop, sequences.stop + num_repeats)
        offset = 0
        for group, per_sequence in pattern.items():
            slots.append(group.place(group.length, per_sequence, sequences, offset))
            offset += group.length * per_sequence
        if split_group:
            remainder = _PieceGroup(
                split_group.length - slack,
                num_repeats,
                split_group.size,
                split_group.first_rank,
            )
            slots.append(split_group.place(slack, 1, sequences, offset))
            insort(groups, remainder, key=lambda group: -group.length)
    return slots
