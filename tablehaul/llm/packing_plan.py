"""Plan sequence packing for several context sizes from a histogram of lengths.

The plan stores groups of identical windows rather than individual documents, so its size is bounded by the longest
context and not by the corpus. The position of the n-th item of a given length is computed arithmetically.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from tablehaul.llm.support.arrays import lengths_to_bounds


@dataclass(frozen=True)
class WindowGroup:
    """A group of ``count`` windows of ``tier`` tokens, each with the same ``items`` as (length, repeats) pairs."""

    tier: int
    count: int
    items: tuple[tuple[int, int], ...] = ()
    used: int = 0

    @property
    def gap(self) -> int:
        return self.tier - self.used

    @property
    def attention_cost(self) -> int:
        return sum(repeats * length**2 for length, repeats in self.items) + self.gap**2


def get_tier(length: int, tiers: Sequence[int]) -> int:
    return tiers[bisect_left(tiers, length)]


def pack_best_fit(histogram: np.ndarray, tiers: Sequence[int]) -> list[WindowGroup]:
    """Pack unsplit items using best-fit decreasing, opening a window of the item's own tier when no gap fits.

    As a result, each tier is packed with its own items first, and its gaps are then available to all shorter tiers.
    """
    groups: list[WindowGroup] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(groups, length, key=lambda group: group.gap)
            if index == len(groups):
                tier = get_tier(length, tiers)
                group = WindowGroup(tier, -(-remaining // (tier // length)))
            else:
                group = groups.pop(index)
            repeats = min(group.gap // length, remaining)
            count = min(group.count, remaining // repeats)
            remaining -= count * repeats
            filled = WindowGroup(
                group.tier,
                count,
                (*group.items, (length, repeats)),
                group.used + length * repeats,
            )
            for subgroup in (filled, replace(group, count=group.count - count)):
                if subgroup.count:
                    insort(groups, subgroup, key=lambda group: group.gap)
    return groups


def select_filler_windows(
    groups: Sequence[WindowGroup],
) -> tuple[list[WindowGroup], list[WindowGroup]]:
    """Return (retained, filler) windows, taking just enough filler from the shortest tiers to fill all retained gaps."""
    unfilled_tokens = sum(group.gap * group.count for group in groups)
    retained, fillers = [], []
    for group in sorted(groups, key=lambda group: (group.tier, -group.gap)):
        count = min(group.count, max(0, -(-unfilled_tokens // group.tier)))
        unfilled_tokens -= count * group.tier
        fillers.append(replace(group, count=count))
        retained.append(replace(group, count=group.count - count))
    return [group for group in retained if group.count], [
        group for group in fillers if group.count
    ]


class PackingPlan:
    """Assign items to sequences, given a length histogram and the number of full single-document windows.

    Sequences are numbered by descending tier and then by descending attention cost, starting with the full windows.
    Each step takes ``step_tokens`` tokens from consecutive sequences of one tier, so its sequences have similar cost.
    At most one sequence is not full.
    """

    def __init__(
        self,
        histogram: np.ndarray,
        num_full_windows: int,
        tiers: Sequence[int],
        step_tokens: int,
    ):
        retained, fillers = select_filler_windows(pack_best_fit(histogram, tiers))
        retained.sort(key=lambda group: (-group.tier, -group.attention_cost))
        overflow_tokens = sum(group.used * group.count for group in fillers) - sum(
            group.gap * group.count for group in retained
        )
        if overflow_tokens:
            insort(
                retained,
                WindowGroup(get_tier(overflow_tokens, tiers), 1),
                key=lambda group: -group.tier,
            )
        sequence_starts = num_full_windows + lengths_to_bounds(
            [group.count for group in retained]
        )

        # Filler items are concatenated into one stream and split to fit the gaps. The overflow window takes the tail.
        filler_starts = lengths_to_bounds(
            [group.used * group.count for group in fillers]
        )
        slots = []
        for groups, starts, is_filler in (
            (retained, sequence_starts, False),
            (fillers, filler_starts, True),
        ):
            for group, start in zip(groups, starts):
                offsets = lengths_to_bounds(
                    [length * repeats for length, repeats in group.items]
                )
                for (length, repeats), offset in zip(group.items, offsets):
                    slots.append(
                        (
                            length,
                            group.count * repeats,
                            repeats,
                            offset,
                            group.used,
                            start,
                            is_filler,
                        )
                    )
        self._slots = np.array(sorted(slots), np.int64).reshape(-1, 7)
        self._first_items = lengths_to_bounds(self._slots[:, 1])
        self._first_of_length = lengths_to_bounds(histogram)

        gaps = [
            (group.used, group.gap, group.count, start)
            for group, start in zip(retained, sequence_starts)
            if group.gap
        ]
        self._gaps = np.array(sorted(gaps, reverse=True), np.int64).reshape(-1, 4)
        self._gap_starts = lengths_to_bounds(self._gaps[:, 1] * self._gaps[:, 2])

        self._tiers = np.array(tiers[::-1])
        sequence_counts = np.array(
            [
                sum(group.count for group in retained if group.tier == tier)
                for tier in self._tiers
            ]
        )
        sequence_counts[0] += num_full_windows
        self._per_step = step_tokens // self._tiers
        self._tier_starts, self._first_steps = lengths_to_bounds(
            sequence_counts
        ), lengths_to_bounds(-(-sequence_counts // self._per_step))

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
        """Return each piece's item index, start, length, sequence id and offset. ``ranks`` are within each length."""
        global_ranks = self._first_of_length[lengths] + ranks
        slot_indices = np.searchsorted(self._first_items, global_ranks, "right") - 1
        _, _, repeats, offsets, used, starts, is_filler = self._slots[slot_indices].T
        window_indices, repeat_indices = np.divmod(
            global_ranks - self._first_items[slot_indices], repeats
        )
        offsets = offsets + repeat_indices * lengths

        items = np.flatnonzero(is_filler == 0)
        pieces = [
            (
                items,
                np.zeros_like(items),
                lengths[items],
                (starts + window_indices)[items],
                offsets[items],
            )
        ]
        items = np.flatnonzero(is_filler)
        positions = starts + window_indices * used + offsets
        consumed = np.zeros_like(items)
        while len(items):
            group_indices = (
                np.searchsorted(self._gap_starts, positions[items] + consumed, "right")
                - 1
            )
            target_used, gaps, _, sequence_starts = self._gaps[group_indices].T
            target_windows, gap_offsets = np.divmod(
                positions[items] + consumed - self._gap_starts[group_indices], gaps
            )
            piece_lengths = np.minimum(lengths[items] - consumed, gaps - gap_offsets)
            pieces.append(
                (
                    items,
                    consumed,
                    piece_lengths,
                    sequence_starts + target_windows,
                    target_used + gap_offsets,
                )
            )
            unfinished = consumed + piece_lengths < lengths[items]
            items = items[unfinished]
            consumed = (consumed + piece_lengths)[unfinished]
        return [np.concatenate(column) for column in zip(*pieces)]

    def tiers_and_steps(
        self, sequence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tier_indices = np.searchsorted(self._tier_starts, sequence_ids, "right") - 1
        step_offsets = (
            sequence_ids - self._tier_starts[tier_indices]
        ) // self._per_step[tier_indices]
        return self._tiers[tier_indices], self._first_steps[tier_indices] + step_offsets
