"""Packs one pool of lengths into bins with best-fit decreasing, then searches for fewer bins.

The search is bin completion. See Korf, "A New Algorithm for Optimal Bin Packing" (AAAI 2002), and
Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing Problem" (1990).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import combinations

Bins = list[list[int]]


def pack_lengths(lengths: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Return the best packing found within ``max_steps``. It is optimal if the search ends early."""
    incumbent = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    if len(incumbent) > min_bins:
        for packing in _BranchAndBoundSearch(lengths, capacity, max_steps).improvements(
            len(incumbent)
        ):
            incumbent = packing
            if len(incumbent) == min_bins:
                break
    return incumbent


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(open_bins, (length, 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(index)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total length plus unavoidable waste.

    The waste is the space in bins of items over half the capacity that shorter items cannot fill.
    """
    short_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = fill_total = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while short_lengths and short_lengths[-1] <= free_space:
            fill_total += short_lengths.pop()
        waste = waste + max(0, free_space - fill_total)
        fill_total = max(0, fill_total - free_space)
    return -(-(sum(lengths) + waste) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Each level completes the bin of the longest unpacked item."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.left = sorted(lengths)
        self.steps_left = max_steps
        # Waste budget: the total space the remaining bins can waste and still beat the incumbent.
        self.spare = 0

    def improvements(self, best_bin_count: int) -> Iterator[Bins]:
        """Yield successively better packings, each with fewer than ``best_bin_count`` bins."""
        self.spare = (best_bin_count - 1) * self.capacity - sum(self.left)
        bins: Bins = []
        branches = [self._next_bins()]
        last_rollout_size = len(self.left)
        while branches and self.steps_left > 0:
            del bins[len(branches) - 1 :]
            if (next_bin := next(branches[-1], None)) is None:
                branches.pop()
                continue
            bins.append(next_bin)
            # Try a best-fit rollout of the branch whenever the unpacked items shrink by a third.
            if 3 * len(self.left) <= 2 * last_rollout_size:
                last_rollout_size = len(self.left)
                packing = bins + best_fit_decreasing(self.left, self.capacity)
                if len(packing) < best_bin_count:
                    self.spare -= (best_bin_count - len(packing)) * self.capacity
                    best_bin_count = len(packing)
                    yield packing
            if self.left:
                branches.append(self._next_bins())

    def _next_bins(self) -> Iterator[list[int]]:
        """Yield undominated bins holding the longest item, fullest first, within the waste budget.

        While a bin is being explored, its items are removed from ``self.left``.
        """
        longest = self.left.pop()
        free_space = self.capacity - longest
        waste = 0
        while waste <= min(free_space, self.spare) and self.steps_left > 0:
            for completion in self._fillings(free_space - waste, free_space):
                if waste <= self.spare and not self._dominated(completion, waste):
                    self.spare -= waste
                    yield [longest, *completion]
                    self.spare += waste
            waste += 1
        self.left.append(longest)

    def _fillings(self, target_sum: int, max_length: int) -> Iterator[list[int]]:
        """Yield every multiset of unpacked lengths that sums to ``target_sum``, longest first.

        Each multiset is removed from ``self.left`` before it is yielded and restored on backtracking.
        """
        selected: list[int] = []
        unpacked = self.left
        while self.steps_left > 0:
            self.steps_left -= 1
            if target_sum == 0:
                yield selected
            index = bisect_right(unpacked, min(target_sum, max_length))
            if index and unpacked[index - 1] != target_sum:
                index = bisect_right(unpacked, target_sum - unpacked[0], hi=index)
            if index:
                max_length = unpacked.pop(index - 1)
                selected.append(max_length)
                target_sum -= max_length
            elif selected:
                insort(unpacked, selected[-1])
                target_sum = target_sum + selected[-1]
                max_length = selected.pop() - 1
            else:
                return

    def _dominated(self, completion: list[int], waste: int) -> bool:
        """Check if an unpacked item could extend ``completion`` or replace one, two or all of its items."""
        dominating_ranges = [
            (1, waste),
            *((length + 1, length + waste) for length in set(completion)),
        ]
        if len(completion) > 1:
            pairs = {
                *combinations(set(completion), 2),
                *zip(completion, completion[1:]),
            }
            dominating_ranges += [
                (total, total + waste) for total in {*map(sum, pairs), sum(completion)}
            ]
        unpacked = self.left
        return any(
            bisect_left(unpacked, low) < bisect_right(unpacked, high)
            for low, high in dominating_ranges
        )
