"""Bin packing by bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003).

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time, starting
from the largest remaining item and trying only undominated completions. Using one bin fewer than the incumbent sets
a budget for wasted capacity, and a branch is pruned as soon as it exceeds that budget.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items in descending size order, placing each in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        pos = bisect_left(residuals, (size, 0))
        if pos == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(pos)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Items over half the capacity each need their own bin. Residual capacity that smaller items cannot fill is waste.
    """
    ascending = sorted(sizes)
    cum_sizes = [0, *accumulate(ascending)]
    gaps = [capacity - size for size in reversed(ascending) if 2 * size > capacity]
    waste_bounds = (
        cum_gap - cum_sizes[bisect_right(ascending, gap)]
        for gap, cum_gap in zip(gaps, accumulate(gaps))
    )
    return -(-(cum_sizes[-1] + max([0, *waste_bounds])) // capacity)


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the item sizes per bin for an optimal packing, or the best one found within ``max_steps`` steps.

    The result always includes every item and never uses more bins than best-fit decreasing.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity, self._steps = capacity, max_steps
        self._left = sorted(sizes)
        self._total = sum(sizes)
        self._incumbent = best_fit_decreasing(sizes, capacity)
        self._bound = bin_count_lower_bound(sizes, capacity)
        self._filled: list[Bin] = []
        self._waste = 0

    def run(self) -> list[Bin]:
        """Run a depth-first search, keeping one completion generator per bin on the current path."""
        stack, max_depth = [self._fillings()], 0
        while stack and len(self._incumbent) > self._bound:
            completion = next(stack[-1], None)
            if completion is not None:
                self._fill(completion)
                stack.append(self._fillings())
                continue
            # If this path is complete or the deepest so far, pack any remaining items with best-fit decreasing.
            if not self._left or len(self._filled) > max_depth:
                max_depth = max(max_depth, len(self._filled))
                self._steps -= len(self._left)
                self._incumbent = min(
                    self._incumbent,
                    self._filled + best_fit_decreasing(self._left, self._capacity),
                    key=len,
                )
            stack.pop()
            if self._filled:
                self._unfill()
        return self._incumbent

    def _spare(self) -> int:
        """Return the remaining waste budget for a packing that improves on the incumbent."""
        return (len(self._incumbent) - 1) * self._capacity - self._total - self._waste

    def _fill(self, items: Bin) -> None:
        for size in items:
            del self._left[bisect_left(self._left, size)]
        self._filled.append(items)
        self._waste += self._capacity - sum(items)

    def _unfill(self) -> None:
        items = self._filled.pop()
        for size in items:
            insort(self._left, size)
        self._waste -= self._capacity - sum(items)

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item: full bins as found, then the rest by ascending waste."""
        if not self._left:
            return
        largest, partial_bins = self._left[-1], []
        for subset, waste in self._subsets(self._capacity - largest):
            if not self._is_dominated(subset, waste):
                items = (largest, *(self._left[index] for index in subset))
                if waste:
                    partial_bins.append((waste, len(items), items))
                else:
                    yield items
        for waste, _, items in sorted(partial_bins):
            if waste <= self._spare() and self._steps > 0:
                yield items

    def _subsets(self, residual: int) -> Iterator[tuple[list[int], int]]:
        """Yield (indices, waste) for subsets that fit ``residual`` within the waste budget, largest items first."""
        remaining = self._left
        subset = []
        end = len(self._left) - 1
        if residual <= self._spare():
            yield subset, residual
        while self._steps > 0 and self._spare() >= 0:
            self._steps -= 1
            end = bisect_right(remaining, residual, 0, end) - 1
            if end >= 0:
                subset.append(end)
                residual -= remaining[end]
                if residual <= self._spare():
                    yield subset, residual
            elif subset:
                size = remaining[subset.pop()]
                residual = residual + size
                end = bisect_left(remaining, size)
            else:
                return

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check whether an excluded item can be added, or replace a smaller item or several with no larger total.

        Any replaced items fit where that item would have gone, so the resulting completion is at least as good.
        """
        size_bits = sum_bits = 0
        for index in subset:
            sum_bits |= (size_bits | sum_bits) << self._left[index]
            size_bits |= 1 << self._left[index]
        # Bit n is set if an excluded item of size n would give a dominating completion.
        dominating_bits = _dilate_bits(sum_bits | 1, waste + 1) | _dilate_bits(
            size_bits << 1, waste
        )
        included, end = set(subset), len(self._left) - 1
        while dominating_bits:
            end = bisect_right(self._left, dominating_bits.bit_length() - 1, 0, end) - 1
            if end < 0:
                break
            if end not in included and dominating_bits >> self._left[end] & 1:
                return True
            dominating_bits &= (2 << self._left[end]) - 1
        return False


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` set bits, extending upwards from its position."""
    span = 1
    while span < width:
        bits |= bits << min(span, width - span)
        span *= 2
    return bits if width else 0
