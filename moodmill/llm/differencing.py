"""Balanced partitioning and bin packing using Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

# A bin is (total size, item indices). A partial partition is a heap of its non-empty bins.
Bin = tuple[int, list[int]]

_TARGET_FILL_RATIO = 0.995


def partition_balanced(sizes: Sequence[int], num_bins: int) -> list[Bin]:
    """Partition items into at most ``num_bins`` bins using the largest differencing method.

    Each item starts as its own partial partition. The two partitions with the widest range of bin
    sums are merged, pairing the largest bins with the smallest, until one partition remains.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tie_break, max_sum, bins = heapq.heappop(partitions)
        _, _, other_max_sum, other_bins = heapq.heappop(partitions)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        # The larger bins on each side pair with empty bins, so only the smallest need merging.
        overlap = range(len(bins) + len(other_bins) - num_bins)
        smallest = [heapq.heappop(bins) for _ in overlap]
        other_smallest = [heapq.heappop(other_bins) for _ in overlap][::-1]
        other_bins += [
            (a[0] + b[0], a[1] + b[1]) for a, b in zip(smallest, other_smallest)
        ]
        for merged in other_bins:
            heapq.heappush(bins, merged)
        max_sum = max(max_sum, other_max_sum, max(other_bins)[0])
        min_sum = bins[0][0] if len(bins) == num_bins else 0
        heapq.heappush(partitions, (min_sum - max_sum, tie_break, max_sum, bins))
    return partitions[0][3] if partitions else []


def pack_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into a small number of bins of size ``capacity``. Each item must fit in a bin.

    Starts from the lower bound on the bin count given by the total size. If any bin overflows,
    nearly full bins are closed and the remaining items are repartitioned with extra bins.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(
            f"an item of size {max(sizes)} exceeds the capacity {capacity}"
        )
    closed_bins: list[list[int]] = []
    items, extra_bins = list(range(len(sizes))), 0
    while items:
        item_sizes = [sizes[item] for item in items]
        min_bins = max(1, -(-sum(item_sizes) // capacity))
        bins = partition_balanced(item_sizes, min_bins + extra_bins)
        min_fill = _TARGET_FILL_RATIO * capacity if max(bins)[0] > capacity else 0
        remaining = []
        for total, members in bins:
            if min_fill <= total <= capacity:
                closed_bins.append([items[member] for member in members])
            else:
                remaining += [items[member] for member in members]
        items, extra_bins = sorted(remaining), extra_bins + 1 + extra_bins // 16
    return closed_bins
