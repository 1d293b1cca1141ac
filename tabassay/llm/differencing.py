"""Bin-pack items into fixed-capacity windows using multiway differencing (Karmarkar and Karp, 1982)."""

import math
from collections import Counter
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

Window = tuple[int, list[int]]

# A window that is within capacity and reaches this fill ratio is not repacked.
TARGET_FILL_RATIO = 0.96
# Fraction by which the window count grows after an overflow.
WINDOW_GROWTH_RATE = 0.002


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows and return the item indices of each. Every size must be from 1 to `capacity`.

    Start from a lower bound on the window count and increase it whenever a window exceeds the capacity. Well-filled
    windows are finalized before each retry, so the extra capacity goes only to the items that need repacking.
    """
    items, packed = list(range(len(sizes))), []
    n_windows = window_count_lower_bound(sizes, capacity)
    while True:
        windows = largest_differencing(sizes, items, n_windows)
        if all(load <= capacity for load, _ in windows):
            return packed + [window_items for _, window_items in windows]
        items = []
        for load, window_items in windows:
            if TARGET_FILL_RATIO * capacity <= load <= capacity:
                packed.append(window_items)
                n_windows -= 1
            else:
                items += window_items
        n_windows += math.ceil(WINDOW_GROWTH_RATE * n_windows)


def window_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the window count.

    The bound uses the total size and, for each k, the number of items so large that at most k fit in one window.
    """
    lower_bound = math.ceil(sum(sizes) / capacity)
    n_large = 0
    for per_window, n_items in sorted(
        Counter(capacity // size for size in sizes).items()
    ):
        n_large += n_items
        lower_bound = max(lower_bound, math.ceil(n_large / per_window))
    return lower_bound


def largest_differencing(
    sizes: Sequence[int], items: Sequence[int], n_windows: int
) -> list[Window]:
    """Partition `items` (indices into `sizes`) into at most `n_windows` balanced windows, each as (load, items).

    Every item starts as a partial partition with one non-empty window. The two partitions with the largest difference
    between their maximum and minimum load are merged, pairing the heaviest windows with the lightest, until one
    remains. Empty windows are implicit, so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-sizes[item], item, sizes[item], [(sizes[item], [item])]) for item in items
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, tie_breaker, first_max, larger), (_, _, second_max, smaller) = heappop(
            partitions
        ), heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(first_max, second_max)
        overlap = range(len(larger) + len(smaller) - n_windows)
        larger_lightest = [heappop(larger) for _ in overlap]
        smaller_lightest = [heappop(smaller) for _ in overlap]
        for (load, window_items), (other_load, other_items) in zip(
            larger_lightest, reversed(smaller_lightest)
        ):
            smaller.append((load + other_load, window_items + other_items))
            max_load = max(max_load, load + other_load)
        for window in smaller:
            heappush(larger, window)
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heappush(partitions, (min_load - max_load, tie_breaker, max_load, larger))
    return partitions[0][3] if partitions else []
