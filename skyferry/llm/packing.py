"""Best-fit-decreasing bin packing over a histogram of item sizes.

Best fit assigns equal-sized items to the same bin until no more fit, so they can be placed as a single batch. The
result is the same as placing items one at a time, but the cost depends only on the number of distinct sizes and bins.
"""

import random
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class Quota(NamedTuple):
    """Assignment of the items of a given ``size`` with zero-based indices in ``[first, stop)`` to a ``shard``."""

    size: int
    first: int
    stop: int
    shard: int


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Quota]:
    """Assign items in descending size order to the tightest-fitting bin, opening a new bin when none fits.

    ``histogram`` maps positive sizes to item counts. An item larger than ``capacity`` gets its own bin.
    """
    bins, num_bins, quotas = _BinTreap(), 0, []
    for size in sorted(histogram, reverse=True):
        assigned = 0
        while assigned < histogram[size]:
            free_space, shard = bins.take_tightest(size) or (capacity, num_bins)
            num_bins = max(num_bins, shard + 1)
            count = min(histogram[size] - assigned, max(free_space // size, 1))
            quotas.append(Quota(size, assigned, assigned + count, shard))
            assigned += count
            if free_space > count * size:
                bins.add(free_space - count * size, shard)
    return quotas


def pack_into(histogram: Mapping[int, int], num_shards: int) -> list[Quota]:
    """Pack items by searching for the minimum capacity where ``best_fit_decreasing`` uses at most ``num_shards`` bins.

    This is the MULTIFIT algorithm of Coffman, Garey and Johnson (1978). It keeps the maximum load low but may leave
    the last bins underfilled or empty, so the bins are rebalanced afterwards.
    """

    def try_pack(capacity: int) -> list[Quota] | None:
        quotas = best_fit_decreasing(histogram, capacity)
        return quotas if all(quota.shard < num_shards for quota in quotas) else None

    low = _balanced_load(histogram, num_shards) - 1
    step = 1
    while (best := try_pack(low + step)) is None:
        low, step = low + step, step * 4
    high = low + step
    while high - low > 1:
        mid = (high + low) // 2
        if (quotas := try_pack(mid)) is None:
            low = mid
        else:
            high, best = mid, quotas
    return _rebalance_shards(best, num_shards)


def _rebalance_shards(quotas: list[Quota], num_shards: int) -> list[Quota]:
    """Move items from the most loaded eligible bin to the least loaded bin until no move reduces their load gap."""
    bins = [Counter() for _ in range(num_shards)]
    loads = [0] * num_shards

    def update_bin(shard: int, size: int, count: int) -> None:
        bins[shard][size] += count
        loads[shard] += size * count

    def find_next_move() -> tuple[int, int, int, int] | None:
        target, *sources = sorted(range(num_shards), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            if sizes := [
                size for size, count in bins[source].items() if count and size < gap
            ]:
                size = min(sizes, key=lambda size: (abs(gap - 2 * size), size))
                return (
                    source,
                    target,
                    size,
                    min(bins[source][size], max(gap // (2 * size), 1)),
                )
        return None

    for quota in quotas:
        update_bin(quota.shard, quota.size, quota.stop - quota.first)
    for source, target, size, count in iter(find_next_move, None):
        update_bin(source, size, -count)
        update_bin(target, size, count)

    rebalanced, assigned = [], Counter()
    for shard, size_counts in enumerate(bins):
        for size, count in sorted((+size_counts).items(), reverse=True):
            rebalanced.append(
                Quota(size, assigned[size], assigned[size] + count, shard)
            )
            assigned[size] += count
    return rebalanced


def _balanced_load(histogram: Mapping[int, int], num_shards: int) -> int:
    """Return the mean load of the remaining bins after giving each item larger than that mean its own bin."""
    total = sum(size * count for size, count in histogram.items())
    for size in sorted(histogram, reverse=True):
        if size * num_shards <= total:
            break
        total = total - size * histogram[size]
        num_shards = num_shards - histogram[size]
    return max(1, -(-total // num_shards))


@dataclass
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


@dataclass
class _BinTreap:
    """Treap (a search tree balanced by random priorities) of non-full bins, keyed by free space and shard id."""

    _root: _Node | None = None
    _priorities: random.Random = field(default_factory=lambda: random.Random(0))

    def add(self, free_space: int, shard: int) -> None:
        left, right = _split_treap(self._root, (free_space, shard))
        self._root = _merge_treaps(
            _merge_treaps(left, _Node((free_space, shard), self._priorities.random())),
            right,
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the tightest bin that fits ``size`` and return its free space and shard id, or None if none fits."""
        too_small, candidates = _split_treap(self._root, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            free_space, shard = best_fit.key
            candidates = _split_treap(candidates, (free_space, shard + 1))[1]
        self._root = _merge_treaps(too_small, candidates)
        return best_fit and best_fit.key


def _split_treap(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with the keys less than ``key`` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge_treaps(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right
