"""Allocate a total across sources by weight, first as exact fractions and then as whole blocks."""

import heapq
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    shares = [Fraction(0)] * len(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), total * weights[source] / remaining_weight
        )
        total -= shares[source]
        remaining_weight -= weights[source]
    return shares


def allocate_sainte_lague(
    weights: Sequence[Fraction], num_blocks: int, caps: Sequence[int]
) -> list[int]:
    """Allocate blocks using the Sainte-Laguë method with per-source caps.

    Each block goes to the source below its cap with the highest ``weight / (2 * allocated + 1)``.
    Ties go to the earlier source. Blocks stay unallocated once all sources with a nonzero weight
    have reached their caps.
    """
    caps = [cap if weight else 0 for weight, cap in zip(weights, caps)]
    if num_blocks >= sum(caps):
        return caps
    allocated = _preallocate_seats(weights, num_blocks, caps)

    def make_heap_entry(source: int) -> tuple[Fraction, int]:
        return -Fraction(weights[source]) / (2 * allocated[source] + 1), source

    heap = sorted(
        make_heap_entry(source)
        for source, cap in enumerate(caps)
        if allocated[source] < cap
    )
    for _ in range(num_blocks - sum(allocated)):
        _, source = heapq.heappop(heap)
        allocated[source] += 1
        if allocated[source] < caps[source]:
            heapq.heappush(heap, make_heap_entry(source))
    return allocated


def allocate_shard_quotas(
    weights: Sequence[Fraction], num_blocks: int, caps: Sequence[int], num_shards: int
) -> np.ndarray:
    """Split blocks evenly across shards in allocation order, returning a row of quotas per shard.

    Increasing the total never reduces a source's allocation, so every prefix of the shards is
    itself a valid apportionment.
    """
    shard_offsets = [
        num_blocks * shard // num_shards for shard in range(num_shards + 1)
    ]
    cumulative_quotas = np.array(
        [allocate_sainte_lague(weights, offset, caps) for offset in shard_offsets],
        np.int64,
    )
    return np.diff(cumulative_quotas, axis=0)


def _preallocate_seats(
    weights: Sequence[Fraction], num_blocks: int, caps: Sequence[int]
) -> list[int]:
    """Allocate most blocks in bulk: those whose quotients are clearly above the final cutoff."""
    weight_array = np.array(weights, float)
    cap_array = np.array(caps)

    def allocate(blocks_per_weight: float) -> np.ndarray:
        return np.minimum(np.floor(weight_array * blocks_per_weight + 0.5), cap_array)

    low, high = 0.0, 1.0 / weight_array.sum()
    while allocate(high).sum() <= num_blocks:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if allocate(middle).sum() <= num_blocks else (low, middle)
        )
    # Scale down slightly so that near-ties are resolved with exact arithmetic.
    return allocate(low * (1 - 1e-12)).astype(np.int64).tolist()
