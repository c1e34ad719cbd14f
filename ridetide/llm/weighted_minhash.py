"""Improved consistent weighted sampling, and exact weighted Jaccard similarity.

Sampling follows Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching"
(2010): two weighted sets produce the same sample with a probability equal to their similarity.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from ridetide.llm.ragged import hash_rows, mix64, lengths_to_offsets

# An element's random values come from lookup tables, each indexed by different bits of its hash.
_TABLE_BITS = 12
_ELEMENT_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 2048


def compute_signature(
    hashes: np.ndarray, weights: np.ndarray, samples: int
) -> np.ndarray:
    """Return the weighted MinHash signature of one set of elements with positive weights.

    The signature contains the hashes of ``samples`` independent draws.
    """
    rates, shifts, exponentials_a, exponentials_b = _build_random_tables(samples)
    columns = np.arange(samples)
    min_cost = np.full(samples, np.inf, np.float32)
    signature = np.zeros(samples, np.uint64)
    for start in range(0, len(hashes), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        table_indices = _iter_table_indices(hashes[batch])
        rate = rates[next(table_indices)]
        shift = shifts[next(table_indices)]
        gamma = (
            exponentials_a[next(table_indices)] + exponentials_b[next(table_indices)]
        )
        level = np.floor(np.log(weights[batch, None], dtype=np.float32) / rate + shift)
        cost = np.log(gamma) - rate * (level - shift + 1)
        min_rows = cost.argmin(axis=0)
        candidates = hashes[batch][min_rows] + mix64(
            level[min_rows, columns].astype(np.int64)
        )
        signature = np.where(cost[min_rows, columns] < min_cost, candidates, signature)
        min_cost = np.minimum(min_cost, cost[min_rows, columns])
    return signature


def compute_band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket key per band, salted with the band index to keep bands distinct."""
    salted = np.column_stack(
        [samples.reshape(num_bands, -1), np.arange(num_bands, dtype=np.uint64)]
    )
    return hash_rows(salted).view(np.int64)


def meets_similarity_threshold(
    overlap: np.ndarray, total_weight: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether the weighted Jaccard similarity is at least ``threshold``.

    ``total_weight`` is the sum of both sets' weights.
    """
    return overlap / (total_weight - overlap) >= threshold


def compute_weighted_overlaps(
    elements: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    rows: slice,
    columns: slice,
) -> np.ndarray:
    """Return the pairwise intersection weights between the sets in ``rows`` and ``columns``.

    Each element has the same small integer weight in every set, so the sums are exact.
    """
    set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort(elements)
    _, counts = np.unique(elements[order], return_counts=True)
    order = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    starts = lengths_to_offsets(counts)
    membership = np.zeros((len(offsets) - 1, 0), np.float32)
    overlaps = (membership[rows] @ membership[columns].T).astype(np.float64)
    for start in range(0, len(counts), _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, len(counts))
        membership = np.zeros((len(offsets) - 1, end - start), np.float32)
        element_indices = np.repeat(np.arange(end - start), counts[start:end])
        membership[set_ids[order[starts[start] : starts[end]]], element_indices] = 1
        overlaps += (membership[rows] * weights[order[starts[start:end]]]) @ membership[
            columns
        ].T
    return overlaps


def _iter_table_indices(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for shift in range(0, 64 - _TABLE_BITS, _TABLE_BITS):
        yield (hashes.view(np.int64) >> shift) & (2**_TABLE_BITS - 1)


@lru_cache(maxsize=1)
def _build_random_tables(samples: int) -> tuple[np.ndarray, ...]:
    """Build tables of Gamma(2) rates, uniform shifts, and two exponentials that sum to Gamma(2)."""
    rng = np.random.RandomState(0)
    shape = (2**_TABLE_BITS, samples)
    samplers = (
        lambda: rng.gamma(2, size=shape),
        lambda: rng.uniform(size=shape),
        lambda: rng.exponential(size=shape),
        lambda: rng.exponential(size=shape),
    )
    return tuple(sampler().astype(np.float32) for sampler in samplers)
