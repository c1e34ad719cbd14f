"""Character-level interpolated Kneser-Ney models, stored as sorted arrays of n-gram hashes.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998), with one discount per order.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ridetide.llm.ragged import (
    hash_rows,
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
)
from ridetide.llm.words import get_byte_lengths

# Cost in bits under the uniform fallback, which covers characters unseen even at the lowest order.
UNIFORM_BITS = 16


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts.

    The n-grams of text ``i`` are the rows of ``distinct[codes[offsets[i] : offsets[i + 1]]]``.
    """

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def extract_character_ngrams(texts: pa.Array, order: int) -> Ngrams:
    """Extract the n-gram of code points ending at each character of each text.

    Texts are lowercased and padded with spaces at both ends. Each run of non-letter ASCII
    characters collapses to one space, since digits and punctuation say little about the language.
    """
    return _extract_ngrams(
        [f"{' ' * order}{text} " for text in _lowercase_texts(texts)], order
    )


def iter_ngram_slices(
    texts: pa.Array, order: int, slice_size: int
) -> Iterator[tuple[slice, Ngrams]]:
    """Yield the output of ``extract_character_ngrams`` in slices, each with its row range.

    A slice holds at most about twice ``slice_size`` n-grams. Longer texts are split across slices,
    since n-grams take roughly 30 times as much memory as the text.
    """
    byte_lengths = get_byte_lengths(texts)
    for start, end in split_by_size(byte_lengths, slice_size):
        # Only the last text in a batch can be oversized.
        split = end - 1 if byte_lengths[end - 1] > slice_size else end
        if start < split:
            yield slice(start, split), extract_character_ngrams(
                texts[start:split], order
            )
        for text in _lowercase_texts(texts[split:end]):
            for ngrams in _iter_chunked_ngrams(f"{text} ", order, slice_size):
                yield slice(split, end), ngrams


def _lowercase_texts(texts: pa.Array) -> list[str]:
    return pc.utf8_lower(texts.fill_null("")).to_pylist()


def _iter_chunked_ngrams(text: str, order: int, chunk_size: int) -> Iterator[Ngrams]:
    """Yield n-grams by chunk, carrying context over so chunk boundaries do not affect results."""
    context = " " * order
    for start in range(0, len(text), chunk_size):
        ngrams = _extract_ngrams([context + text[start : start + chunk_size]], order)
        if len(ngrams.codes):
            context = "".join(map(chr, ngrams.distinct[ngrams.codes[-1]]))
            yield ngrams


def _extract_ngrams(padded_texts: list[str], order: int) -> Ngrams:
    """Extract n-grams, using the first ``order`` characters of each text only as context."""
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(list(map(len, padded_texts)))
    context_lengths = np.full(len(padded_texts), order)
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    is_repeated_separator = is_separator & np.roll(is_separator, 1)
    is_repeated_separator[concat_ranges(offsets[:-1], context_lengths)] = False
    code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)[
        ~is_repeated_separator
    ]
    offsets -= np.searchsorted(np.flatnonzero(is_repeated_separator), offsets)

    windows = sliding_window_view(code_points, order)
    counts = np.diff(offsets) - order
    positions = concat_ranges(offsets[:-1] + 1, counts)
    encoded = pa.array(hash_rows(windows)[positions]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_positions = np.empty(len(encoded.dictionary), np.int64)
    distinct_positions[codes] = positions
    return Ngrams(windows[distinct_positions], codes, lengths_to_offsets(counts))


class HashArray(NamedTuple):
    """A lookup table from sorted hashes to numeric values."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing hashes."""
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class HashedNgrams:
    """Distinct n-gram suffix and context hashes, computed once and reused for all languages."""

    def __init__(self, ngrams: np.ndarray):
        self.orders = [
            [
                np.unique(hash_rows(part), return_inverse=True)
                for part in (suffix, suffix[:, :-1])
            ]
            for suffix in (
                ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1)
            )
        ]


class KneserNey:
    """A model fitted to distinct ``ngrams`` of the highest order and their ``counts``.

    For each order it stores the discounted n-gram probabilities and each context's backoff weight.
    Lower orders use continuation counts (distinct preceding characters), not occurrence counts.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._orders: list[tuple[HashArray, HashArray]] = []
        while ngrams.shape[1]:
            self._orders.insert(0, _apply_discounting(ngrams, counts))
            suffixes = ngrams[:, 1:]
            _, first_indices, counts = np.unique(
                hash_rows(suffixes), return_index=True, return_counts=True
            )
            ngrams = suffixes[first_indices]

    def bits(self, ngrams: HashedNgrams) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = 2.0**-UNIFORM_BITS
        for (discounted_probs, backoff_weights), hashed in zip(
            self._orders, ngrams.orders
        ):
            (suffixes, suffix_indices), (contexts, context_indices) = hashed
            backoff_prob = (
                backoff_weights.get(contexts, 1.0).astype(np.float64)[context_indices]
                * probability
            )
            probability = (
                discounted_probs.get(suffixes, 0.0)[suffix_indices] + backoff_prob
            )
        return -np.log2(probability)


def _apply_discounting(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[HashArray, HashArray]:
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    contexts, context_indices, successor_counts = np.unique(
        hash_rows(ngrams[:, :-1]), return_inverse=True, return_counts=True
    )
    context_totals = np.bincount(context_indices, counts)
    hashes = hash_rows(ngrams)
    sort_indices = np.argsort(hashes)
    discounted_probs = ((counts - discount) / context_totals[context_indices])[
        sort_indices
    ]
    return (
        HashArray(hashes[sort_indices], discounted_probs.astype(np.float32)),
        HashArray(
            contexts, (discount * successor_counts / context_totals).astype(np.float32)
        ),
    )
