"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many ids are packed into the other 60. A slot holds
``id + 1``. A slot of 0 is an escape: the id is read from a separate list, so that one large id does
not force wide slots on its neighbours. Words never span blocks, and each block's offsets are
stored, so any range of blocks can be decoded independently. Encoding and decoding are both
vectorized over all words with the same selector.
"""

from typing import NamedTuple

import numpy as np

from ridetide.llm.ragged import lengths_to_offsets

BLOCK_IDS = 1024

# Ids per word and bits per id, indexed by selector. Zero-width slots encode runs of id 0.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = np.uint64(60)


class PackedIds(NamedTuple):
    """Encoded ids. ``block_offsets[b]`` counts the words and escapes before block ``b``."""

    words: np.ndarray
    escapes: np.ndarray
    block_offsets: np.ndarray

    def take(self, start: int, end: int) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, decoding only the blocks that hold them."""
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        (start_word, start_escape), (end_word, end_escape) = self.block_offsets[
            [start_block, end_block]
        ]
        slots = _unpack(self.words[start_word:end_word])
        ids = slots - np.uint32(1)
        ids[slots == 0] = self.escapes[start_escape:end_escape]
        return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
    escape_positions = np.flatnonzero(ids >= _choose_escape_threshold(ids))
    slots = ids + np.uint32(1)
    slots[escape_positions] = 0
    selectors = _find_densest_selectors(slots)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector, word_indices in _group_by_selector(selectors):
        payloads = np.zeros(len(word_indices), np.uint64)
        word_starts = starts[word_indices]
        for slot in range(COUNTS[selector]):
            payloads |= slots[slot:].take(word_starts) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_indices] |= payloads
    block_bounds = np.arange(-(-len(ids) // BLOCK_IDS) + 1) * BLOCK_IDS
    block_offsets = np.column_stack(
        [np.searchsorted(pos, block_bounds) for pos in (starts, escape_positions)]
    )
    return PackedIds(words, ids[escape_positions], block_offsets.astype(np.uint32))


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    slots = np.ones(starts[-1], np.uint32)
    for selector, word_indices in _group_by_selector(selectors):
        payloads = words[word_indices]
        word_starts = starts[word_indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            slots[slot:][word_starts] = (
                payloads >> np.uint64(slot * width)
            ) & np.uint64(2**width - 1)
    return slots


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping zero-width selectors."""
    present = np.flatnonzero(
        (np.bincount(selectors, minlength=len(WIDTHS)) > 0) & (WIDTHS > 0)
    )
    return [(selector, np.flatnonzero(selectors == selector)) for selector in present]


def _choose_escape_threshold(ids: np.ndarray) -> int:
    """Estimate the smallest id at which 32-bit escapes cost less than widening every slot."""
    sample = ids[:: len(ids) // 50_000 + 1].copy()

    def estimate_bits(selector: int) -> float:
        num_escapes = np.count_nonzero(sample >= 2 ** int(WIDTHS[selector]) - 1)
        return 64 * len(sample) / COUNTS[selector] + 32 * num_escapes

    return (
        2
        ** int(
            WIDTHS[min(np.flatnonzero((WIDTHS > 0) & (WIDTHS < 32)), key=estimate_bits)]
        )
        - 1
    )


def _find_densest_selectors(slots: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most ids into a word starting there."""
    padding = -len(slots) % BLOCK_IDS
    blocks = np.pad(slots, (0, padding), constant_values=2**32 - 1).reshape(
        -1, BLOCK_IDS
    )
    selectors = np.full(blocks.shape, len(COUNTS) - 1, np.uint8)
    # If a selector fits, so do all higher selectors, so it is enough to count those that fit.
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        fits = blocks < 2**width if width else blocks == 1
        window_size = 1
        while window_size < count:
            step = min(window_size, count - window_size)
            fits = fits[:, :-step] & fits[:, step:]
            window_size = window_size + step
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits.view(np.uint8)
    return selectors.ravel()[: len(slots)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, scanning all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
