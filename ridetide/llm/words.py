"""Tokenize Arrow strings into dictionary-encoded words, avoiding per-word Python loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridetide.llm.ragged import (
    RaggedBuffer,
    mix64,
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
)

# Target text size per batch, which bounds task memory. A single text is never split.
SLICE_BYTES = 4 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Tokenized texts: the words of text ``i`` are ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def get_byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for start, end in split_by_size(get_byte_lengths(batch["text"]), max_bytes):
            yield batch[start:end]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text produces no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().dictionary_encode()
    codes = tokens.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_idx = np.flatnonzero(codes == tokens.dictionary.index("").as_py())
    return TokenizedTexts(
        tokens.dictionary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )


def get_first_bytes(words: pa.Array) -> np.ndarray:
    """Return the first UTF-8 byte of each word, or 0 for an empty string."""
    data, offsets = _get_padded_buffers(words)
    return np.where(np.diff(offsets) > 0, data[offsets[:-1]], 0).astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed over all its bytes in 8-byte lanes."""
    data, offsets = _get_padded_buffers(words)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lane_counts = np.diff(offsets) // 8 + 1
    lanes = concat_ranges(0, lane_counts)
    starts = np.repeat(offsets[:-1], lane_counts) + 8 * lanes
    lengths = np.minimum(np.repeat(offsets[1:], lane_counts) - starts, 8)
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[lengths]) + mix64(9 * lanes + lengths)
    )
    return mix64(np.add.reduceat(hashes, lengths_to_offsets(lane_counts)[:-1]))


class WordTable:
    """A linear-probing hash table of up to ``capacity`` words, with ids in insertion order."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._words = RaggedBuffer(np.uint8)
        self._slots = np.full(2 << capacity.bit_length(), -1, np.int32)

    def __len__(self) -> int:
        return len(self._words)

    def add(self, words: pa.Array, hashes: np.ndarray) -> None:
        """Insert words with their ``hash_words`` hashes. Words must be distinct and not present."""
        if len(self) + len(words) > self.capacity:
            raise ValueError("the table is full")
        word_ids = len(self) + np.arange(len(words))
        slots = hashes.view(np.int64)
        self._words.extend(*_get_padded_buffers(words))
        while len(word_ids):
            slots = slots & (len(self._slots) - 1)
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = word_ids[is_free]
            has_collision = self._slots[slots] != word_ids
            word_ids = word_ids[has_collision]
            slots = slots[has_collision] + 1

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's id, or -1 if absent. Bytes are compared to resolve hash collisions."""
        words = words.cast(pa.large_binary())
        vocab = self._words.as_binary()
        word_ids = np.full(len(words), -1)
        rows = np.arange(len(words))
        slots = hashes.view(np.int64)
        while len(rows):
            entries = self._slots[slots & (len(self._slots) - 1)]
            rows = rows[entries >= 0]
            slots = slots[entries >= 0]
            entries = entries[entries >= 0]
            is_match = pc.equal(vocab.take(entries), words.take(rows)).to_numpy(
                zero_copy_only=False
            )
            word_ids[rows[is_match]] = entries[is_match]
            rows = rows[~is_match]
            slots = slots[~is_match] + 1
        return word_ids


def _get_padded_buffers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer, padded with eight trailing zero bytes, and the word offsets."""
    words = words.cast(pa.large_binary())
    if not len(words):
        return np.zeros(8, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = words.buffers()
    padded = np.concatenate(
        [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
    )
    return padded, np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
