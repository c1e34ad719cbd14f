"""Encode batches of texts as token ids with a pretrained tokenizer."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridetide.llm.ragged import RaggedBuffer, lengths_to_offsets
from ridetide.llm.words import WordTable, hash_words, split_words

# Cache limits. Frequent words tend to appear early; words that do not fit are simply re-encoded.
MAX_REMEMBERED_WORDS = 2_000_000
MAX_CACHED_ID_BYTES = 64 << 20

# A tokenizer call costs as much as encoding a word, so uncached words are batched with a separator.
_WORDS_PER_CALL, _MARK = 64, "~"

_EMPTY_IDS = np.empty(0, np.uint32)
_PROBE_TEXT = "  It's 42 °C:\tnaïve\n\nwords ,\r\nAND\vmore\fwords "


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens, truncation or padding.

    If the tokenizer drops whitespace and no token spans it, words can be encoded independently.
    In that case ``by_word`` produces the same ids several times faster by caching each word's ids.
    """

    def __init__(self, tokenizer_file: str, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = by_word
        self._known = WordTable(MAX_REMEMBERED_WORDS)
        self._known_ids = RaggedBuffer(np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = split_words(texts)
        _, byte_offsets, ids = (
            self._word_ids(words.distinct).take(words.codes).buffers()
        )
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[words.offsets] // _EMPTY_IDS.itemsize
        )
        return np.frombuffer(ids or b"", np.uint32, offsets[-1]), offsets

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        full_text, *words = tokenizer.encode_batch(
            [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
        )
        if self._by_word and full_text.ids != [
            token for word in words for token in word.ids
        ]:
            raise ValueError(
                "this tokenizer's ids depend on white space; do not encode by word"
            )
        return tokenizer

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids_of(text), np.uint32) for text in texts]
        return np.concatenate([_EMPTY_IDS, *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode words, falling back to ``_encode_each`` if a word has the separator's id."""
        separator_ids = self._ids_of(_MARK)
        ids = [_EMPTY_IDS]
        lengths = [np.empty(0, np.int64)]
        if len(separator_ids) != 1:
            return self._encode_each(words)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = np.array(
                self._ids_of(f" {_MARK} ".join(["", *batch, ""])), np.uint32
            )
            boundaries = np.flatnonzero(encoded == separator_ids[0])
            if len(boundaries) == len(batch) + 1:
                batch_ids = encoded[encoded != separator_ids[0]]
                offsets = boundaries - np.arange(len(boundaries))
            else:
                batch_ids, offsets = self._encode_each(batch)
            ids.append(batch_ids)
            lengths.append(offsets[1:] - offsets[:-1])
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value, encoding only the cache misses."""
        hashes = hash_words(words)
        cache_indices = self._known.find(words, hashes)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_words = words.take(misses)
        cached_ids = self._known_ids
        cached_ids.extend(*self._encode_words(new_words.to_pylist()))
        ids = cached_ids.as_binary().take(cache_indices)
        if (
            len(cached_ids) <= self._known.capacity
            and cached_ids.nbytes <= MAX_CACHED_ID_BYTES
        ):
            self._known.add(new_words, hashes[misses])
        cached_ids.truncate(len(self._known))
        return ids
