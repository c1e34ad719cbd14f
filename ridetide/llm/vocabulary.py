"""Compute exact token counts for a corpus, and map each token to a language model outcome.

Tokens are ASCII-lowercased words split on ASCII whitespace, plus one end token per text.
The full counts stay in a table; tasks receive only a bounded number of the most frequent tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, substring

from ridetide.llm.maxent import OUTCOMES
from ridetide.llm.words import (
    TokenizedTexts,
    WordTable,
    get_first_bytes,
    hash_words,
    split_words,
    rebatch_by_text_size,
)
from ridetide.llm.worker_memory import release_memory_after_task

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
PSEUDO_COUNT = 0.5

# The most frequent tokens each get a dedicated outcome. The rest are bucketed by first byte.
NUM_TOKEN_OUTCOMES = OUTCOMES - 256

_MAX_LISTED_BYTES = 64
_MAX_UNMERGED_COUNTS = 500_000


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text. A null or empty text produces only the end token."""
    distinct, codes, offsets = split_words(pc.ascii_lower(texts))
    if (end_code := distinct.index(END_TOKEN).as_py()) < 0:
        end_code = len(distinct)
        distinct = pa.concat_arrays([distinct, pa.array([END_TOKEN], distinct.type)])
    return TokenizedTexts(
        distinct,
        np.insert(codes, offsets[1:], end_code),
        offsets + np.arange(len(offsets)),
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the ``text`` column with its ``count``."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("token", use_threads=False)
        return groups.aggregate([("count", "sum")]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        buffered = []
        for batch in rebatch_by_text_size(batches):
            tokens = split_tokens(batch["text"])
            buffered.append(
                pa.table({"token": tokens.distinct, "count": np.bincount(tokens.codes)})
            )
            if sum(map(len, buffered)) > _MAX_UNMERGED_COUNTS:
                yield from merge_counts(buffered)
                buffered = []
        if buffered:
            yield from merge_counts(buffered)

    partial_counts = texts.mapInArrow(count_partition, "token string, count_sum long")
    return partial_counts.groupBy("token").agg(F.sum("count_sum").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """The top tokens (``listed``) by descending frequency, their ``counts``, and corpus totals.

    ``outcome_mass`` is the sum of smoothed token counts per outcome. Each shared outcome gets one
    extra pseudo-count for unseen tokens.
    """

    listed: WordTable
    counts: np.ndarray
    own_outcomes: int
    outcome_mass: np.ndarray
    total_tokens: int
    distinct_tokens: int

    @classmethod
    def of(cls, counts: DataFrame, max_size: int) -> "Vocabulary":
        """Build a vocabulary from a stored result of ``count_tokens``."""
        # Safe to collect: a corpus of n tokens has fewer than sqrt(2 n) distinct counts.
        histogram = sorted(
            counts.groupBy("count").agg(count("*")).collect(), reverse=True
        )
        frequencies, num_tokens = np.array(histogram, np.int64).reshape(-1, 2).T
        cutoff = int(frequencies[np.cumsum(num_tokens) > max_size].max(initial=0))
        in_vocab = (col("count") > cutoff) & (
            octet_length("token") <= _MAX_LISTED_BYTES
        )
        top_tokens = counts.filter(in_vocab).toArrow()
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        words = top_tokens["token"].combine_chunks()
        top_counts = top_tokens["count"].to_numpy()
        word_table = WordTable(len(words))
        word_table.add(words, hash_words(words))

        mass = np.full(OUTCOMES, 1e-20)
        mass[NUM_TOKEN_OUTCOMES:] = PSEUDO_COUNT
        by_first_byte = counts.groupBy(substring(col("token").cast("binary"), 1, 1))
        for first_byte, smoothed_count in by_first_byte.agg(
            F.sum(col("count") + PSEUDO_COUNT)
        ).collect():
            mass[NUM_TOKEN_OUTCOMES + int.from_bytes(first_byte)] += smoothed_count
        num_dedicated = min(len(top_tokens), NUM_TOKEN_OUTCOMES)
        mass[:num_dedicated] = top_counts[:num_dedicated] + PSEUDO_COUNT
        mass[NUM_TOKEN_OUTCOMES:] -= np.bincount(
            get_first_bytes(words[:num_dedicated]), mass[:num_dedicated], 256
        )
        return cls(
            word_table,
            top_counts,
            num_dedicated,
            mass,
            int(frequencies @ num_tokens),
            int(num_tokens.sum()),
        )

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's hash, outcome and count. Out-of-vocabulary tokens have count 0."""
        hashes = hash_words(tokens)
        ranks = self.listed.find(tokens, hashes)
        in_vocab = ranks >= 0
        counts = np.zeros(len(tokens), np.int64)
        counts[in_vocab] = self.counts[ranks[in_vocab]]
        has_dedicated_outcome = in_vocab & (ranks < self.own_outcomes)
        return (
            hashes,
            np.where(
                has_dedicated_outcome,
                ranks,
                NUM_TOKEN_OUTCOMES + get_first_bytes(tokens),
            ),
            counts,
        )
