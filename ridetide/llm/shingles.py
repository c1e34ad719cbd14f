"""Extract word shingles and compute their document frequencies across the corpus.

A corpus has about as many shingles as words and nearly all are unique, so they are not stored as
individual Spark rows. Instead, each *block* of texts packs its distinct shingle hashes into arrays,
which are shuffled to *buckets* by hash range. Each bucket sums the counts and emits only the
shingles that occur in more than one text.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ridetide.llm.ragged import (
    as_binary,
    from_binary,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    iter_runs,
)
from ridetide.llm.words import hash_words, split_words
from ridetide.llm.worker_memory import release_memory_after_task

TEXT_BYTES_PER_BUCKET = 4 << 20


class Shingles(NamedTuple):
    """Distinct shingle hashes per text, with their occurrence ``counts``.

    The sorted hashes of text ``i`` are ``hashes[offsets[i] : offsets[i + 1]]``.
    """

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def extract_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash every window of ``width`` words, lowercasing ASCII letters only.

    A text with fewer than ``width`` words, including an empty one, yields a single shingle.
    """
    vocabulary, codes, word_offsets = split_words(pc.ascii_lower(texts))
    padded = np.insert(
        hash_words(vocabulary)[codes], np.repeat(word_offsets[1:], width), 0
    )
    sizes = np.maximum(np.diff(word_offsets) - width + 1, 1)
    starts = word_offsets[:-1] + width * np.arange(len(texts))
    hashes = hash_rows(sliding_window_view(padded, width))[concat_ranges(starts, sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = hashes != np.roll(hashes, 1)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(hashes))
    return Shingles(hashes[run_starts], counts, np.searchsorted(run_starts, offsets))


def find_shared_shingles(texts: DataFrame, width: int, total_bytes: int) -> DataFrame:
    """For each ``block`` of ``text``, find its shingles that occur in multiple texts of the corpus.

    The output rows are consumed by ``lookup_document_frequencies``.
    """
    num_buckets = total_bytes // TEXT_BYTES_PER_BUCKET + 2

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        chunks = (
            b[start:end]
            for b in batches
            for start, end in iter_runs(b["block"].to_numpy())
        )
        for block, block_chunks in groupby(
            chunks, lambda chunk: chunk["block"][0].as_py()
        ):
            shingles = extract_shingles(
                pa.concat_arrays([chunk["text"] for chunk in block_chunks]), width
            )
            hashes, counts = np.unique(shingles.hashes, return_counts=True)
            bucket_ids, sizes = np.unique(
                hashes // np.uint64(2**64 // num_buckets + 1), return_counts=True
            )
            keys = {
                "bucket": bucket_ids.astype(np.int64),
                "block": np.full(len(bucket_ids), block),
            }
            yield pa.record_batch(
                keys | _pack_shingles(hashes, counts, lengths_to_offsets(sizes))
            )

    postings = texts.select("block", "text").mapInArrow(
        emit_postings, "bucket long, block long, hashes binary, counts binary"
    )
    output_schema = "block long, hashes binary, counts binary"
    return postings.groupBy("bucket").applyInArrow(
        _count_shared_shingles_by_block, output_schema
    )


def lookup_document_frequencies(
    hashes: np.ndarray, shared_shingles: pa.Table
) -> np.ndarray:
    """Look up each shingle's document frequency in its block's ``find_shared_shingles`` rows."""
    shared_hashes = pa.array(from_binary(shared_shingles["hashes"], np.uint64)[0])
    indices = pc.index_in(hashes, shared_hashes).fill_null(-1).to_numpy()
    return np.append(from_binary(shared_shingles["counts"], np.int64)[0], 1)[indices]


def _pack_shingles(
    hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {"hashes": as_binary(hashes, offsets), "counts": as_binary(counts, offsets)}


def _count_shared_shingles_by_block(bucket: pa.Table) -> pa.Table:
    release_memory_after_task()
    hashes, offsets = from_binary(bucket["hashes"], np.uint64)
    _, codes = np.unique(hashes, return_inverse=True)
    totals = np.bincount(codes, from_binary(bucket["counts"], np.int64)[0]).astype(
        np.int64
    )[codes]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    columns = {"block": bucket["block"]} | _pack_shingles(
        hashes[shared_indices], totals[shared_indices], offsets
    )
    return pa.table(columns).filter(np.diff(offsets) > 0)
