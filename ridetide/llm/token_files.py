"""Write a corpus as Simple-8b encoded token ids in ascending ``doc_id`` order, and read it back.

A folder holds one ``.s8b`` file per ``doc_id`` range, and a Parquet ``manifest`` with each file's
offset in the global token stream. A file is a sequence of segments. All numbers are little-endian:

    header          "S8B1", CRC-32 of the body, counts of documents, blocks, words, escapes (uint32)
    doc_ids         int64 per document
    words           uint64 each; see ``simple8b``
    escapes         uint32 each
    block offsets   two uint32 per block, plus a final pair: counts of preceding words and escapes
    lengths         uint32 per document: its token count, including the end id
    null ids        one byte per document: 1 if its doc_id is null
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from ridetide.llm import simple8b
from ridetide.llm.execution import (
    attempt_file_name,
    create_file,
    open_file,
    ship_package,
    text_or_empty,
    write_table,
)
from ridetide.llm.ragged import as_binary, lengths_to_offsets, split_by_size
from ridetide.llm.text_encoder import TextEncoder
from ridetide.llm.words import rebatch_by_text_size
from ridetide.llm.worker_memory import release_memory_after_task
from ridetide.sources.files import Folder

_MAGIC = b"S8B1"
_HEADER = struct.Struct("<4s5I")
_SECTION_TYPES = ("<i8", "<u8", "<u4", "<u4", "<u4", "?")
_DECODE_BATCH_SIZE = 1 << 18


def write_token_files(
    docs: DataFrame, folder: str, encoder: TextEncoder, end_id: int
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and write the token ids to a new ``folder``.

    Returns the manifest: file, documents, tokens, and the file's ``start`` offset in the stream.
    A null or empty text produces only the end id. Null doc ids sort last. Rows with duplicate doc
    ids are all written, ordered by text hash. Other columns are ignored. Empty input produces no
    token files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    target = Folder(spark, folder)
    target.make("")
    location = target.location
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_text_size(batches)
        if (first_batch := next(rebatched, None)) is None:
            return
        file_name = attempt_file_name(".s8b")
        num_docs = 0
        num_tokens = 0
        with create_file(f"{location}/{file_name}") as file:
            for batch in chain([first_batch], rebatched):
                ids, offsets = broadcast_encoder.value.encode(batch["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                file.write(_encode_segment(batch["doc_id"], ids, np.diff(offsets) + 1))
                num_docs, num_tokens = num_docs + len(batch), num_tokens + len(ids)
        entry = {"file": file_name, "documents": num_docs, "tokens": num_tokens}
        yield pa.RecordBatch.from_pylist(
            [entry | {"part": TaskContext.get().partitionId()}]
        )

    schema = "file string, documents long, tokens long, part long"
    files = _sort_by_doc_id(docs).mapInArrow(write_partition, schema)
    start = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    return write_table(
        files.withColumn("start", start).drop("part"), target.path("manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, ``start`` offset in the stream, n_tokens and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Corrupt or truncated files raise an error.
    """
    ship_package(spark)
    location = Folder(spark, folder).location

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_documents(
                f"{location}/{entry['file']}", entry["start"], entry["tokens"]
            )

    manifest = spark.read.parquet(f"{location}/manifest")
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return partitioned.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    # Exact duplicates can be in any order, so salt by source partition to spread them across tasks.
    rows = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("tie"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    sorted_rows = rows.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    return sorted_rows.select("doc_id", "text")


def _encode_segment(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    packed = simple8b.pack(ids)
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    sections = (doc_ids.fill_null(0).to_numpy(), *packed, lengths, is_null)
    body = b"".join(
        np.ascontiguousarray(*typed_section)
        for typed_section in zip(sections, _SECTION_TYPES)
    )
    counts = (
        len(doc_ids),
        len(packed.block_offsets) - 1,
        len(packed.words),
        len(packed.escapes),
    )
    return _HEADER.pack(_MAGIC, zlib.crc32(body), *counts) + body


def _read_segments(
    path: str,
) -> Iterator[tuple[pa.Array, simple8b.PackedIds, np.ndarray]]:
    with open_file(path) as file:
        while len(header := file.read(_HEADER.size)) == _HEADER.size:
            magic, checksum, num_docs, num_blocks, num_words, num_escapes = (
                _HEADER.unpack(header)
            )
            counts = (
                num_docs,
                num_words,
                num_escapes,
                2 * num_blocks + 2,
                num_docs,
                num_docs,
            )
            sizes = [
                count * np.dtype(dtype).itemsize
                for count, dtype in zip(counts, _SECTION_TYPES)
            ]
            body = file.read(min(sum(sizes), file.size()))
            if magic != _MAGIC or zlib.crc32(body) != checksum:
                raise ValueError(f"{path} is damaged")
            layout = zip(_SECTION_TYPES, counts, lengths_to_offsets(sizes))
            doc_ids, *encoded, block_offsets, lengths, is_null = (
                np.frombuffer(body, *spec) for spec in layout
            )
            packed = simple8b.PackedIds(*encoded, block_offsets.reshape(-1, 2))
            yield pa.array(doc_ids, mask=is_null), packed, lengths


def _read_documents(path: str, start: int, num_tokens: int) -> Iterator[pa.RecordBatch]:
    expected_end = start + num_tokens
    for doc_ids, packed, lengths in _read_segments(path):
        all_offsets = lengths_to_offsets(lengths)
        for start_doc, end_doc in split_by_size(lengths, _DECODE_BATCH_SIZE):
            offsets = all_offsets[start_doc : end_doc + 1]
            ids = packed.take(offsets[0], offsets[-1]).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start_doc:end_doc],
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": as_binary(ids, offsets - offsets[0]),
                }
            )
        start += all_offsets[-1]
    if start != expected_end:
        raise ValueError(
            f"{path} does not hold the {num_tokens} ids that the manifest lists"
        )
