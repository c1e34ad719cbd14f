"""Test jump consistent hashing against the published algorithm, and shard round trips."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import concat, lit

from ridetide.llm import queries, sharding
from ridetide.session import session_settings
from tests.llm.support import (
    count_by_columns,
    make_doc,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_records, values


def reference_jump_hash(key: int | None, num_shards: int) -> int:
    state = (key or 0) % 2**64
    shard = 0
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        state = (state * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((state >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 24, 100_000, 2**31 - 1])
def test_shard_assignment_matches_reference_jump_hash(spark, shards):
    rng = random.Random(1)
    keys = [0, 1, -1, 2**32 - 1, 2**63 - 1, -(2**63)]
    keys += [rng.randrange(-(2**63), 2**63) for _ in range(2_000)]
    df = table(spark, [make_doc(key, "") for key in keys])
    actual = values(
        df.withColumn("shard", sharding.assign_shard(df, shards)), "doc_id", "shard"
    )
    assert actual == sorted((key, reference_jump_hash(key, shards)) for key in keys)


@pytest.mark.parametrize("key", ["id", "name"])
def test_resharding_moves_rows_evenly_to_new_shards_only(spark, key):
    df = spark.range(24_000).withColumn("name", concat(lit("page-"), "id"))
    moved_counts = count_by_columns(
        sharding.find_rows_to_move(df, 10, 12, key), "shard"
    )
    assert dict(moved_counts) == pytest.approx({(10,): 2_000, (11,): 2_000}, rel=0.08)


def test_slots_are_contiguous_in_key_order_across_tasks_and_files(spark, folder_with):
    rows = [
        make_doc(i * 7 % 500, generate_text(3, i)) for i in range(500)
    ] + make_edge_case_documents()
    folder = folder_with(rows)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "15",
    }
    with session_settings(spark, settings):
        actual = collect_records(queries.document_shards(spark, folder))
    by_shard = defaultdict(list)
    for row in sorted(actual, key=lambda row: row["slot"]):
        assert row.pop("slot") == len(by_shard[row["shard"]])
        by_shard[row["shard"]].append((row["doc_id"] is not None, row["doc_id"]))
    assert all(keys == sorted(keys) for keys in by_shard.values())
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        (
            key,
            len(text) + 8,
            zlib.crc32(text),
            "key",
            reference_jump_hash(key, 24),
            reference_jump_hash(key, 25),
        )
        for key, text in contents
    )


def test_write_overwrites_shard_and_slot_and_preserves_other_columns(spark, tmp_path):
    docs_df = table(spark, [make_doc(5, "text")])
    preassigned_df = docs_df.withColumns({"shard": lit("old"), "slot": lit("old")})
    sharding.write_shards(preassigned_df, str(tmp_path / "shards"), 3)
    result_df = sharding.read_shards(spark, str(tmp_path / "shards"))
    assert collect_records(result_df) == [
        collect_records(docs_df)[0] | {"shard": reference_jump_hash(5, 3), "slot": 0}
    ]


def test_empty_input_returns_no_shards(spark, folder_with):
    assert queries.document_shards(spark, folder_with([])).collect() == []
