"""Test apportionment against a sequential reference and source mixing on small synthetic corpora."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from ridetide.llm import mixing, queries
from ridetide.llm.apportionment import (
    allocate_capped_shares,
    allocate_sainte_lague,
    allocate_shard_quotas,
)
from tests.llm.support import (
    count_by_columns,
    make_doc,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_records

WEIGHTS = {"web": 1, "books": 2, "notes": 3}
CORPUS = [
    make_doc(doc_id, generate_text(20 + doc_id % 50, doc_id), source=source)
    for doc_id, source in enumerate(
        ["web"] * 300 + ["books"] * 90 + ["notes"] * 9 + ["spam"] * 5
    )
]


def allocate_seats_sequentially(votes, seats, caps) -> list[int]:
    winners = []
    for _ in range(seats):
        eligible = [
            n for n, vote in enumerate(votes) if vote and winners.count(n) < caps[n]
        ]
        if eligible:
            winners.append(
                max(
                    eligible, key=lambda n: Fraction(votes[n], 2 * winners.count(n) + 1)
                )
            )
    return winners


def test_apportionment_matches_known_values():
    assert allocate_sainte_lague([53_000, 24_000, 23_000], 7, [7, 7, 7]) == [3, 2, 2]
    assert allocate_capped_shares(Fraction(100), [1, 1, 2, 0], [90, 30, 10, 50]) == [
        60,
        30,
        10,
        0,
    ]


def test_shard_quotas_match_sequential_allocation():
    rng = random.Random(1)
    for _ in range(100):
        votes = rng.choices([0, 1, 3, 3, 5, 9, 1000], k=5)
        caps, seats = rng.choices([0, 2, 9, 99], k=5), rng.randint(0, 60)
        winners = allocate_seats_sequentially(votes, seats, caps)
        winners_by_shard = [
            winners[seats * shard // 4 : seats * (shard + 1) // 4] for shard in range(4)
        ]
        expected = [
            [shard.count(source) for source in range(5)] for shard in winners_by_shard
        ]
        assert allocate_shard_quotas(votes, seats, caps, 4).tolist() == expected


def test_sainte_lague_scales_to_large_seat_counts():
    assert allocate_sainte_lague([1, 2, 7], 10**12, [10**12] * 3) == [
        10**11,
        2 * 10**11,
        7 * 10**11,
    ]


@pytest.fixture(scope="module")
def mix(spark):
    return mixing.plan_mix(table(spark, CORPUS), WEIGHTS, shards=5)


def test_pieces_fill_shard_quotas_contiguously(mix):
    pieces = collect_records(mix.pieces)
    word_counts = Counter()
    for piece in pieces:
        word_counts[piece["source"], piece["shard"]] += piece["words"]
        assert (
            0
            <= piece["first_word"]
            < piece["first_word"] + piece["words"]
            <= piece["size"]
        )
    quotas = {
        (source, shard): blocks
        for source, shard, blocks in count_by_columns(mix.quotas, "*")
    }
    assert mix.block_words > 1
    assert word_counts == {
        key: blocks * mix.block_words for key, blocks in quotas.items()
    }
    for shard in range(5):
        shard_spans = sorted(
            (p["position"], p["words"]) for p in pieces if p["shard"] == shard
        )
        starts, sizes = zip(*shard_spans)
        assert starts == (0, *accumulate(sizes[:-1]))


def test_sources_are_resampled_evenly_to_capped_targets(mix):
    by_source = defaultdict(list)
    for row in collect_records(mix.taken()):
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    remaining = sum(sizes.values()) - 3 * sizes["notes"]
    targets = {
        "web": remaining / 3,
        "books": 2 * remaining / 3,
        "notes": 3 * sizes["notes"],
        "spam": 0,
    }
    for source, rows in by_source.items():
        assert rows[0]["target"] == pytest.approx(targets[source])
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source]) <= mix.block_words
        )
        repeats = [row["taken"] / row["size"] for row in rows]
        assert max(repeats) <= min(3, min(repeats) + 1)
        assert sum(not repeat.is_integer() for repeat in repeats) <= 1


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    def get_allocations(rows, seed):
        plan = mixing.plan_mix(
            table(spark, rows).repartition(7), WEIGHTS, shards=5, seed=seed
        )
        return count_by_columns(plan.taken(), "doc_id", "taken")

    assert (
        get_allocations(CORPUS[::-1], 0)
        == count_by_columns(mix.taken(), "doc_id", "taken")
        != get_allocations(CORPUS, 1)
    )


def test_apply_repeats_whole_rows(spark, mix):
    docs_df = table(spark, CORPUS)
    repeats = {
        row["doc_id"]: int(row["taken"] / row["size"] + 0.5)
        for row in collect_records(mix.taken())
    }
    mixed_df = mix.apply(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        {(row["doc_id"], row["text"]): repeats[row["doc_id"]] for row in CORPUS}
    )
    assert count_by_columns(mixed_df, "doc_id", "text") == expected


def test_mix_includes_edge_case_rows_and_orders_null_source_last(
    spark, folder_with, monkeypatch
):
    monkeypatch.setattr(mixing, "_COPIES_PER_TASK", 2)
    rows = make_edge_case_documents() + [
        make_doc(1, generate_text(30_000, 1), source="Web"),
        make_doc(2, "", source="é"),
    ]
    actual = collect_records(queries.source_mix(spark, folder_with(rows)))
    sizes = [
        (row["doc_id"], len(re.findall(r"[^ \t-\r]+", row["text"] or "")))
        for row in rows
    ]
    assert Counter((row["doc_id"], row["size"]) for row in actual) == Counter(sizes)
    remaining = sum(size for _, size in sizes) - 90
    targets = {"Web": remaining / 3, "web": 2 * remaining / 3, "é": 0, None: 90}
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    assert sum(row["taken"] for row in actual) == remaining + 90
    assert all(row["taken"] <= 3 * row["size"] for row in actual)


def test_empty_input_returns_empty_mix(spark, folder_with):
    assert queries.source_mix(spark, folder_with([])).collect() == []
