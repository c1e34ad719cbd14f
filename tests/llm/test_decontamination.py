"""Test phrase search on the positional index against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ridetide.llm import queries
from ridetide.llm.decontamination import find_benchmark_matches, drop_contaminated
from ridetide.llm.phrase_index import document_key, write_postings
from ridetide.session import session_settings
from tests.llm.support import (
    count_by_columns,
    make_doc,
    make_edge_case_documents,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def items(*pairs) -> list[dict]:
    return [{"item_id": item_id, "text": text} for item_id, text in pairs]


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(row: dict, benchmark: list[dict]) -> tuple:
    doc_words = tokenize_words(row["text"])
    matched_positions = set()
    matched_item_ids = set()
    for item in benchmark:
        item_words = tokenize_words(item["text"])
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_item_ids.add(item["item_id"])
    sorted_ids = sorted(map(str, matched_item_ids - {None}))
    digest = hashlib.sha256(",".join(sorted_ids).encode()).hexdigest()
    return (
        row["doc_id"],
        len(doc_words),
        len(matched_positions),
        len(sorted_ids),
        digest,
        bool(matched_positions),
    )


@pytest.mark.parametrize("max_broadcast_rows", [10**6, 0])
def test_contamination_matches_brute_force(
    spark, folder_with, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("ridetide.llm.execution.MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(1)
    passage = generate_text(30, 1).split()
    benchmark = items(
        (2, " ".join(passage)),
        *[(10, " ".join(passage[15:]))] * 2,
        (3, "Café NOIR"),
        (3, "last"),
        (4, " ".join(rng.choices("ab", k=14))),
        (5, None),
        (6, "?!"),
        (7, generate_text(30, 907)),
        (None, "first"),
    )
    texts = [
        f"{generate_text(9, 2)} {', '.join(passage[3:28]).upper()}",
        " ".join(passage[:9] + ["gap"] + passage[9:18]),
        "café_noir CAFÉ noir",
        *(" ".join(rng.choices("ab", k=200)) for _ in range(8)),
    ]
    rows = (
        make_edge_case_documents()
        + [make_doc(*row) for row in enumerate(texts)]
        + [make_doc(None, texts[0])]
    )
    folder_with(benchmark, "benchmark", BENCHMARK_SCHEMA)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.benchmark_contamination(spark, folder_with(rows)).drop(
            "n_near_items"
        )
        assert count_by_columns(result_df, "*") == Counter(
            brute_force_contamination(row, benchmark) for row in rows
        )


def test_reports_near_matches_but_drops_only_exact_matches(spark, tmp_path):
    texts = [
        "so one two one rare five",
        "one two so one rare five",
        "one two one five rare",
        "one two so so so one rare five",
        "two one rare five",
    ]
    docs = table(spark, [make_doc(*row) for row in enumerate([*texts, "one two five"])])
    benchmark = table(spark, items((1, "One two one rare five.")), BENCHMARK_SCHEMA)
    matches = find_benchmark_matches(
        write_postings(docs, str(tmp_path / "postings")), benchmark
    )
    result_df = matches.join(docs.select("doc_id", document_key()), "doc_key")
    expected = [(0, 1, 5, True), (1, 0, 5, False), (2, 0, 4, False)]
    assert count_by_columns(result_df, "doc_id", "first", "last", "exact") == Counter(
        expected
    )
    decontaminated_df = drop_contaminated(docs, matches)
    assert decontaminated_df.dtypes == docs.dtypes
    assert sorted(count_by_columns(decontaminated_df, "doc_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("rows", "benchmark"), [([], items((1, "a"))), ([make_doc(1, "a")], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, folder_with, rows, benchmark):
    folder_with(benchmark, "benchmark", BENCHMARK_SCHEMA)
    result_df = queries.benchmark_contamination(spark, folder_with(rows)).drop(
        "n_near_items"
    )
    assert count_by_columns(result_df, "*") == Counter(
        brute_force_contamination(row, benchmark) for row in rows
    )
