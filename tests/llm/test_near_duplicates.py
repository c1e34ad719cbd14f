"""Test near-duplicate clustering against a brute-force pairwise comparison of synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ridetide.llm import near_duplicates, queries, shingles, similar_texts
from ridetide.llm.ragged import mix64
from ridetide.llm.weighted_minhash import compute_signature
from ridetide.session import session_settings
from tests.llm.support import (
    count_by_columns,
    make_doc,
    make_edge_case_documents,
    generate_text,
    table,
)


def apply_random_edits(
    text: str, num_edits: int, seed: int, choices: int = 10**6
) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(0, len(words), 6), num_edits):
        words[position] = f"edit{rng.randrange(choices)}"
    return " ".join(words)


def brute_force_near_duplicates(rows: list[dict]) -> Counter:
    counts = {}
    for text in {row["text"] or "" for row in rows}:
        words = text.encode().lower().split()
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for tf in counts.values() for shingle in tf)
    idf = near_duplicates.compute_idf_weights(
        np.arange(len(counts) + 1), len(counts)
    ).tolist()
    weights = {
        t: {s: n * idf[doc_freqs[s]] for s, n in tf.items()} for t, tf in counts.items()
    }
    totals = {t: sum(w.values()) for t, w in weights.items()}
    classes = {t: {t} for t in counts}
    for (left_text, left), (right_text, right) in combinations(weights.items(), 2):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if overlap / (totals[left_text] + totals[right_text] - overlap) >= 0.8:
            merged = classes[left_text] | classes[right_text]
            classes.update(dict.fromkeys(merged, merged))
    expected = Counter()
    for row in rows:
        ids = [
            r["doc_id"] for r in rows if (r["text"] or "") in classes[row["text"] or ""]
        ]
        expected[row["doc_id"], min(set(ids) - {None}, default=None), len(ids)] += 1
    return expected


@pytest.mark.parametrize("size", [3, 50, 2_000])
def test_minhash_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    hashes = mix64(np.arange(size))
    left, right = rng.integers(1, 1_000, (2, size))
    matches = compute_signature(hashes, left, 1_024) == compute_signature(
        hashes, right, 1_024
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert matches.mean() == pytest.approx(similarity, abs=0.05)


@pytest.mark.parametrize(("tile_texts", "links_per_task"), [(512, 10**6), (8, 10)])
def test_classes_match_brute_force(spark, monkeypatch, tile_texts, links_per_task):
    monkeypatch.setattr(similar_texts, "LINKS_PER_TASK", links_per_task)
    monkeypatch.setattr(similar_texts, "TILE_TEXTS", tile_texts)
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_BUCKET", 100_000)
    base = generate_text(100, 1)
    boilerplate = generate_text(80, 2)
    chain = [generate_text(200, 3)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], 3, step))
    texts = [
        # These are near the similarity threshold, so many are connected only through texts that
        # are not the representative of any LSH band.
        *(
            apply_random_edits(base, 2 + seed % 2, seed, choices=1)
            for seed in range(70)
        ),
        *(f"{boilerplate} {generate_text(40, seed)}" for seed in range(100, 130)),
        *chain,
        *[chain[0].upper().replace(" ", "\n")] * 40,
        *("a b c d e " * repeats for repeats in (10, 11, 30)),
        apply_random_edits(generate_text(60_000, 903), 50, 1),
        "a b",
        "A  b",
        "b a",
    ]
    rows = make_edge_case_documents() + [make_doc(*row) for row in enumerate(texts)]
    docs_df = table(spark, rows)
    expected = brute_force_near_duplicates(rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        classes = near_duplicates.cluster_near_duplicates(docs_df)
    assert (
        count_by_columns(near_duplicates.assign_document_classes(docs_df, classes), "*")
        == expected
    )

    deduplicated_df = near_duplicates.deduplicate_by_class(docs_df, classes)
    class_counts = Counter()
    for (_, class_id, size), member_count in expected.items():
        class_counts[(class_id,)] += member_count / size
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert dict(count_by_columns(deduplicated_df, "doc_id")) == pytest.approx(
        dict(class_counts)
    )


def test_near_duplicates_in_skewed_corpus_form_one_class(spark, folder_with):
    base = generate_text(200, 0)
    texts = [base, *(apply_random_edits(base, 2, seed) for seed in range(999))]
    texts += [generate_text(50, seed) for seed in range(1, 2_001)]
    folder = folder_with(make_doc(*row) for row in enumerate(texts))
    result_df = queries.near_duplicate_classes(spark, folder)
    assert count_by_columns(result_df, "class_size") == {(1_000,): 1_000, (1,): 2_000}


def test_empty_input_returns_no_classes(spark, folder_with):
    assert queries.near_duplicate_classes(spark, folder_with([])).collect() == []
