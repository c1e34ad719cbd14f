"""Test token counts against a brute-force reference and LM scores on held-out synthetic text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridetide.llm import maxent, queries
from ridetide.llm.lm_scoring import score_documents, train_language_model
from ridetide.llm.words import WordTable, hash_words
from tests.llm.support import make_doc, make_edge_case_documents, generate_text, table
from tests.support import collect_records, values


def tokens_of(row: dict) -> list[bytes]:
    return [*(row["text"] or "").encode().lower().split(), b""]


def brute_force_lm_scores(rows: list[dict], train_rows: list[dict]) -> list[tuple]:
    counts = Counter(token for row in train_rows for token in tokens_of(row))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return sorted(
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.5) / total) for token in tokens),
        )
        for tokens in map(tokens_of, rows)
    )


def generate_skip_gram_triples(seed: int) -> list[str]:
    """Generate triples where the first word determines the last.

    Only a skip-gram feature can learn this dependency well.
    """
    rng = random.Random(seed)
    pair_ids = rng.choices(range(30), k=40)
    return [
        word
        for n in pair_ids
        for word in (f"open{n}", f"any{rng.randrange(900)}", f"shut{n}")
    ]


def test_word_table_handles_hash_collisions():
    words = pa.array(["a", "a\x00", "", "abcdefgh", "abcdefgh1", "1abcdefgh"])
    assert len(set(hash_words(words))) == len(words)
    word_table = WordTable(4)
    colliding_hashes = np.full(len(words), 2**64 - 1, np.uint64)
    word_table.add(words[1:5], colliding_hashes[1:5])
    assert word_table.find(words, colliding_hashes).tolist() == [-1, 0, 1, 2, 3, -1]


def test_probabilities_sum_to_one_before_and_after_training():
    rng = np.random.default_rng(1)
    outcomes = np.arange(maxent.OUTCOMES)
    mass = rng.exponential(size=len(outcomes))
    model = maxent.MaxEntModel.untrained(mass, table_bits=12)
    context = np.tile(rng.integers(2**30, size=(3, 1)), len(outcomes))
    initial_probs = 10 ** model.log10_probabilities(context, outcomes)
    assert initial_probs == pytest.approx(mass / mass.sum(), 1e-4)
    model.learn(context, np.full(len(outcomes), 77))
    trained_probs = 10 ** model.log10_probabilities(context, outcomes)
    assert trained_probs.sum() == pytest.approx(1, 1e-4) and trained_probs[77] > 0.9


@pytest.mark.parametrize("max_listed_tokens", [10**6, 20])
def test_counts_are_exact_regardless_of_max_listed_tokens(spark, max_listed_tokens):
    rows = make_edge_case_documents() + [
        make_doc(n, generate_text(50, n, "de").title(), "de") for n in range(40)
    ]
    train_df = table(spark, rows[1::2])
    model = train_language_model(
        train_df, 12, waves=1, max_listed_tokens=max_listed_tokens
    )
    vocabulary = model.vocabulary
    assert len(vocabulary.listed) <= max_listed_tokens
    smoothed_total = vocabulary.total_tokens + 0.5 * (vocabulary.distinct_tokens + 256)
    assert vocabulary.outcome_mass.sum() == pytest.approx(smoothed_total)
    scores_df = score_documents(table(spark, rows), model)
    actual = np.array(values(scores_df, "n_tokens", "n_known", "base_score", "score"))
    assert actual[:, :3] == pytest.approx(
        np.array(brute_force_lm_scores(rows, rows[1::2])), 1e-9
    )
    assert np.isfinite(actual[:, 3]).all() and (actual[:, 3] < 0).all()


def test_word_order_is_learned_across_partitions(spark):
    train_df = table(
        spark,
        [
            make_doc(seed, " ".join(generate_skip_gram_triples(seed)))
            for seed in range(900)
        ],
    )
    model = train_language_model(train_df, table_bits=16, waves=2)
    words = generate_skip_gram_triples(1_000)
    texts = [words, random.Random(1).sample(words, len(words))]
    docs_df = table(
        spark, [make_doc(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    scores_df = score_documents(docs_df, model)
    (_, base_score, ordered_score), (_, _, shuffled_score) = values(
        scores_df, "doc_id", "base_score", "score"
    )
    assert shuffled_score < base_score < ordered_score - 40


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = collect_records(queries.read_table(spark, sample_dir, "documents"))
    train_rows = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 != 1
    ]
    scores = collect_records(queries.language_model_scores(spark, sample_dir))
    actual = sorted(
        (row["n_tokens"], row["n_known"], row["base_score"]) for row in scores
    )
    assert np.array(actual) == pytest.approx(
        np.array(brute_force_lm_scores(rows, train_rows)), 1e-9
    )
    assert {row["train_tokens"] for row in scores} == {
        sum(len(tokens_of(r)) for r in train_rows)
    }
    beats_baseline = [
        row["score"] > row["base_score"] for row in scores if row["held_out"]
    ]
    assert (
        len(beats_baseline) == len(rows) - len(train_rows)
        and np.mean(beats_baseline) >= 0.9
    )


@pytest.mark.parametrize("rows", [[], [make_doc(1, "never seen")]])
def test_scoring_with_empty_training_set(spark, rows):
    model = train_language_model(table(spark, []), table_bits=10, waves=1)
    scores_df = score_documents(table(spark, rows), model)
    assert values(
        scores_df, "n_tokens", "n_known", "base_score"
    ) == brute_force_lm_scores(rows, [])
