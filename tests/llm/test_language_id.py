"""Test character n-gram models against their formula, and language ID on held-out synthetic text."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ridetide.llm import queries
from ridetide.llm.kneser_ney import (
    UNIFORM_BITS,
    HashedNgrams,
    KneserNey,
    extract_character_ngrams,
    iter_ngram_slices,
)
from ridetide.llm.language_id import (
    fit_language_identifier,
    with_language,
    drop_rejected,
)
from tests.llm.support import (
    SYLLABLES,
    count_by_columns,
    make_doc,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_records

CORPUS = [
    make_doc(n, generate_text(60, n, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 40)
]


def extract_char_ngrams(text: str, order: int) -> list[str]:
    ngrams = extract_character_ngrams(pa.array([text]), order)
    return ["".join(map(chr, ngram)) for ngram in ngrams.distinct[ngrams.codes]]


def compute_reference_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 2.0**-UNIFORM_BITS
    lower_order_prob = compute_reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    next_char_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not next_char_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(next_char_counts) * lower_order_prob
    ) / sum(next_char_counts)


def test_ngrams_ignore_case_digits_and_punctuation():
    assert extract_char_ngrams("1. Ab, 42 É", 3) == ["  a", " ab", "ab ", "b é", " é "]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aBİΣ .1\U0001f3a2", max_size=30)), st.integers(1, 12)
)
def test_sliced_ngrams_match_full_text_ngrams(texts, slice_size):
    actual = [[] for _ in texts]
    for row_slice, (distinct, codes, offsets) in iter_ngram_slices(
        pa.array(texts, pa.string()), 3, slice_size
    ):
        for ngrams, row_codes in zip(
            actual[row_slice], np.split(codes, offsets[1:-1]), strict=True
        ):
            ngrams += ("".join(map(chr, ngram)) for ngram in distinct[row_codes])
    assert actual == [extract_char_ngrams(text or "", 3) for text in texts]


def test_probabilities_match_kneser_ney_formula():
    train_text = generate_text(80, 1)
    test_text = f"{generate_text(10, 2)} {generate_text(5, 3, 'fr')}"
    train_ngrams, test_ngrams = (
        extract_character_ngrams(pa.array([text]), 4)
        for text in (train_text, test_text)
    )
    bits = KneserNey(train_ngrams.distinct, np.bincount(train_ngrams.codes)).bits(
        HashedNgrams(test_ngrams.distinct)
    )
    counts = Counter(extract_char_ngrams(train_text, 4))
    expected = [
        -math.log2(compute_reference_probability(ngram, counts))
        for ngram in extract_char_ngrams(test_text, 4)
    ]
    assert bits[test_ngrams.codes].tolist() == pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(table(spark, CORPUS + CORPUS[:1] * 60), max_texts=30)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    known_lang_docs = [
        make_doc(n, generate_text(8, -n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30, 500)
    ]
    unknown_lang_docs = [
        make_doc(0, text, "none")
        for text in ("это другой язык " * 5, "qxj vkp zzy bdk " * 5)
    ]
    docs = table(spark, known_lang_docs + unknown_lang_docs)
    results = collect_records(
        with_language(docs.withColumn("score", lit("old")), identifier)
    )
    for row in results:
        assert row["lang_pred"] in SYLLABLES and 0 <= row["score"] <= 1
        assert (
            row["rejected"] == (row["score"] < 0.5) == (row["lang"] != row["lang_pred"])
        )
    accepted_df = drop_rejected(docs, identifier)
    assert accepted_df.dtypes == docs.dtypes and accepted_df.count() == len(
        known_lang_docs
    )


def test_prediction_uses_full_text_not_just_prefix(spark, identifier):
    text = f"{generate_text(20_000, 1, 'de')} {generate_text(60_000, 2, 'fr')}"
    assert (
        with_language(table(spark, [make_doc(1, text)]), identifier).first().lang_pred
        == "fr"
    )


def test_peak_memory_is_bounded_for_large_text(identifier):
    texts = pa.array([f"{generate_text(2_000, 1)} " * 1_000])
    tracemalloc.start()
    _, (length,) = identifier.cross_entropies(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert length == len(texts[0].as_py()) and peak_bytes < 8 * length


def test_handles_edge_cases_and_does_not_leak_held_out_labels(spark, folder_with):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0

    rows = (
        CORPUS + make_edge_case_documents() + [make_doc(910, "12 + 3 = ½ \U0001f3a2")]
    )
    masked_rows = [
        row | {"lang": "leak"} if is_held_out(row["doc_id"]) else row for row in rows
    ]
    results = collect_records(
        queries.document_languages(spark, folder_with(masked_rows))
    )
    assert Counter(row["doc_id"] for row in results) == Counter(
        row["doc_id"] for row in rows
    )
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in results)
    undetermined = [row for row in results if row["lang_pred"] == "und"]
    assert {row["doc_id"] for row in undetermined} == {900, 901, 902, 910, None}
    assert all(row["rejected"] and row["score"] == 0 for row in undetermined)
    predicted = {row["doc_id"]: row["lang_pred"] for row in results}
    assert all(predicted[row["doc_id"]] == row["lang"] for row in CORPUS)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions_df = queries.document_languages(spark, sample_dir).filter(
        "held_out AND lang_pred != 'und'"
    )
    labelled_df = predictions_df.join(docs, "doc_id")
    results = collect_records(
        labelled_df.selectExpr("lang = lang_pred AS right", "rejected")
    )
    assert np.mean([row["right"] and not row["rejected"] for row in results]) >= 0.97


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([make_doc(1, "word", None)], [("und", False)]),
        ([make_doc(1, "word")], [("en", False)]),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    docs = table(spark, rows)
    result_df = with_language(docs, fit_language_identifier(docs))
    assert list(count_by_columns(result_df, "lang_pred", "rejected")) == expected
