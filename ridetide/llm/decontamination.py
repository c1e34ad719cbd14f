"""Detect benchmark contamination by searching for benchmark n-grams in a positional index.

An n-gram is ten consecutive words of a benchmark item by default; a shorter item is one n-gram.
Null and empty texts have no words and never match. Duplicate items count once. An item with a null
id still contributes matched words, but is not listed. Document ids may be null or duplicated: each
row is evaluated on its own text. Other columns are ignored, and either table may be empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ridetide.llm.execution import with_join_hint, materialize
from ridetide.llm.phrase_index import document_key, find_phrases, term_of, words
from ridetide.operators.joins import join_group_aggregates, large


def find_benchmark_matches(
    postings: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 2
) -> DataFrame:
    """Find every occurrence of an n-gram from ``benchmark`` (item_id, text) in the indexed corpus.

    Returns doc_key, item_id, the ``first`` and ``last`` matched word positions, and ``exact``. An
    inexact match contains all the n-gram's words, with some displaced by up to ``slop`` positions.
    """
    items = benchmark.select("item_id", transform(words(), term_of).alias("words"))
    start_positions = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    terms = explode(
        transform(start_positions, lambda start: F.slice("words", start, ngram_size))
    )
    ngrams = items.filter(size("words") > 0).select("item_id", terms.alias("terms"))
    ngrams = materialize(ngrams.withColumn("phrase", xxhash64("terms")).distinct())
    matches = find_phrases(postings, ngrams.select("phrase", "terms").distinct(), slop)
    return matches.join(with_join_hint(ngrams.drop("terms")), "phrase").drop("phrase")


def build_contamination_report(
    docs: DataFrame, postings: DataFrame, matches: DataFrame
) -> DataFrame:
    """Report doc_id, n_words and ``n_hit`` (words in exact matches) for each row of ``docs``.

    ``items`` lists the items matched exactly, and ``near_items`` those with only inexact matches.
    """
    matched_positions = when(col("exact"), sequence("first", "last"))
    word_matches = matches.select(
        "doc_key",
        "item_id",
        "exact",
        explode_outer(matched_positions).alias("position"),
    )
    exact_items = collect_set(when(col("exact"), col("item_id")))
    match_stats = word_matches.groupBy("doc_key").agg(
        size(collect_set("position")).alias("n_hit"),
        sort_array(exact_items).alias("items"),
        sort_array(array_except(collect_set("item_id"), exact_items)).alias(
            "near_items"
        ),
    )
    doc_lengths = postings.groupBy("doc_key").agg(
        (F.max("position") + 1).alias("n_words")
    )
    doc_stats = doc_lengths.join(large(match_stats), "doc_key", "left")
    return join_group_aggregates(
        docs.select("doc_id", document_key()), doc_stats, ["doc_key"], "left"
    ).select(
        "doc_id",
        *(
            coalesce(name, lit(0)).cast("long").alias(name)
            for name in ("n_words", "n_hit")
        ),
        *(coalesce(name, array()).alias(name) for name in ("items", "near_items")),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no exact match, preserving all columns."""
    contaminated_keys = materialize(
        matches.filter("exact").select("doc_key").distinct()
    )
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return keyed_docs.join(with_join_hint(contaminated_keys), "doc_key", "anti").select(
        "row.*"
    )
