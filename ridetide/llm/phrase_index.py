"""Positional inverted index and phrase search, implemented with DataFrame functions only.

The index is partitioned by document: each task sorts the postings of its own documents by term.
Building it therefore needs no shuffle, and the posting list of a very frequent term is spread
across all files. Terms and documents are identified by 64-bit hashes.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    asc_nulls_first,
    col,
    collect_set,
    every,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from ridetide.llm.execution import (
    with_join_hint,
    prefilter_by_keys,
    materialize,
    stored_steps,
    text_or_empty,
    write_table,
)
from ridetide.operators.joins import large

# Every non-alphanumeric ASCII character is a word delimiter.
_DELIMITER_CHARS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# Posting lists are matched in pages of this many positions, so a page's bitmap fits in one integer.
_POSITIONS_PER_PAGE = 32
_ALIGNMENT_KEYS = ["doc_key", "phrase", "start"]


def document_key() -> Column:
    """Return a row's index key. Rows with the same ``doc_id`` and ``text`` are one document."""
    return xxhash64("doc_id", "text").alias("doc_key")


def words() -> Column:
    """Split ``text`` into words. Null text yields an empty array."""
    return array_remove(split(text_or_empty(), f"[{_DELIMITER_CHARS}]+"), "")


def term_of(word: Column) -> Column:
    """Hash a word to its term ID, lowercasing ASCII letters only."""
    slow_lower = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length(word) == F.length(word)
    return xxhash64(when(is_ascii, lower(word)).otherwise(slow_lower))


def write_postings(docs: DataFrame, folder: str) -> DataFrame:
    """Write and return a posting (term, doc_key, zero-based position) for each word in ``docs``."""
    occurrences = docs.select(document_key(), "text").select(
        "doc_key", posexplode(words()).alias("position", "word")
    )
    postings = occurrences.select(
        term_of(col("word")).alias("term"), "doc_key", "position"
    )
    return write_table(postings.sortWithinPartitions("term"), folder)


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Search the index for phrases, each given as a unique ``phrase`` ID and an array of ``terms``.

    Returns doc_key, phrase, the ``first`` and ``last`` matched positions, and an ``exact`` flag.
    Each occurrence of a phrase's rarest term anchors the expected positions of its other terms.
    The phrase matches if every term maps to a distinct word within ``slop`` of its expected
    position. Each term maps to its nearest occurrence, with ties going to the earlier one.

    Only the posting lists of a phrase's two rarest terms are shuffled in full. Those of its more
    frequent terms are probed at the few candidate positions where the two rarest align.
    """
    with stored_steps(postings.sparkSession) as store:
        phrase_terms = store(_rank_terms_by_rarity(postings, store(_slots(phrases))))
        candidates = store(_intersect_rarest(postings, phrase_terms, slop))
        expected_pos = expr("start + offset")
        probes = candidates.join(with_join_hint(phrase_terms), "phrase")
        probes = probes.withColumn(
            "page", _explode_pages(expected_pos - slop, expected_pos + slop)
        )
        filtered_postings = prefilter_by_keys(
            postings, candidates.select("doc_key").distinct()
        )
        filtered_postings = prefilter_by_keys(
            filtered_postings, phrase_terms.select("term").distinct()
        )
        filtered_postings = filtered_postings.withColumn(
            "page", _page_index(col("position"))
        )
        hits = probes.join(large(filtered_postings), ["doc_key", "page", "term"])
        hits = hits.withColumn("shift", col("position") - expected_pos).filter(
            F.abs("shift") <= slop
        )
        return materialize(_filter_complete_alignments(hits))


def _page_index(position: Column) -> Column:
    return floor(position / _POSITIONS_PER_PAGE).cast("int")


def _explode_pages(first_pos: Column, last_pos: Column) -> Column:
    return explode(sequence(_page_index(first_pos), _page_index(last_pos)))


def _slots(phrases: DataFrame) -> DataFrame:
    length = size("terms").alias("length")
    return phrases.select("phrase", length, posexplode("terms").alias("offset", "term"))


def _rank_terms_by_rarity(postings: DataFrame, phrase_terms: DataFrame) -> DataFrame:
    """Rank each phrase's terms by corpus frequency, with rank 1 for the rarest."""
    counts = (
        prefilter_by_keys(postings, phrase_terms.select("term").distinct())
        .groupBy("term")
        .count()
    )
    rarity_window = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("count"), "offset"
    )
    with_counts = phrase_terms.join(large(counts), "term", "left")
    return with_counts.withColumn("rarity", row_number().over(rarity_window)).drop(
        "count"
    )


def _intersect_rarest(
    postings: DataFrame, phrase_terms: DataFrame, slop: int
) -> DataFrame:
    """Find phrase starts anchored on the rarest term where the second rarest is within ``slop``.

    Both posting lists are shifted back by their term offsets and encoded as start position bitmaps.
    """
    start = expr("position - offset")
    tolerance = expr(f"IF(rarity = 1, 0, {slop})")
    page_start = col("page") * _POSITIONS_PER_PAGE
    # For a single-term phrase, the bitmap is intersected with itself.
    intersection = "bit_or(IF(rarity = 1, bits, 0)) & bit_or(IF(rarity = least(2, length), bits, 0))"
    return (
        postings.join(with_join_hint(phrase_terms.filter("rarity <= 2")), "term")
        .withColumn("page", _explode_pages(start - tolerance, start + tolerance))
        .withColumn("low", greatest(start - tolerance - page_start, lit(0)))
        .withColumn(
            "high", least(start + tolerance - page_start, lit(_POSITIONS_PER_PAGE - 1))
        )
        .withColumn("bits", expr("shiftleft(2L, high) - shiftleft(1L, low)"))
        .groupBy("doc_key", "phrase", "page")
        .agg(expr(intersection).alias("starts"))
        .filter("starts != 0")
        .withColumn("bit", explode(sequence(lit(0), lit(_POSITIONS_PER_PAGE - 1))))
        .filter("getbit(starts, bit) = 1")
        .select("doc_key", "phrase", (page_start + col("bit")).alias("start"))
    )


def _filter_complete_alignments(hits: DataFrame) -> DataFrame:
    """Keep the alignments in which every term matched a distinct position."""
    nearest_shift = min_by("shift", expr("2 * abs(shift) + int(shift > 0)")).alias(
        "shift"
    )
    terms = hits.groupBy(*_ALIGNMENT_KEYS, "length", "offset").agg(nearest_shift)
    alignments = terms.groupBy(*_ALIGNMENT_KEYS, "length").agg(
        collect_set(expr("start + offset + shift")).alias("positions"),
        every(col("shift") == 0).alias("exact"),
    )
    return alignments.filter("size(positions) = length").select(
        "doc_key",
        "phrase",
        array_min("positions").alias("first"),
        array_max("positions").alias("last"),
        "exact",
    )
