"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import collect_records

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "en": "th er in on an re ed ing ly wh ou st".split(),
    "de": "sch ei ung ich ver zu ä ö keit ge au tz".split(),
    "fr": "eau oi é è ç eux elle que ier ai ment vi".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key count size order origin tie digest block position term word number file task rank "
    "hash identity doc_key content original dimensions start"
).split()


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate pseudo-words from a language's syllables. Deterministic for a given seed."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
):
    """Build a row for the documents table."""
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_documents() -> list[dict]:
    """Build rows covering nulls in each column, empty and very long texts, duplicate rows and IDs."""
    return [
        make_doc(900, None),
        make_doc(901, ""),
        make_doc(902, " \t\r\n\v\f "),
        make_doc(903, generate_text(60_000, 903)),
        make_doc(904, "x" * 20_000),
        make_doc(905, "İSTANBUL ΟΔΟΣ é ́a KK \U0001f3a2\x00\x1c  end<|endoftext|>"),
        make_doc(906, generate_text(30, 906), lang=None, source=None),
        *[make_doc(907, generate_text(30, 907))] * 3,
        make_doc(907, generate_text(20, 908)),
        make_doc(None, generate_text(25, 909)),
        make_doc(None, None, None, None),
        make_doc(-(2**63), "first"),
        make_doc(2**63 - 1, "last"),
    ]


def table(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding columns with edge-case names and types."""
    base_df = spark.createDataFrame(pa.Table.from_pylist(list(rows), schema)).coalesce(
        3
    )
    extra_cols = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    return base_df.withColumns(extra_cols | {"odd.name": create_map(lit("a"), lit(1))})


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(tuple(row.values()) for row in collect_records(df.select(*columns)))
