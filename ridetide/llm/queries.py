"""Queries that run each corpus operator on a full table and summarize the result per input row."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    transform,
)

from ridetide.llm import web_archives
from ridetide.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from ridetide.llm.execution import materialize, text_or_empty
from ridetide.llm.language_id import fit_language_identifier, with_language
from ridetide.llm.lm_scoring import score_documents, train_language_model
from ridetide.llm.mixing import Weights, plan_mix
from ridetide.llm.near_duplicates import (
    assign_document_classes,
    cluster_near_duplicates,
)
from ridetide.llm.phrase_index import write_postings
from ridetide.llm.secret_ledger import BASE_RULES, SecretLedger
from ridetide.llm.sharding import assign_shard, write_shards
from ridetide.llm.text_encoder import TextEncoder
from ridetide.llm.token_files import read_token_files, write_token_files
from ridetide.llm.vector_search import search_graph_index, write_graph_index
from ridetide.session import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cycling_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return {source: 1 + i % 3 for i, source in enumerate(sources)}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix of at most three epochs."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), cycling_weights)
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table to token files and read back each document's position."""
    return token_checksums(read_table(spark, data_dir, "documents"))


def token_checksums(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's start offset, length and CRC-32.

    If ``folder`` is omitted, the files go to a scratch folder that lasts for the lifetime of the
    application. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, folder, TextEncoder(tokenizer_file, by_word=True), END_ID)
    tokenized = read_token_files(spark, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the base rules' findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, create_scratch_folder(spark, "ledger"))
    return ledger.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs = read_table(spark, data_dir, "documents")
    postings = write_postings(docs, f"{create_scratch_folder(spark, 'index')}/postings")
    matches = find_benchmark_matches(postings, read_table(spark, data_dir, "benchmark"))
    items = array_join(sort_array(col("items").cast("array<string>")), ",")
    return build_contamination_report(docs, postings, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = write_graph_index(
        vectors, f"{create_scratch_folder(spark, 'index')}/graphs"
    )
    return search_graph_index(index, vectors.filter(col("vec_id") % 20 == 0), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` fold from training."""
    docs = read_table(spark, data_dir, "documents")
    identifier = fit_language_identifier(docs.filter(~_is_in_fold(0)))
    predictions = with_language(
        docs.select("doc_id", _is_in_fold(0), "text"), identifier
    )
    return materialize(predictions.drop("text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to web archive packages and read back each page's record."""
    pages = read_table(spark, data_dir, "pages")
    packages = web_archives.write_packages(
        pages, create_scratch_folder(spark, "packages")
    )
    records = web_archives.read_records(web_archives.read_indexes(packages))
    digests = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = materialize(records.withColumns(digests).drop("payload"))
    resolved = web_archives.resolve_revisits(records, list(digests))
    return resolved.select("page_id", *digests, "record_type", "refers_to")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum ID and size of its exact and near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    return assign_document_classes(docs, cluster_near_duplicates(docs))


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Return each document's written shard and slot, and its shard under ``num_shards + 1``."""
    docs = read_table(spark, data_dir, "documents")
    sharded = write_shards(
        docs, f"{create_scratch_folder(spark, 'shards')}/documents", num_shards
    )
    content = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard(sharded, num_shards + 1).alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, excluding the 20% ``held_out`` fold from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_is_in_fold(1)))
    train_tokens = lit(model.vocabulary.total_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        _is_in_fold(1),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _is_in_fold(fold: int) -> Column:
    """Check whether the ID string's CRC-32 modulo 5 equals ``fold``. Null IDs are in no fold."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return remainder.eqNullSafe(fold).alias("held_out")
