"""Train a hashed maximum-entropy language model on a whole corpus, and score texts with it.

Training uses iterative parameter mixing (McDonald et al., "Distributed Training Strategies for the
Structured Perceptron", 2010). Partitions are split across a few training rounds. In each round,
tasks run gradient steps on their texts from the current weights, and Spark averages the deltas.

A token's probability is that of its outcome given the previous two words, times its share of the
outcome's smoothed count. Every token therefore has a probability, regardless of vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    spark_partition_id,
)

from ridetide.llm.execution import (
    ship_package,
    materialize,
    stored_steps,
    text_or_empty,
)
from ridetide.llm.maxent import FAN_OUT, MaxEntModel, hash_context_features
from ridetide.llm.ragged import as_binary, lengths_to_offsets, segment_sums
from ridetide.llm.vocabulary import PSEUDO_COUNT, Vocabulary, count_tokens, split_tokens
from ridetide.llm.words import TokenizedTexts, rebatch_by_text_size
from ridetide.llm.worker_memory import release_memory_after_task
from ridetide.operators.joins import large

_SLICE_BYTES = 2 << 20
_PAGE_ROWS = 1024
_TASKS_PER_MERGE_GROUP = 1024

# Delta for one row of a weight page: contributing tasks, update count and mean weight change.
_DELTA_DTYPE = np.dtype(
    [("row", "<u2"), ("tasks", "<u4"), ("updates", "<f4"), ("change", "<f2", FAN_OUT)]
)
_DELTAS_SCHEMA = "page long, group long, changes binary"
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_listed long, log_counts double, log_rest double, "
    "unlisted array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Materialized counts of all training tokens, and the vocabulary and predictor to broadcast."""

    counts: DataFrame
    vocabulary: Vocabulary
    predictor: MaxEntModel


def train_language_model(
    docs: DataFrame,
    table_bits: int = 18,
    waves: int = 3,
    max_listed_tokens: int = 1_000_000,
) -> LanguageModel:
    """Train on every token in ``text`` over ``waves`` rounds; other columns are ignored.

    Null texts are treated as empty, and rows are not deduplicated. With empty input, all tokens are
    unknown. The weights take ``2 ** table_bits`` times 64 bytes and vary slightly with the input
    partitioning. ``max_listed_tokens`` caps the broadcast token counts; the rest are looked up
    with a join, which gives the same result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(text_or_empty().alias("text"))
    counts = materialize(count_tokens(texts))
    vocabulary = Vocabulary.of(counts, max_listed_tokens)
    predictor = MaxEntModel.untrained(vocabulary.outcome_mass, table_bits)
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    for round_idx in range(waves):
        round_texts = texts.filter(spark_partition_id() % waves == round_idx)
        _train_round(round_texts, vocabulary_bc, predictor)
    vocabulary_bc.destroy()
    return LanguageModel(counts, vocabulary, predictor)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each (doc_id, text) row, returning doc_id, n_tokens, n_known, base_score and score.

    ``score`` is the text's log10 probability, including the end-of-text token. ``base_score`` is
    the unigram baseline with add-0.5 smoothing. ``n_known`` counts the tokens seen in training.
    Null and empty texts contain only the end-of-text token. IDs may be null or duplicated, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = model.vocabulary
    ship_package(spark)
    model_bc = spark.sparkContext.broadcast((vocabulary, model.predictor))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            yield _compute_partial_scores(batch, *model_bc.value)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    scored = texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    model_bc.destroy()

    # Tokens outside the broadcast vocabulary were scored as unknown; correct from the full counts.
    unlisted = scored.select("row", explode("unlisted").alias("token"))
    rare_tokens_by_row = unlisted.join(large(model.counts), "token").groupBy("row")
    corrections = rare_tokens_by_row.agg(
        count("*").alias("n_rare"),
        F.sum(log10(1 + col("count") / PSEUDO_COUNT)).alias("log_rare"),
    )
    log_counts = expr("log_counts + nvl(log_rare, 0)")
    smoothed_total = vocabulary.total_tokens + PSEUDO_COUNT * (
        vocabulary.distinct_tokens + 1
    )
    return scored.join(large(corrections), "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_listed + nvl(n_rare, 0)").alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(smoothed_total)).alias("base_score"),
        (log_counts + col("log_rest")).alias("score"),
    )


class _Examples(NamedTuple):
    tokens: TokenizedTexts
    features: np.ndarray
    outcomes: np.ndarray
    distinct_counts: np.ndarray


def _build_examples(texts: pa.Array, vocabulary: Vocabulary) -> _Examples:
    tokens = split_tokens(texts)
    hashes, outcomes, counts = vocabulary.look_up(tokens.distinct)
    features = hash_context_features(hashes[tokens.codes], tokens.offsets)
    return _Examples(tokens, features, outcomes[tokens.codes], counts)


def _compute_partial_scores(
    batch: pa.RecordBatch, vocabulary: Vocabulary, predictor: MaxEntModel
) -> pa.RecordBatch:
    (distinct, codes, offsets), features, outcomes, counts = _build_examples(
        batch["text"], vocabulary
    )
    log_rest = predictor.log10_probabilities(features, outcomes)
    log_rest -= np.log10(vocabulary.outcome_mass)[outcomes]
    is_unlisted = (counts == 0)[codes]
    n_unlisted = segment_sums(is_unlisted, offsets)
    unlisted = distinct.take(codes[is_unlisted])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_listed": np.diff(offsets) - n_unlisted,
            "log_counts": segment_sums(
                np.log10(counts + PSEUDO_COUNT)[codes], offsets, np.float64
            ),
            "log_rest": segment_sums(log_rest, offsets, np.float64),
            "unlisted": pa.ListArray.from_arrays(
                lengths_to_offsets(n_unlisted), unlisted
            ),
        }
    )


def _train_round(
    texts: DataFrame, vocabulary_bc: Broadcast, predictor: MaxEntModel
) -> None:
    """Train a model copy per partition and apply the averaged deltas to ``predictor`` in place."""
    spark = texts.sparkSession
    predictor_bc = spark.sparkContext.broadcast(predictor)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        local_model = None
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            local_model = local_model or predictor_bc.value.copy()
            examples = _build_examples(batch["text"], vocabulary_bc.value)
            local_model.learn(examples.features, examples.outcomes)
        if local_model:
            yield _compute_page_deltas(predictor_bc.value, local_model)

    deltas = texts.mapInArrow(train_partition, _DELTAS_SCHEMA)
    # Aggregate in two stages to keep each merge task's input bounded as training tasks increase.
    for keys in (["page", "group"], ["page"]):
        deltas = deltas.groupBy(*keys).applyInArrow(_merge_deltas, _DELTAS_SCHEMA)
    with stored_steps(spark) as store:
        for page, _, packed in store(deltas).collect():
            merged = np.frombuffer(packed, _DELTA_DTYPE)
            rows = page * _PAGE_ROWS + merged["row"].astype(np.int64)
            predictor.weights[rows] += merged["change"]
            predictor.updates[rows] += merged["updates"] / merged["tasks"]
    predictor_bc.destroy()


def _compute_page_deltas(before: MaxEntModel, after: MaxEntModel) -> pa.RecordBatch:
    rows = np.flatnonzero(after.updates > before.updates)
    deltas = np.empty(len(rows), _DELTA_DTYPE)
    deltas["row"], deltas["tasks"] = rows % _PAGE_ROWS, 1
    deltas["updates"] = (after.updates - before.updates)[rows]
    deltas["change"] = (after.weights - before.weights)[rows]
    pages, sizes = np.unique(rows // _PAGE_ROWS, return_counts=True)
    group = np.full(
        len(pages), TaskContext.get().partitionId() // _TASKS_PER_MERGE_GROUP
    )
    packed = as_binary(
        deltas.view(np.uint8), lengths_to_offsets(sizes) * _DELTA_DTYPE.itemsize
    )
    return pa.record_batch({"page": pages, "group": group, "changes": packed})


def _merge_deltas(page: pa.Table) -> pa.Table:
    """Average the deltas for each row of a page, weighted by each task's update count."""
    task_counts = np.zeros(_PAGE_ROWS, np.uint32)
    update_counts = np.zeros(_PAGE_ROWS)
    weighted_sums = np.zeros((_PAGE_ROWS, FAN_OUT))
    for packed in page["changes"]:
        deltas = np.frombuffer(packed.as_py(), _DELTA_DTYPE)
        task_counts[deltas["row"]] += deltas["tasks"]
        update_counts[deltas["row"]] += deltas["updates"]
        weighted_sums[deltas["row"]] += deltas["change"] * deltas["updates"][:, None]
    rows = np.flatnonzero(task_counts)
    merged = np.empty(len(rows), _DELTA_DTYPE)
    merged["row"], merged["tasks"], merged["updates"] = (
        rows,
        task_counts[rows],
        update_counts[rows],
    )
    merged["change"] = weighted_sums[rows] / update_counts[rows, None]
    return (
        page[:1]
        .select(["page", "group"])
        .append_column("changes", [[merged.tobytes()]])
    )
