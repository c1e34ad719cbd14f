"""Language identification and rejection using per-language character n-gram cross-entropy.

Models are fitted on a bounded sample of the labelled texts, but scoring uses the full text of every
document. A fifth of the sample is held out to calibrate the rejection thresholds and the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, row_number, xxhash64

from ridetide.llm.execution import Store, ship_package, stored_steps, text_or_empty
from ridetide.llm.kneser_ney import (
    UNIFORM_BITS,
    HashedNgrams,
    KneserNey,
    iter_ngram_slices,
)
from ridetide.llm.ragged import as_binary, from_binary, segment_sums
from ridetide.llm.worker_memory import release_memory_after_task

UNDETERMINED = "und"
MAX_LANGUAGES = 250

_SLICE_BYTES = 1 << 20
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted per-language models and their cross-entropy rejection thresholds (``limits``).

    For ``n`` characters, thresholds rise by ``noise / sqrt(n)`` bits, as short texts are noisier.
    """

    models: dict[str, KneserNey]
    order: int
    limits: np.ndarray | None = None
    noise: float = 0.0
    temperature: float = 1.0

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character, shaped (texts, languages), and each text's character count."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts))
        for rows, ngrams in iter_ngram_slices(texts, self.order, _SLICE_BYTES):
            hashed = HashedNgrams(ngrams.distinct)
            lengths[rows] += np.diff(ngrams.offsets)
            for lang_idx, model in enumerate(self.models.values()):
                ngram_bits = model.bits(hashed).take(ngrams.codes)
                bits[rows, lang_idx] += segment_sums(
                    ngram_bits, ngrams.offsets, np.float64
                )
        lengths = np.maximum(lengths, 1)
        return bits / lengths[:, None], lengths

    def verdicts(self, texts: pa.Array, has_letter: np.ndarray) -> pa.StructArray:
        """Return a prediction struct per text, with the fields documented in ``with_language``."""
        labels = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        min_bits = np.full(len(texts), np.nan)
        rejected = ~has_letter
        if self.models:
            bits, lengths = self.cross_entropies(texts.filter(has_letter))
            best_idx = bits.argmin(axis=1)
            threshold = self.limits[best_idx] + self.noise / np.sqrt(lengths)
            # Treat rejection as an extra class whose cross-entropy equals the threshold.
            posteriors = _compute_posteriors(
                np.column_stack([bits, threshold]), self.temperature
            )
            labels[has_letter] = np.array(list(self.models), object)[best_idx]
            score[has_letter], min_bits[has_letter] = posteriors[:, :-1].max(
                axis=1
            ), bits.min(axis=1)
            rejected[has_letter] = bits.min(axis=1) > threshold
        min_bits = pa.array(min_bits, from_pandas=True)
        columns = [pa.array(labels, pa.string()), score, min_bits, rejected]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "cross_entropy", "rejected"]
        )


def fit_language_identifier(
    labelled: DataFrame,
    order: int = 5,
    max_texts: int = 5_000,
    max_ngrams: int = 4_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit an identifier on the ``text`` and ``lang`` columns of ``labelled``, ignoring all others.

    Each language is fitted on a hash sample of at most ``max_texts`` distinct texts and keeps its
    most frequent n-grams, up to an equal share of ``max_ngrams``. Rows with no label or no letters
    are ignored. Thresholds are set to reject at most ``false_rejection_rate`` of each language's
    calibration texts.
    """
    ship_package(labelled.sparkSession)
    with stored_steps(labelled.sparkSession) as store:
        sample = store(_sample_texts(labelled, max_texts, store))
        languages = sorted(
            language for (language,) in sample.select("lang").distinct().collect()
        )
        ngrams_per_lang = max_ngrams // max(len(languages), 1)
        counts = store(
            _count_ngrams(sample.where("NOT calibrates"), order, ngrams_per_lang)
        )
        models = {}
        for language in languages:
            table = counts.where(col("lang") == language).toArrow()
            ngrams = from_binary(table["ngram"], np.uint32)[0].reshape(-1, order)
            models[language] = KneserNey(ngrams, table["count"].to_numpy())
        identifier = LanguageIdentifier(models, order)
        return _calibrate(identifier, sample.where("calibrates"), false_rejection_rate)


def with_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add or replace four prediction columns, computed from ``text`` alone.

    ``lang_pred`` is the language with the lowest ``cross_entropy``, with ties broken by name.
    ``score`` is its calibrated probability, and ``rejected`` is true if it exceeds its threshold.
    Null texts and texts with no letters are rejected as ``und`` with score 0. With no fitted
    models, all other texts are also ``und`` but not rejected. All rows are kept, even duplicates.
    """
    prediction = _predict_language(docs.sparkSession, identifier)
    column_names = ("lang_pred", "score", "cross_entropy", "rejected")
    return docs.withColumns({name: prediction[name] for name in column_names})


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that ``with_language`` would reject, without adding columns."""
    return docs.where(~_predict_language(docs.sparkSession, identifier)["rejected"])


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    ship_package(spark)
    identifier_bc = spark.sparkContext.broadcast(identifier)

    @arrow_udf(_PREDICTION_SCHEMA)
    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        release_memory_after_task()
        return identifier_bc.value.verdicts(
            texts, has_letter.to_numpy(zero_copy_only=False)
        )

    return identify(text_or_empty(), _has_letter())


def _sample_texts(labelled: DataFrame, max_texts: int, store: Store) -> DataFrame:
    """Sample each language's distinct texts by lowest hash; flag every fifth for calibration."""
    rows = labelled.where(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"), "text", xxhash64("text").alias("hash")
    )
    hashes = store(rows.select("lang", "hash").distinct())
    lang_counts = store(hashes.groupBy("lang").count())
    if (n_languages := lang_counts.count()) > MAX_LANGUAGES:
        raise ValueError(f"{n_languages} labels are too many to be languages")
    # Prefilter to about twice the sample size to bound each partition of the ranking window.
    is_candidate = (col("hash") / 2.0**64 + 0.5) * col("count") <= 2 * max_texts + 50
    rank = row_number().over(Window.partitionBy("lang").orderBy("hash"))
    ranked = (
        hashes.join(broadcast(lang_counts), "lang")
        .where(is_candidate)
        .withColumn("rank", rank)
    )
    sampled_hashes = broadcast(store(ranked.where(col("rank") <= max_texts)))
    sample = rows.join(sampled_hashes, ["lang", "hash"]).dropDuplicates(
        ["lang", "hash"]
    )
    return sample.select("lang", "text", (col("rank") % 5 == 0).alias("calibrates"))


def _count_ngrams(texts: DataFrame, order: int, max_ngrams: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, (distinct, codes, _) in iter_ngram_slices(
                    lang_texts, order, 2 * _SLICE_BYTES
                ):
                    ngrams = as_binary(
                        distinct.ravel(), np.arange(len(distinct) + 1) * order
                    )
                    columns = [
                        pa.repeat(language, len(ngrams)),
                        ngrams,
                        np.bincount(codes),
                    ]
                    yield pa.record_batch(columns, ["lang", "ngram", "count"])

    counts = texts.mapInArrow(count_partition, "lang string, ngram binary, count long")
    counts = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "ngram"))
    return counts.withColumn("rank", rank).where(col("rank") <= max_ngrams).drop("rank")


def _calibrate(
    identifier: LanguageIdentifier, texts: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    bits, lengths, label_mask = _score_calibration_texts(identifier, texts)
    # Languages with no calibration texts only reject text that is mostly in another script.
    thresholds = np.full(len(identifier.models), 0.75 * UNIFORM_BITS)
    if not label_mask.any():
        return replace(identifier, limits=thresholds)
    deviations = []
    for lang_idx in np.flatnonzero(label_mask.any(axis=0)):
        positives = bits[label_mask[:, lang_idx], lang_idx]
        negatives = bits[~label_mask[:, lang_idx], lang_idx]
        median_bits = np.median(positives)
        # Floor the threshold midway between the two medians, even if all positives fit well.
        midpoint = (
            median_bits + (np.median(negatives) if len(negatives) else UNIFORM_BITS)
        ) / 2
        thresholds[lang_idx] = max(
            midpoint, np.quantile(positives, 1 - false_rejection_rate, method="higher")
        )
        deviations.append(
            (positives - median_bits) * np.sqrt(lengths[label_mask[:, lang_idx]])
        )

    # Smooth the targets, as in Platt scaling, to avoid overconfidence on a small calibration set.
    smoothing = 1 / (len(bits) + 2)
    targets = (1 - smoothing) * label_mask + smoothing / label_mask.shape[1]

    def log_loss(temperature: float) -> float:
        return -(
            targets * np.log(_compute_posteriors(bits, temperature) + 1e-300)
        ).sum()

    # Three standard deviations, estimated from the median absolute deviation (MAD).
    noise = 3 * 1.4826 * np.median(np.abs(np.concatenate(deviations)))
    temperature = min(np.geomspace(0.02, 5, 40), key=log_loss)
    return replace(identifier, limits=thresholds, noise=noise, temperature=temperature)


def _score_calibration_texts(
    identifier: LanguageIdentifier, texts: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cross-entropies, lengths and one-hot label mask of the calibration texts."""
    identifier_bc = texts.sparkSession.sparkContext.broadcast(identifier)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, lengths = identifier_bc.value.cross_entropies(batch["text"])
            offsets = np.arange(len(bits) + 1) * bits.shape[1]
            packed = as_binary(bits.astype(np.float32).ravel(), offsets)
            yield pa.record_batch(
                {"lang": batch["lang"], "bits": packed, "length": lengths}
            )

    table = texts.mapInArrow(
        score_partition, "lang string, bits binary, length double"
    ).toArrow()
    identifier_bc.unpersist()
    languages = np.array(list(identifier.models), object)
    bits = from_binary(table["bits"], np.float32)[0].astype(np.float64)
    label_mask = table["lang"].to_numpy()[:, None] == languages
    return bits.reshape(label_mask.shape), table["length"].to_numpy(), label_mask


def _compute_posteriors(bits: np.ndarray, temperature: float) -> np.ndarray:
    likelihoods = np.exp2((bits.min(axis=1, keepdims=True) - bits) / temperature)
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)
