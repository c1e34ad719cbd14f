"""Predict the risk that an operating ride is down at its next snapshot.

The logistic regression uses the ride's breakdown history, whether it has just reopened, and the
weather, with the effect of a storm depending on the ride's downtime in previous storms.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    rint,
    unix_date,
    when,
)

from ridetide.functions.categories import CONDITION_BANDS
from ridetide.functions.clock import HOUR, timestamp_literal, minutes_between, utc_date
from ridetide.functions.measures import ride_state
from ridetide.learning.linear import (
    INTERCEPT,
    define_metrics_table,
    linear_score,
    read_metrics,
    write_metrics,
)
from ridetide.operators.grains import deduplicate_readings, filter_with_ride_id
from ridetide.operators.joins import join_group_aggregates
from ridetide.operators.nearest_time import join_latest
from ridetide.operators.skew import by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS, sequence_pulls
from ridetide.session import checkpoint_dataframe, materialize_to_parquet
from ridetide.sources.tables import Table
from ridetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL = define_metrics_table("breakdown_model")
SCORES = define_metrics_table("breakdown_scores")
RISKS = Table(
    "breakdown_risks",
    "ride_id string, collected_at timestamp, went_down boolean, risk double",
)

FEATURES = (
    "calm_record",
    "has_just_reopened",
    "is_raining",
    "is_stormy",
    "storm_record",
)

MAX_SNAPSHOT_GAP_MINUTES = 90
MAX_WEATHER_AGE = 3 * HOUR

# Prior counts smooth the odds, so a single breakdown does not dominate a new ride's estimate.
PRIOR_BREAKDOWNS, PRIOR_PULLS = 1, 50
PRIOR_STORM_DOWNS, PRIOR_STORM_PULLS = 0.5, 2

# Rounding log odds to this step bounds the number of distinct examples, regardless of ride count.
LOG_ODDS_STEP = 0.05


def train(warehouse: Warehouse, examples: DataFrame, until: datetime) -> None:
    """Fit and store the model, using the examples whose outcome was known before ``until``.

    ``examples`` comes from ``build_breakdown_examples``. With no training examples, the model falls
    back to the ride's historical log odds alone.
    """
    train_df = _aggregate_weighted_examples(
        examples.filter(col("decided_at") < timestamp_literal(until)), FEATURES
    )
    weights = {INTERCEPT: 0.0, "calm_record": 1.0}
    if not train_df.isEmpty():
        feature_vector = array_to_vector(
            array(*[col(name).cast("double") for name in FEATURES])
        )
        estimator = LogisticRegression(
            weightCol="count", family="binomial", regParam=1e-5, tol=1e-4
        )
        model = estimator.fit(train_df.withColumn("features", feature_vector))
        weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        weights[INTERCEPT] = model.intercept
    write_metrics(warehouse, MODEL, weights)


def score(warehouse: Warehouse, examples: DataFrame, start: datetime) -> DataFrame:
    """Score examples from ``start`` on with the stored model; store and return their ``risk``."""
    risk = 1 / (1 + exp(-linear_score(read_metrics(warehouse, MODEL), FEATURES)))
    scoring_df = examples.filter(col("collected_at") >= timestamp_literal(start))
    return warehouse.store(RISKS, scoring_df.withColumn("risk", risk))


def evaluate(warehouse: Warehouse) -> dict[str, float | None]:
    """Store, log and return the area under the ROC curve of the stored risks."""
    risks = _aggregate_weighted_examples(warehouse.read(RISKS), ["risk"])
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    metrics = {
        "area_under_curve": None if risks.isEmpty() else evaluator.evaluate(risks)
    }
    write_metrics(warehouse, SCORES, metrics)
    log.info("breakdown risk: %s", metrics)
    return metrics


def build_breakdown_examples(waits: DataFrame, weather: DataFrame) -> DataFrame:
    """Build examples with ``FEATURES`` and the ``went_down`` label.

    Each example is a snapshot of an operating ride followed by another snapshot within
    ``MAX_SNAPSHOT_GAP_MINUTES``. Features use only rows collected up to the example's timestamp,
    and the historical log odds use only earlier days.
    """
    states = sequence_pulls(filter_with_ride_id(waits), ["ride_id"], ride_state())
    readings = deduplicate_readings(weather).select(
        "weather_at", "precipitation_mm", "weather_code"
    )
    snapshots = join_latest(
        states, readings, "collected_at", "weather_at", MAX_WEATHER_AGE
    ).select(
        "ride_id",
        "collected_at",
        (col("value") == "DOWN").alias("is_down"),
        (col("value") == "OPERATING").alias("is_operating"),
        unix_date(utc_date()).alias("day"),
        _is_true(col("previous_value") == "OPERATING").alias("was_operating"),
        _is_true(col("previous_value") == "DOWN").alias("has_just_reopened"),
        _is_true(col("precipitation_mm") > 0).alias("is_raining"),
        _is_true(col("weather_code") >= CONDITION_BANDS["STORMY"]).alias("is_stormy"),
        col("following_collected_at").alias("decided_at"),
        (col("following_value") == "DOWN").alias("went_down"),
    )
    snapshots = materialize_to_parquet(
        snapshots.filter("is_down OR is_operating OR was_operating")
    )
    is_within_max_gap = (
        minutes_between("collected_at", "decided_at") <= MAX_SNAPSHOT_GAP_MINUTES
    )
    storm_log_odds_ratio = when(
        col("is_stormy"), col("storm_record") - col("calm_record")
    )
    return (
        by_key_size(
            snapshots,
            ["ride_id"],
            MAX_KEY_ROWS,
            _with_historical_log_odds,
            _with_historical_log_odds_skewed,
        )
        .filter(col("is_operating") & is_within_max_gap)
        .withColumn("storm_record", storm_log_odds_ratio.otherwise(0.0))
        .select("ride_id", "collected_at", "decided_at", "went_down", *FEATURES)
    )


def _with_historical_log_odds(pulls: DataFrame) -> DataFrame:
    """Add each ride's breakdown log odds in calm and stormy weather, based on earlier days."""
    return pulls.withColumns(
        _build_log_odds_columns(
            {name: cond.cast("int") for name, cond in _build_event_conditions().items()}
        )
    )


def _with_historical_log_odds_skewed(pulls: DataFrame) -> DataFrame:
    """Like ``_with_historical_log_odds``, but pre-aggregate by day to handle skewed ride keys."""
    events = _build_event_conditions()
    ride_day_key = ["ride_id", "day"]
    daily_counts = pulls.groupBy(*ride_day_key).agg(
        *[count_if(cond).alias(name) for name, cond in events.items()]
    )
    daily_log_odds = daily_counts.withColumns(
        _build_log_odds_columns({name: col(name) for name in events})
    ).drop(*events)
    return join_group_aggregates(pulls, daily_log_odds, ride_day_key)


def _build_event_conditions() -> dict[str, Column]:
    is_down = col("is_down")
    is_operating = col("is_operating")
    is_stormy = col("is_stormy")
    return {
        "calm_stops": ~is_stormy & col("was_operating") & is_down,
        "calm_runs": ~is_stormy & col("was_operating") & ~is_down,
        "storm_stops": is_stormy & is_down,
        "storm_runs": is_stormy & is_operating,
    }


def _build_log_odds_columns(counts: Mapping[str, Column]) -> dict[str, Column]:
    ride_window = Window.partitionBy("ride_id").orderBy("day")
    history_window = ride_window.rangeBetween(Window.unboundedPreceding, -1)

    def smoothed_count(event: str, prior: float) -> Column:
        return coalesce(F.sum(counts[event]).over(history_window), lit(0)) + prior

    calm_odds = smoothed_count("calm_stops", PRIOR_BREAKDOWNS) / smoothed_count(
        "calm_runs", PRIOR_PULLS
    )
    storm_odds = smoothed_count("storm_stops", PRIOR_STORM_DOWNS) / smoothed_count(
        "storm_runs", PRIOR_STORM_PULLS
    )
    return {
        "calm_record": rint(F.log(calm_odds) / LOG_ODDS_STEP) * LOG_ODDS_STEP,
        "storm_record": rint(F.log(storm_odds) / LOG_ODDS_STEP) * LOG_ODDS_STEP,
    }


def _aggregate_weighted_examples(
    examples: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count examples by ``columns`` and label, so each MLlib iteration scans fewer rows."""
    label = col("went_down").cast("double").alias("label")
    return checkpoint_dataframe(examples.groupBy(*columns, label).count())


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
