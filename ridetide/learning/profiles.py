"""Compare rides by hourly wait profile, using nearest-neighbour search and k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    lit,
    percentile,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from ridetide.operators.grains import get_local_ride_waits
from ridetide.operators.nearest_points import find_nearest_neighbours
from ridetide.session import checkpoint_dataframe, run_concurrently
from ridetide.sources.tables import Table
from ridetide.sources.warehouse import Warehouse

# The local hours in which nearly every park is open.
PROFILE_HOURS = list(range(10, 19))

CLUSTER_CENTRES = Table(
    "ride_cluster_centres", "cluster int, rides bigint, centre array<double>"
)


def ride_profiles(waits: DataFrame) -> DataFrame:
    """Return each ride's ``profile``: its median wait in each of ``PROFILE_HOURS``.

    Rides missing any of these hours are excluded.
    """
    medians = (
        get_local_ride_waits(waits)
        .filter(col("hour_of_day").between(PROFILE_HOURS[0], PROFILE_HOURS[-1]))
        .groupBy("ride_id", "hour_of_day", "standby_wait")
        .count()
        .groupBy("ride_id", "hour_of_day")
        .agg(percentile("standby_wait", 0.5, col("count")).alias("median"))
    )
    medians_by_hour = sort_array(collect_list(struct("hour_of_day", "median")))
    profiles = medians.groupBy("ride_id").agg(
        medians_by_hour["median"].alias("profile")
    )
    return profiles.filter(size("profile") == len(PROFILE_HOURS))


def similar_rides(waits: DataFrame, k: int = 5, tolerance: float = 0.5) -> DataFrame:
    """Find each ride's ``k`` nearest neighbours by profile, across all parks.

    The default ``tolerance`` misses few true neighbours, and 0 makes the search exact; see
    ``find_nearest_neighbours``.
    """
    neighbours = find_nearest_neighbours(
        ride_profiles(waits).toDF("id", "point"), k, slack=tolerance
    )
    return neighbours.toDF("ride_id", "position", "similar_ride_id", "distance")


def cluster_rides(
    warehouse: Warehouse, waits: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Cluster rides by normalized profile, store the centres, and return each ride's cluster.

    Each profile is divided by its mean, so rides are comparable regardless of popularity. K-means
    can converge to a poor local optimum, so the lowest-cost model from ``num_runs`` seeds is kept.
    """
    profile = col("profile")
    peak_hour = array_position(profile, array_max(profile)) + (PROFILE_HOURS[0] - 1)
    normalized_profiles = checkpoint_dataframe(
        ride_profiles(waits)
        .filter(array_min(profile) > 0)
        .withColumn("mean", _array_sum(profile) / size(profile))
        .select(
            "ride_id",
            peak_hour.cast("int").alias("peak_hour"),
            transform(profile, lambda median: median / col("mean")).alias("shape"),
        )
    )
    assignments = _with_cluster(normalized_profiles, num_clusters, num_runs)
    mean_shape = array(
        *[avg(col("shape")[index]) for index in range(len(PROFILE_HOURS))]
    )
    cluster_means = assignments.groupBy("cluster").agg(
        count("*").alias("rides"), mean_shape.alias("centre")
    )
    centres = warehouse.store(CLUSTER_CENTRES, cluster_means)
    distance = sqrt(
        _array_sum(zip_with("shape", "centre", lambda a, b: (a - b) * (a - b)))
    )
    return assignments.join(centres, "cluster").select(
        "ride_id", "peak_hour", "cluster", distance.alias("distance")
    )


def _with_cluster(profiles: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("shape"))
    # Each initialization step finds a new profile, so duplicates cannot leave a cluster empty.
    estimators = [
        KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=50,
            seed=seed,
            predictionCol="cluster",
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession, *[partial(e.fit, vectors) for e in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
