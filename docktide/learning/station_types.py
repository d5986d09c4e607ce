"""Clustering of stations by the shape of their daily fill profile, such as filling by day or by night."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.clock import utc_hour
from docktide.operators.stations import filter_active
from docktide.plans.models import Models
from docktide.session import materialize
from docktide.sources.store import Store, update

N_CLUSTERS = 4

_HOURS = range(24)
_STATIONS_PER_TASK = 100_000


def build_fill_profiles(readings: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Compute each active station's ``mean_fill`` and ``profile``, the deviation from that mean per UTC hour."""
    hourly_df = (
        readings.filter("is_operating")
        .groupBy("station_id", utc_hour("snapshot_ts").alias("hour"))
        .agg(
            F.expr("sum(least(greatest(bikes / active_slots, 0), 1)) as fills"),
            F.expr("count(*) as readings"),
        )
    )
    station_stats = hourly_df.groupBy("station_id").agg(
        F.expr("int(count(*)) as n_hours"),
        F.expr("sum(fills) / sum(readings) as mean_fill"),
        F.expr(
            "map_from_entries(collect_list(struct(hour, fills / readings))) as by_hour"
        ),
    )
    profile_sql = ", ".join(
        f"coalesce(by_hour[{hour}] - mean_fill, 0)" for hour in _HOURS
    )
    profiles = station_stats.selectExpr(
        "station_id", "n_hours", "mean_fill", f"array({profile_sql}) as profile"
    )
    return filter_active(profiles, active_ids)


def assign_clusters(profiles: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the profiles."""
    # Round to six decimals to remove floating-point noise from summation order, so equal profiles give equal vectors.
    rounded_profile = F.expr(
        "transform(profile, value -> bigint(rint(value * 1e6)) / 1e6)"
    )
    n_stations, profiles_differ = profiles.agg(
        F.count("*"), F.min(rounded_profile) != F.max(rounded_profile)
    ).first()
    if not profiles_differ:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(rounded_profile))
    # Seeded initialization depends on partitioning and row order, so derive both from the data alone.
    train_df = features_df.repartition(
        4 + n_stations // _STATIONS_PER_TASK, "station_id"
    ).sortWithinPartitions("station_id")
    model = KMeans(
        k=n_clusters, seed=1, maxIter=10, tol=1e-2, predictionCol="cluster_id"
    ).fit(train_df)
    return model.transform(features_df).drop("features")


def compute_centroids(clustered_df: DataFrame) -> DataFrame:
    """Return the size and mean profile of each cluster."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    return clustered_df.groupBy("cluster_id").agg(
        F.expr("count(*) as n_stations"), F.expr(f"array({means_sql}) as mean_profile")
    )


def station_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group stations into four clusters, write the centroids, and return each station's distance to its centroid."""
    models = Models.at(spark, data_dir)
    clustered_df = assign_clusters(
        materialize(build_fill_profiles(models.readings, models.active))
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - mean_profile[{hour}], 2)" for hour in _HOURS
    )

    def write(store: Store) -> None:
        # Small enough to broadcast: one row per cluster.
        centroids = F.broadcast(
            store.replace("station_types", compute_centroids(clustered_df))
        )
        store.replace(
            "station_profile_clusters",
            clustered_df.join(centroids, "cluster_id").selectExpr(
                "station_id",
                "n_hours",
                "mean_fill",
                "cluster_id",
                f"sqrt({squared_distance_sql}) as distance",
            ),
        )

    return update(spark, output_dir, write).read("station_profile_clusters")
