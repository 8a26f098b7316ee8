"""Cluster stores into peer groups with similar hourly sales profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.time import local_hour, valid_time_zone
from tillflow.operators.kmeans import Centres, fit_centres, nearest_centre
from tillflow.operators.literal import nested_literal
from tillflow.operators.resolve import get_live_sales
from tillflow.sinks.tables import ResultTables
from tillflow.sources.tables import read_feed, read_table
from tillflow.storage.scratch import resolve_output_folder


def daypart_profiles(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the share of sales per local hour (0-23) for known stores with a valid time zone."""
    zones = stores.select(
        "store_id", valid_time_zone(F.col("time_zone")).alias("zone")
    ).dropna()
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.zeroifnull(F.try_element_at("by_hour", hour))
        / F.col("sale_count"),
    )
    return (
        sales.join(zones, "store_id")
        .groupBy("store_id", local_hour("event_ts", F.col("zone")).alias("hour"))
        .count()
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("sale_count"),
            F.min_by("hour", F.struct(-F.col("count"), "hour")).alias("peak_hour"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
        .select("store_id", "sale_count", "peak_hour", shares.alias("profile"))
    )


def assign_peer_groups(
    profiles: DataFrame, centroids: Centres
) -> tuple[DataFrame, DataFrame]:
    """Return each store's cluster and distance to its centroid, plus a summary of each cluster.

    Clusters are numbered in order of their lowest store ID.
    """
    centroid_array = nested_literal(centroids, "array<array<double>>")
    nearest = nearest_centre("profile", centroid_array)
    assignments = profiles.withColumn("nearest", nearest).select("*", "nearest.*")
    clusters = (
        assignments.groupBy("centre")
        .agg(F.min("store_id").alias("lowest_store"), F.count("*").alias("store_count"))
        .withColumn("cluster_no", F.row_number().over(Window.orderBy("lowest_store")))
    )
    members = assignments.join(clusters, "centre").select(
        "store_id",
        "sale_count",
        "peak_hour",
        "cluster_no",
        F.sqrt("squared_distance").alias("distance"),
    )
    mean_profile = F.get(centroid_array, "centre").alias("mean_profile")
    return members, clusters.select("cluster_no", "store_count", mean_profile)


def cluster_stores_by_daypart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group_count: int = 4,
) -> DataFrame:
    """Cluster stores by hourly sales profile using k-means.

    Writes the ``profiles``, ``peer_groups`` and ``mean_profiles`` tables.
    """
    sales = get_live_sales(read_feed(spark, data_dir))
    stores = read_table(spark, data_dir, "stores")
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    profiles = tables.write("profiles", daypart_profiles(sales, stores))
    centroids = fit_centres(profiles, "store_id", "profile", group_count)
    members, clusters = assign_peer_groups(profiles, centroids)
    tables.write_all(peer_groups=members, mean_profiles=clusters)
    return tables.read("peer_groups")
