"""Neighborhood jobs: location clusters in the city bounding box, plus one out-of-city bucket."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sqrt,
    when,
    xxhash64,
)

from leasecast.functions.geo import (
    assign_neighborhood,
    has_location,
    nearest_center_index,
    squared_distance,
)
from leasecast.functions.labels import count_classes, mean_label
from leasecast.functions.listing import price_per_room
from leasecast.operators.neighborhoods import (
    Cluster,
    collect_centers,
    clusters_to_df,
    filter_bbox,
    fit_clusters,
    compute_cluster_stats,
    refine_clusters,
    sweep_cluster_counts,
    total_cost,
)
from leasecast.operators.ordered import compute_exact_medians
from leasecast.runtime import checkpoint
from leasecast.sources.folders import create_run
from leasecast.sources.models import load_saved_artifact, saved_centers
from leasecast.sources.tables import read_labelled_listings, read_table, write_table

__all__ = [
    "fit_neighborhoods",
    "assign_neighborhoods",
    "city_listing_distances",
    "neighborhood_cost",
    "refine_neighborhoods",
    "neighborhood_count_sweep",
    "neighborhood_profile",
    "approx_entity_counts",
]

SWEEP_COUNTS = (5, 10, 20, 40)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14
WHOLE_TABLE = -1


def _with_total_cost(spark: SparkSession, clusters: list[Cluster]) -> DataFrame:
    return clusters_to_df(spark, clusters).withColumn(
        "total_cost", lit(total_cost(clusters))
    )


def _assign_saved_neighborhood(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Column:
    return assign_neighborhood(saved_centers(spark, data_dir, model_dir)).alias(
        "neighborhood"
    )


def fit_neighborhoods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save 20 k-means neighborhoods from the training listings in the city bounding box.

    ``n`` is the cluster size and ``cost`` is its sum of squared distances, in unprojected degrees.
    """
    clusters = fit_clusters(read_table(spark, data_dir, "train_listings"))
    with create_run(spark, out_dir) as run:
        return write_table(clusters_to_df(spark, clusters), f"{run}/centers")


def assign_neighborhoods(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each new listing to its nearest saved neighborhood, or to 20 if outside the city."""
    listings = read_table(spark, data_dir, "test_listings")
    return listings.select(
        "row_id", _assign_saved_neighborhood(spark, data_dir, model_dir)
    )


def city_listing_distances(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the distance from each in-city training listing to the nearest saved center.

    Distances are in unprojected degrees. Many large distances in one area suggest that it needs
    its own neighborhood.
    """
    centers = saved_centers(spark, data_dir, model_dir)
    return filter_bbox(read_table(spark, data_dir, "train_listings")).select(
        "row_id",
        "longitude",
        "latitude",
        nearest_center_index(centers).alias("center_no"),
        sqrt(squared_distance(centers)).alias("distance"),
    )


def neighborhood_cost(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved neighborhoods' cost (sum of squared distances) on the training listings."""
    listings = read_table(spark, data_dir, "train_listings")
    clusters = compute_cluster_stats(
        listings, saved_centers(spark, data_dir, model_dir)
    )
    return _with_total_cost(spark, clusters).drop("longitude", "latitude")


def refine_neighborhoods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Warm-start k-means from the saved centers and refit it on the training listings.

    Cluster IDs stay stable across seasons. The refined model is saved alongside a copy of the
    previous one.
    """
    listings = read_table(spark, data_dir, "train_listings")
    previous = load_saved_artifact(spark, data_dir, model_dir, "centers")
    clusters, iterations = refine_clusters(listings, collect_centers(previous))
    refined = clusters_to_df(spark, clusters).withColumn("rounds", lit(iterations))
    with create_run(spark, out_dir) as run:
        previous.write.parquet(f"{run}/previous_centers")
        return write_table(refined, f"{run}/centers")


def neighborhood_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clustering cost of 5, 10, 20 and 40 neighborhoods, to check the choice of 20."""
    clusters_by_k = sweep_cluster_counts(
        read_table(spark, data_dir, "train_listings"), SWEEP_COUNTS
    )
    cost_dfs = (
        _with_total_cost(spark, clusters).select(lit(k).alias("k"), "*")
        for k, clusters in clusters_by_k.items()
    )
    return reduce(DataFrame.unionByName, cost_dfs)


def neighborhood_profile(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarise interest and exact median rents per neighborhood of the training listings."""
    measures = ["median_price", "median_price_per_room"]
    listings = (
        read_labelled_listings(spark, data_dir)
        .filter(has_location())
        .select(
            _assign_saved_neighborhood(spark, data_dir, model_dir),
            "label",
            col("price").alias("median_price"),
            price_per_room().alias("median_price_per_room"),
        )
    )
    prices = listings.unpivot("neighborhood", measures, "measure", "amount")
    medians = (
        compute_exact_medians(prices, ["neighborhood", "measure"], "amount")
        .groupBy("neighborhood")
        .pivot("measure", measures)
        .max("median")
    )
    class_counts = listings.groupBy("neighborhood").agg(*count_classes())
    return class_counts.withColumn("mean_label", mean_label()).join(
        medians, "neighborhood", "left"
    )


def approx_entity_counts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate distinct manager and building counts per neighborhood, to size the lookup tables.

    Neighborhood -1 is the grand total, including listings without a location.
    """
    id_columns = {"managers": "manager_id", "buildings": "building_id"}
    listings = read_table(spark, data_dir, "train_listings")
    # Hash the IDs first because the sketch ignores empty strings, which are valid IDs here.
    hashes = (
        when(isnotnull(id_col), xxhash64(id_col)).alias(name)
        for name, id_col in id_columns.items()
    )
    sketches = checkpoint(
        listings.select(_assign_saved_neighborhood(spark, data_dir, model_dir), *hashes)
        .groupBy("neighborhood")
        .agg(
            count("*").alias("listings"),
            *(hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in id_columns),
        )
    )
    grand_total = sketches.agg(
        lit(WHOLE_TABLE).alias("neighborhood"),
        coalesce(F.sum("listings"), lit(0)).alias("listings"),
        *(hll_union_agg(name).alias(name) for name in id_columns),
    )
    all_sketches = sketches.dropna(subset="neighborhood").unionByName(grand_total)
    return all_sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in id_columns}
    )
