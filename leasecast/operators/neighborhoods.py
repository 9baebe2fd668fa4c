"""Derive neighborhoods by k-means clustering of listing locations."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit

from leasecast.functions.geo import (
    Point,
    is_in_city,
    nearest_center_index,
    squared_distance,
)
from leasecast.recipe import (
    CLUSTER_MAX_ITERATIONS,
    CLUSTER_TOLERANCE,
    FIT_SEED,
    NUM_NEIGHBORHOODS,
)
from leasecast.runtime import (
    repartition_for_fitting,
    cached,
    collect_at_most,
    run_concurrently,
    create_local_df,
)

COORDINATES = ("longitude", "latitude")
ROWS_PER_TASK = 20_000

# Each task adds overhead to every k-means iteration, regardless of its size. Above this many
# tasks, both task count and task size therefore scale with the square root of the row count.
SMALL_TASKS = 16


class Cluster(NamedTuple):
    """A cluster center with the total weight, sum of squared distances and mean of its points."""

    center: Point
    weight: float
    cost: float
    mean: Point


def filter_bbox(listings: DataFrame) -> DataFrame:
    """Return the listings strictly inside the city's bounding box."""
    return listings.filter(is_in_city())


def get_city_points(listings: DataFrame) -> DataFrame:
    """Return one ``(longitude, latitude, weight)`` row with weight 1 per listing in the city."""
    return filter_bbox(listings).select(*COORDINATES, lit(1).alias("weight"))


@contextmanager
def _cache_distinct_points(listings: DataFrame) -> Iterator[DataFrame]:
    """Cache the city's distinct locations for repeated scans, weighted by listing count."""
    all_points = get_city_points(listings)
    distinct_points = all_points.groupBy(*COORDINATES).agg(
        F.sum("weight").alias("weight")
    )
    base_tasks = all_points.count() / ROWS_PER_TASK
    num_tasks = min(base_tasks, math.sqrt(SMALL_TASKS * base_tasks))
    with cached(
        repartition_for_fitting(distinct_points, COORDINATES, num_tasks)
    ) as points:
        yield points


def compute_cluster_stats(
    listings: DataFrame, centers: Sequence[Point]
) -> list[Cluster]:
    """Compute cluster statistics for the city's listings and fixed centers in one aggregation."""
    clusters = [Cluster(center, 0.0, 0.0, center) for center in centers]
    if centers:
        agg_exprs = count("*"), F.sum(squared_distance(centers)), *map(avg, COORDINATES)
        stats_df = (
            filter_bbox(listings).groupBy(nearest_center_index(centers)).agg(*agg_exprs)
        )
        for center_no, n, cost, *mean in stats_df.collect():
            clusters[center_no] = Cluster(centers[center_no], n, cost, tuple(mean))
    return clusters


def cluster_cost(points: DataFrame, centers: Sequence[Point]) -> list[Cluster]:
    """Like ``compute_cluster_stats``, for weighted points and centers that change each iteration.

    Each Arrow batch is aggregated with NumPy, because a column expression would have to be
    replanned and recompiled whenever the centers change.
    """
    if not centers:
        return []
    center_x, center_y = np.array(centers).T

    def sum_by_center(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, weight = (column.to_numpy() for column in batch.columns)
            sq_distances = (x[:, None] - center_x) ** 2 + (y[:, None] - center_y) ** 2
            center_ids, assignments = np.unique(
                sq_distances.argmin(axis=1), return_inverse=True
            )
            terms = {"n": 1.0, "cost": sq_distances.min(axis=1), "x": x, "y": y}
            sums = {
                name: np.bincount(assignments, weight * term)
                for name, term in terms.items()
            }
            yield pa.record_batch({"center_no": center_ids, **sums})

    partial_sums = points.select(*COORDINATES, "weight").mapInArrow(
        sum_by_center, "center_no bigint, n double, cost double, x double, y double"
    )
    totals = partial_sums.groupBy("center_no").sum("n", "cost", "x", "y")
    clusters = [Cluster(center, 0.0, 0.0, center) for center in centers]
    for center_no, n, cost, x, y in totals.collect():
        clusters[center_no] = Cluster(centers[center_no], n, cost, (x / n, y / n))
    return clusters


def total_cost(clusters: Sequence[Cluster]) -> float:
    """Return the within-cluster sum of squared distances."""
    return math.fsum(cluster.cost for cluster in clusters)


def _iterate_until_converged(
    points: DataFrame, centers: Sequence[Point]
) -> tuple[list[Cluster], int]:
    """Run Lloyd's algorithm to convergence or the iteration limit; also return iterations used."""
    for iteration in range(1, CLUSTER_MAX_ITERATIONS + 1):
        clusters = cluster_cost(points, centers)
        if all(math.dist(c.center, c.mean) <= CLUSTER_TOLERANCE for c in clusters):
            break
        centers = [cluster.mean for cluster in clusters]
    return clusters, iteration


def _pad_centers_and_refit(
    points: DataFrame, centers: list[Point], k: int
) -> list[Cluster]:
    """Pad ``centers`` to ``k`` with the points furthest from them, then rerun k-means."""
    if len(centers) < k:
        distance = squared_distance(centers)
        furthest = points.filter(distance > 0).orderBy(distance.desc(), *COORDINATES)
        centers = centers + [
            (p.longitude, p.latitude) for p in furthest.take(k - len(centers))
        ]
    return _iterate_until_converged(points, sorted(centers))[0]


def _fit_kmeans(points: DataFrame, k: int) -> list[Cluster]:
    first_points = points.select(*COORDINATES).take(k + 1)
    if len(first_points) <= k:
        return cluster_cost(points, sorted(map(tuple, first_points)))
    kmeans = KMeans(
        k=k,
        maxIter=CLUSTER_MAX_ITERATIONS,
        tol=CLUSTER_TOLERANCE,
        weightCol="weight",
        seed=FIT_SEED,
    )
    model = kmeans.fit(
        points.withColumn("features", array_to_vector(array(*COORDINATES)))
    )
    # Spark's sampling-based initialization can produce fewer than k centers on small inputs.
    return _pad_centers_and_refit(
        points, [tuple(center.tolist()) for center in model.clusterCenters()], k
    )


def fit_clusters(listings: DataFrame, k: int = NUM_NEIGHBORHOODS) -> list[Cluster]:
    """Fit ``k`` clusters to the city's listings, or one per distinct location if that is fewer."""
    with _cache_distinct_points(listings) as points:
        return _fit_kmeans(points, k)


def sweep_cluster_counts(
    listings: DataFrame, counts: Sequence[int]
) -> dict[int, list[Cluster]]:
    """Fit k-means for each k in the ascending ``counts``, ensuring that cost never increases.

    If poor initialization makes a fit worse than the previous one, it is warm-started from the
    previous fit's centers.
    """
    with _cache_distinct_points(listings) as points:
        fits = run_concurrently(
            listings.sparkSession, *(partial(_fit_kmeans, points, k) for k in counts)
        )
        for i in range(1, len(fits)):
            if total_cost(fits[i]) > total_cost(fits[i - 1]):
                fits[i] = _pad_centers_and_refit(
                    points, [cluster.center for cluster in fits[i - 1]], counts[i]
                )
    return dict(zip(counts, fits))


def refine_clusters(
    listings: DataFrame, centers: Sequence[Point]
) -> tuple[list[Cluster], int]:
    """Warm-start k-means from ``centers``; return clusters in that order and iterations used."""
    with _cache_distinct_points(listings) as points:
        clusters, iterations = _iterate_until_converged(points, centers)
        return cluster_cost(points, [cluster.mean for cluster in clusters]), iterations


def clusters_to_df(spark: SparkSession, clusters: Sequence[Cluster]) -> DataFrame:
    """Convert clusters to a DataFrame with the schema of a saved neighborhood model."""
    return create_local_df(
        spark,
        [
            (center_no, *c.center, int(c.weight), c.cost)
            for center_no, c in enumerate(clusters)
        ],
        "center_no int, longitude double, latitude double, n bigint, cost double",
    )


def collect_centers(centers: DataFrame) -> list[Point]:
    """Collect a model's centers, one per neighborhood, ordered by ``center_no``."""
    rows = collect_at_most(
        centers.orderBy("center_no"), NUM_NEIGHBORHOODS, "centers in a model"
    )
    return [(center.longitude, center.latitude) for center in rows]
