"""Streaming k-means: update the neighborhood centers incrementally from the listing feed."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leasecast.functions.common import timestamp_ntz_lit
from leasecast.functions.geo import Point
from leasecast.operators.neighborhoods import (
    COORDINATES,
    Cluster,
    cluster_cost,
    filter_bbox,
)
from leasecast.runtime import cached, create_local_df
from leasecast.sources.merged_tables import MergedTables, Table
from leasecast.sources.models import saved_centers
from leasecast.streaming.feeds import (
    deduplicate_stream,
    merge_stream,
    read_table_stream,
)

__all__ = ["stream_neighborhood_centers"]

# A location's weight halves each time event time advances by this interval.
HALF_LIFE = timedelta(days=30)

# Initial weight of a saved center, equivalent to this many updates at the start of the feed.
SAVED_WEIGHT = 10.0

_CENTERS = Table.of_latest(
    "center_no int, longitude double, latitude double, weight double, as_of timestamp_ntz, "
    "batch_no bigint",
    keys=["center_no"],
    order=["batch_no"],
)


class WeightedCenter(NamedTuple):
    """A cluster center with the total weight of its assigned points, decayed to ``as_of``."""

    point: Point
    weight: float = SAVED_WEIGHT
    as_of: datetime | None = None


def update_centers(
    centers: list[WeightedCenter], updates: DataFrame
) -> list[WeightedCenter]:
    """Move each center to the weighted mean of its previous position and its nearest updates.

    Weights decay by event time (``updated_at``), so a late update enters already decayed.
    """
    earliest, latest = updates.agg(F.min("updated_at"), F.max("updated_at")).first()
    if latest is None:
        return centers
    previous_as_of = centers[0].as_of or earliest
    as_of = max(previous_as_of, latest)
    age_seconds = (timestamp_ntz_lit(as_of) - col("updated_at")).cast("bigint")
    points = updates.withColumn(
        "weight", F.pow(0.5, age_seconds / HALF_LIFE.total_seconds())
    )
    clusters = cluster_cost(
        points.filter(col("weight") > 0), [c.point for c in centers]
    )

    def update_center(center: WeightedCenter, cluster: Cluster) -> WeightedCenter:
        weight = (
            center.weight * 0.5 ** ((as_of - previous_as_of) / HALF_LIFE)
            + cluster.weight
        )
        step_size = cluster.weight / weight if cluster.weight else 0.0
        point = tuple(
            old + step_size * (new - old)
            for old, new in zip(center.point, cluster.mean)
        )
        return WeightedCenter(point, weight, as_of)

    return list(map(update_center, centers, clusters))


def stream_neighborhood_centers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Update the saved centers from the listing feed, decaying weights with a one-month half-life.

    Each update inside the city's bounding box is counted once. Centers keep their ``center_no``,
    and ``weight`` is the time-decayed count of listings assigned to each.
    """
    tables = MergedTables(spark, out_dir, centers=_CENTERS)
    initial_centers = [
        WeightedCenter(point) for point in saved_centers(spark, data_dir, model_dir)
    ]

    def load_current_centers() -> list[WeightedCenter]:
        rows = sorted(tables.read("centers").collect())
        return [
            WeightedCenter((c.longitude, c.latitude), c.weight, c.as_of) for c in rows
        ] or initial_centers

    def centers_to_df(centers: list[WeightedCenter]) -> DataFrame:
        rows = [
            (i, *c.point, c.weight, c.as_of, tables.next_batch)
            for i, c in enumerate(centers)
        ]
        return create_local_df(spark, rows, _CENTERS.schema)

    def merge_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            tables.merge(
                centers=centers_to_df(update_centers(load_current_centers(), batch_df))
            )

    stream = filter_bbox(read_table_stream(spark, data_dir, "listing_updates"))
    updates = stream.select("update_id", "updated_at", *COORDINATES)
    merge_stream(deduplicate_stream(updates, "update_id"), tables, merge_batch)
    return centers_to_df(load_current_centers()).drop("batch_no")
