"""Geospatial expressions over the ``longitude`` and ``latitude`` columns, in raw degrees."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_min, col, expr, lit, when

from leasecast.recipe import CITY_LATITUDES, CITY_LONGITUDES, OUTSIDE_CITY_NEIGHBORHOOD

Point = tuple[float, float]


def is_in_city() -> Column:
    """Check whether the point is strictly inside the city's bounding box."""
    (west, east), (south, north) = CITY_LONGITUDES, CITY_LATITUDES
    longitude = col("longitude")
    latitude = col("latitude")
    return (
        (longitude > west)
        & (longitude < east)
        & (latitude > south)
        & (latitude < north)
    )


def has_location() -> Column:
    """Check whether both coordinates are non-null."""
    return col("longitude").isNotNull() & col("latitude").isNotNull()


def _argmin_distance(centers: Sequence[Point]) -> Column:
    candidates = ", ".join(
        f"struct(pow(longitude - {x!r}d, 2) + pow(latitude - {y!r}d, 2) AS squared_distance, "
        f"{center_index} AS center_no)"
        for center_index, (x, y) in enumerate(centers)
    )
    return array_min(expr(f"array({candidates})"))


def nearest_center_index(centers: Sequence[Point]) -> Column:
    """Return the 0-based index of the nearest (longitude, latitude) center, the lowest on ties."""
    return _argmin_distance(centers)["center_no"]


def squared_distance(centers: Sequence[Point]) -> Column:
    """Return the squared distance to the nearest center."""
    return _argmin_distance(centers)["squared_distance"]


def assign_neighborhood(centers: Sequence[Point]) -> Column:
    """Assign each point in the city to its nearest center, or to 0 if there are no centers.

    Points outside the city get ``OUTSIDE_CITY_NEIGHBORHOOD``; missing coordinates yield null.
    """
    cluster_id = nearest_center_index(centers) if centers else lit(0)
    return when(is_in_city(), cluster_id).when(
        has_location(), OUTSIDE_CITY_NEIGHBORHOOD
    )
