"""Stateless features computed from a listing's own columns."""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    greatest,
    least,
    lit,
    substring,
    translate,
    try_divide,
    when,
)

from leasecast.functions.text import description_length
from leasecast.recipe import BATHROOM_WEIGHT, MAX_BATHROOMS, MAX_BEDROOMS, MIN_BEDROOMS
from leasecast.schema import LENGTH_FEATURES, REQUIRED_COLUMNS

# The yyyy-MM-dd HH:mm:ss format and the 1-based start positions of its two-digit fields.
CREATED_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
CREATED_PART_STARTS = {"created_month": 6, "created_day": 9, "created_hour": 12}


def clamp_rooms(bedrooms: Column, bathrooms: Column) -> tuple[Column, Column]:
    """Clamp bedrooms and bathrooms to the range used for price per room, preserving nulls."""
    beds = least(greatest(bedrooms, lit(MIN_BEDROOMS)), lit(MAX_BEDROOMS))
    baths = least(bathrooms, lit(MAX_BATHROOMS))
    return when(bedrooms.isNotNull(), beds), when(bathrooms.isNotNull(), baths)


def room_count() -> Column:
    """Compute the weighted room count: one living room, the bedrooms and half of each bathroom."""
    beds, baths = clamp_rooms(col("bedrooms"), col("bathrooms"))
    return 1 + beds + BATHROOM_WEIGHT * baths


def price_per_room() -> Column:
    """Compute the rent per room, or null if negative bathrooms make the room count zero."""
    return try_divide(col("price"), room_count())


def matches_timestamp_format(created: Column) -> Column:
    """Check whether a string matches the timestamp format, without validating the date itself."""
    return created.rlike(CREATED_PATTERN)


def timestamp_sort_key(created: Column) -> Column:
    """Convert a timestamp string to a bigint with the same sort order."""
    return translate(created, "-: ", "").try_cast("bigint")


def extract_created_parts(created: Column) -> dict[str, Column]:
    """Extract month, day and hour as substrings to avoid calendar and time zone adjustments."""
    text = when(matches_timestamp_format(created), created)
    return {
        name: substring(text, start, 2).cast("int")
        for name, start in CREATED_PART_STARTS.items()
    }


def array_counts() -> dict[str, Column]:
    """Return the sizes of the tag and photo arrays, counting duplicates and null elements."""
    return {"num_tags": array_size("features"), "num_photos": array_size("photos")}


def stateless_features(length_columns: Collection[str] = ()) -> dict[str, Column]:
    """Return all features that need no fitted artifact. Nulls propagate only to dependent features.

    Columns in ``length_columns`` already contain their precomputed length.
    """
    return {
        **array_counts(),
        "price_per_room": price_per_room(),
        "description_length": description_length(col("description")),
        **extract_created_parts(col("created")),
        **{LENGTH_FEATURES[name]: col(name) for name in length_columns},
    }


def column_validity_checks() -> dict[str, Column]:
    """Map each required column to a predicate that its value is valid for feature computation."""
    checks = {name: col(name).isNotNull() for name in REQUIRED_COLUMNS}
    checks["created"] &= matches_timestamp_format(col("created"))
    checks["bathrooms"] &= ~room_count().eqNullSafe(0)
    return checks


def is_complete() -> Column:
    """Check whether a listing has a valid value in every required column."""
    return reduce(operator.and_, column_validity_checks().values())
