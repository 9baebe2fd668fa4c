"""Deduplication, aggregation and change detection by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order`` with nulls sorting lowest.

    Partial aggregation runs before the shuffle, so keys with many versions do not cause skew.
    """
    values = struct(*(name for name in frame.columns if name not in keys))
    latest_df = frame.groupBy(*keys).agg(max_by(values, struct(*order)).alias("latest"))
    return latest_df.select(*keys, "latest.*").select(*frame.columns)


def sum_per_key(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = (F.sum(name).alias(name) for name in frame.columns if name not in keys)
    return frame.groupBy(*keys).agg(*sums).select(*frame.columns)


def filter_newer_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *old_cols: str,
) -> DataFrame:
    """Return incoming rows that have a new key or are newer than the existing row by ``order``.

    Both inputs must have one row per key. The existing values of ``old_cols`` are added as
    ``old_<name>``.
    """
    version = struct(*order)
    old_values = (col(name).alias(f"old_{name}") for name in old_cols)
    previous_df = existing_df.select(*keys, version.alias("known"), *old_values)
    is_newer = col("known").isNull() | (version > col("known"))
    return (
        incoming_df.join(previous_df, list(keys), "left").filter(is_newer).drop("known")
    )
