"""Broadcast and salted lookup joins for heavily skewed join keys."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from leasecast.runtime import get_shuffle_partitions, create_local_df

# Spark's xxhash64 skips nulls, so a null key hashes to the seed.
NULL_KEY_HASH = 42


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on the row size in bytes, assuming scalar columns."""
    string_bytes = (
        coalesce(octet_length(c), lit(0)) for c, t in df.dtypes if t == "string"
    )
    return sum(string_bytes, lit(8 + 16 * len(df.columns)).cast("bigint"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(amount) * 1024 ** ["", *"kmgtp"].index(unit)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's auto-broadcast threshold."""
    return size_bytes <= get_broadcast_threshold(spark)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    This scans ``df`` once, so it should be materialized or cheap to recompute.
    """
    return fits_broadcast(
        df.sparkSession, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise a join will shuffle it."""
    return broadcast(df) if is_broadcastable(df) else df


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, and whether it is small enough to broadcast.

    If the table records how many rows each key will match, set ``row_count`` to skip counting them.
    """

    table: DataFrame
    keys: Sequence[str]
    is_small: bool
    row_count: Column | None = None

    @classmethod
    def measured(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from a materialized or cheap table, scanning it once for its size."""
        return cls(table, keys, is_broadcastable(table))


def join_lookups(
    df: DataFrame, *lookups: Lookup, spread_by: str = "row_id", tasks: int | None = None
) -> DataFrame:
    """Left-join each lookup to ``df``.

    Small lookups are broadcast. Large lookups use a salted join: rows with a hot key, including
    null, are salted by the ``spread_by`` column, and only the lookup rows for those keys are
    replicated. Spark chooses the partition count for that join unless ``tasks`` is given.
    """
    joined_df = df
    for lookup in lookups:
        keys = list(lookup.keys)
        if lookup.is_small:
            joined_df = joined_df.join(broadcast(lookup.table), keys, "left")
        else:
            hot_keys = _find_hot_keys(df, lookup)
            joined_df = _salted_join(
                joined_df, lookup.table, keys, hot_keys, spread_by, tasks
            )
    return joined_df


def join_derived_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join materialized lookups that were each aggregated from ``df`` by a single column.

    These lookups contain every key in ``df``, so a large one is joined on the key's hash unless it
    has a hash collision. This gives the same result and avoids shuffling long keys.
    """
    hash_cols, prepared_lookups = {}, []
    for lookup in lookups:
        (key,) = lookup.keys
        hash_name = f"_{key}_hash"
        key_hash = when(col(key).isNotNull(), xxhash64(key))
        table = lookup.table.withColumn(hash_name, key_hash).drop(key)
        if (
            not lookup.is_small
            and table.groupBy(hash_name).count().filter("count > 1").isEmpty()
        ):
            hash_cols[hash_name] = key_hash
            prepared_lookups.append(replace(lookup, table=table, keys=[hash_name]))
        else:
            prepared_lookups.append(lookup)
    # Spark would coalesce the narrower rows into fewer partitions, increasing memory use per task.
    tasks = get_shuffle_partitions(df.sparkSession)
    return join_lookups(df.withColumns(hash_cols), *prepared_lookups, tasks=tasks).drop(
        *hash_cols
    )


def _find_hot_keys(df: DataFrame, lookup: Lookup) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets.

    A key is hot if it has more than half the rows of an average shuffle partition, so the number of
    hot keys is bounded by twice the number of shuffle partitions.
    """
    max_salts = 2 * get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*lookup.keys).alias("key_hash")
    if lookup.row_count is None:
        key_counts = df.groupBy(key_hash).count()
        null_key_salts = {}
    else:
        key_counts = lookup.table.select(key_hash, lookup.row_count.alias("count"))
        # The lookup has no row count for null keys, so always salt them.
        null_key_salts = {NULL_KEY_HASH: max_salts}
    num_salts = col("count") * max_salts / key_counts.agg(F.sum("count")).scalar()
    hot_keys_df = key_counts.select("key_hash", num_salts.alias("tasks")).filter(
        col("tasks") > 1
    )
    return {
        row.key_hash: math.ceil(row.tasks) for row in hot_keys_df.collect()
    } | null_key_salts


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    hot_keys: dict[int, int],
    spread_by: str,
    partitions: int | None,
) -> DataFrame:
    def left_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.join(
            right.repartition(partitions, *on) if partitions else right, on, "left"
        )

    if not hot_keys:
        return left_join(df, lookup_df, keys)
    hot_keys_df = broadcast(
        create_local_df(df.sparkSession, hot_keys.items(), "_hash bigint, _tasks int")
    )
    num_salts = coalesce("_tasks", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = input_df.withColumn("_hash", xxhash64(*keys)).join(
            hot_keys_df, "_hash", "left"
        )
        return tagged_df.withColumn("_salt", salt).drop("_hash", "_tasks")

    row_salt = pmod(F.hash(spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    joined_df = left_join(
        add_salt(df, row_salt), add_salt(lookup_df, all_salts), [*keys, "_salt"]
    )
    return joined_df.drop("_salt")
