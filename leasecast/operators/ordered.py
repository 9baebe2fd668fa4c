"""Skew-tolerant top-N, running aggregates and medians. No group has to fit in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lag,
    last,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from leasecast.operators.joins import Lookup, join_lookups
from leasecast.runtime import checkpoint, get_shuffle_partitions

# High enough that other rows in a hot group's hash bucket are a small fraction of one task's input.
BUCKETS_PER_TASK = 16


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``limit`` rows per
    group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("place", row_number).filter(col("place") <= limit)


def with_running(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregate: Callable[[str], Column],
    *,
    strict: bool = False,
    cut_hot_only: bool = False,
    **outputs: str,
) -> DataFrame:
    """Add a per-group running ``F.sum`` or ``F.max`` for each ``output=column`` pair.

    The aggregate includes the current row, and ``order`` must be unique within a group. Rows are
    range-partitioned so that a hot group spans many partitions, each seeded with a carry row that
    holds the aggregate of the preceding ones.

    With ``strict``, only rows with a smaller value in the first ``order`` column are aggregated.

    With ``cut_hot_only``, only hot groups are range-partitioned; the rest are shuffled once instead
    of twice. This evaluates ``frame`` three times, so it suits inputs that have many groups and are
    materialized or cheap to recompute.
    """
    num_partitions = get_shuffle_partitions(frame.sparkSession)
    input_cols = list(outputs.values())
    if cut_hot_only:
        skewed_df, unskewed_df = _split_skewed_groups(frame, keys, num_partitions)
        # These rows share tasks with the unskewed groups, so keep Spark from coalescing the ranges.
        partitioned_df = skewed_df.repartitionByRange(num_partitions, *keys, *order)
    else:
        partitioned_df = frame.repartitionByRange(*keys, *order)
    ranges_df = checkpoint(partitioned_df.withColumn("_range", spark_partition_id()))
    segment_cols = ["_range"]
    if strict:
        ranges_df = _with_range_steps(ranges_df, [*keys, order[0]])
        segment_cols = ["_range", "_step"]
    carry_df = _aggregate_preceding_ranges(
        ranges_df, keys, segment_cols, aggregate, input_cols
    )
    combined_df = ranges_df.unionByName(carry_df, allowMissingColumns=True)
    if cut_hot_only:
        combined_df = combined_df.unionByName(unskewed_df, allowMissingColumns=True)

    window = Window.partitionBy(*keys, *segment_cols).orderBy(
        desc_nulls_last("_is_carried"), *order
    )

    def running_agg(name: str) -> Column:
        if not strict:
            cumulative_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return aggregate(name).over(cumulative_window)
        # Tied rows all get the aggregate of the rows preceding the first of them.
        preceding_agg = aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_tied = lag(order[0]).over(window).eqNullSafe(col(order[0]))
        return last(when(~is_tied, preceding_agg), ignorenulls=True).over(window)

    # Give each range its own partition; hash partitioning would co-locate ranges of a hot group.
    return (
        combined_df.repartitionById(num_partitions, "_range")
        .withColumns({output: running_agg(name) for output, name in outputs.items()})
        .filter(col("_is_carried").isNull())
        .drop(*segment_cols, "_is_carried")
    )


def _split_skewed_groups(
    frame: DataFrame, keys: Sequence[str], num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the skewed rows to range-partition, and the other rows with one ``_range`` per group.

    Rows are counted by hash bucket to avoid shuffling keys. A bucket is hot if it exceeds twice the
    mean size, so the remaining buckets cannot give any task more than twice the average load.
    """
    num_buckets = BUCKETS_PER_TASK * num_partitions
    bucket = pmod(F.hash(*keys), lit(num_buckets))
    bucket_counts = frame.groupBy(bucket.alias("bucket")).count()
    hot_buckets = bucket_counts.filter(
        col("count") * num_buckets > 2 * bucket_counts.agg(F.sum("count")).scalar()
    )
    is_hot = bucket.isin([row.bucket for row in hot_buckets.collect()])
    unskewed_df = frame.filter(~is_hot).withColumn("_range", bucket % num_partitions)
    return checkpoint(frame.filter(is_hot)), unskewed_df


def _with_range_steps(ranges_df: DataFrame, tie_cols: Sequence[str]) -> DataFrame:
    """Add a ``_step`` column that increases with ``_range`` but is equal for tied rows.

    Only rows tied with the last row of a range can span multiple ranges. They get a separate step
    from a lookup table with at most one row per range.
    """
    sort_key = struct(*tie_cols)
    upper_bounds = ranges_df.groupBy("_range").agg(F.max(sort_key).alias("_end"))
    boundary_steps = upper_bounds.groupBy("_end").agg(
        (2 * F.min("_range") + 1).alias("_step")
    )
    return (
        ranges_df.join(broadcast(boundary_steps), sort_key == col("_end"), "left")
        .withColumn("_step", coalesce("_step", 2 * col("_range")))
        .drop("_end")
    )


def _aggregate_preceding_ranges(
    ranges_df: DataFrame,
    keys: Sequence[str],
    segment_cols: Sequence[str],
    aggregate: Callable[[str], Column],
    input_cols: Sequence[str],
) -> DataFrame:
    """Return one carry row per group segment, aggregating its preceding segments if it has any."""
    window = Window.partitionBy(*keys).orderBy(segment_cols[-1])
    preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        ranges_df.groupBy(*keys, *segment_cols)
        .agg(*(aggregate(name).alias(name) for name in input_cols))
        .select(
            *keys,
            *segment_cols,
            *(
                aggregate(name).over(preceding_window).alias(name)
                for name in input_cols
            ),
            (count("*").over(preceding_window) > 0).alias("_is_carried"),
        )
        .filter("_is_carried")
    )


def compute_exact_medians(
    frame: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    For an even count, the two middle values are averaged. Unlike Spark's ``median``, this never
    collects all of a group's values in a single task.
    """
    value_counts = (
        frame.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    ranked_df = with_running(value_counts, keys, [value_col], F.sum, last_rank="count")
    totals = Lookup.measured(
        ranked_df.groupBy(*keys).agg(F.sum("count").alias("total")), keys
    )
    midpoint = col("total") / 2
    last_rank = col("last_rank")
    return (
        join_lookups(ranked_df, totals, spread_by=value_col)
        .filter((last_rank - col("count") <= midpoint) & (midpoint <= last_rank))
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
