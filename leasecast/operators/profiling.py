"""Data profiling for feature slots: summary statistics, category checks, binning and drift."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    posexplode,
    rint,
    stddev_samp,
)

from leasecast.functions.common import translate
from leasecast.operators.ordered import with_running
from leasecast.recipe import CATEGORICAL_ARITIES
from leasecast.runtime import get_max_parallelism, create_local_df
from leasecast.schema import SLOTS

# At this accuracy, the rank error of an approximate quantile is at most 0.01% of the rows.
QUANTILE_ACCURACY = 10_000


def explode_slots(
    df: DataFrame, *keep_cols: str, slots: Iterable[int] | None = None
) -> DataFrame:
    """Explode to ``(*keep_cols, slot, slot_value)`` rows, optionally filtered to ``slots``."""
    exploded_df = df.select(*keep_cols, posexplode("slots").alias("slot", "slot_value"))
    return (
        exploded_df if slots is None else exploded_df.filter(col("slot").isin(*slots))
    )


def compute_slot_statistics(examples: DataFrame, *keys: str) -> DataFrame:
    """Compute counts, min, max, mean and sample standard deviation per group and slot."""
    value = col("slot_value")
    return (
        explode_slots(examples, *keys)
        .groupBy(*keys, "slot")
        .agg(
            count("*").alias("n"),
            count_if(value != 0).alias("nonzero"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )
    )


def count_invalid_categories(examples: DataFrame, *keys: str) -> DataFrame:
    """Count the values outside the declared categories, per group and categorical slot."""
    value = col("slot_value")
    invalid_count = col("negative") + col("too_large") + col("fractional")
    return (
        explode_slots(examples, *keys, slots=CATEGORICAL_ARITIES)
        .withColumn("declared_arity", translate(col("slot"), CATEGORICAL_ARITIES))
        .groupBy(*keys, "slot", "declared_arity")
        .agg(
            count_if(value < 0).alias("negative"),
            count_if(value >= col("declared_arity")).alias("too_large"),
            count_if(value != rint(value)).alias("fractional"),
            F.max(value).alias("max_value"),
        )
        .withColumn("fits", invalid_count == 0)
    )


def approx_bin_boundaries(
    examples: DataFrame, slots: Iterable[int], num_bins: int
) -> DataFrame:
    """Return approximate equal-frequency bin boundaries as ``(slot, boundary_no, n, boundary)``.

    A single task merges all sketches for a slot, so the input is coalesced to make the number of
    sketches scale with cluster size rather than input size.
    """
    probabilities = [boundary_no / num_bins for boundary_no in range(1, num_bins)]
    quantiles = percentile_approx("slot_value", probabilities, QUANTILE_ACCURACY)
    return (
        explode_slots(examples, slots=slots)
        .coalesce(get_max_parallelism(examples.sparkSession))
        .groupBy("slot")
        .agg(count("*").alias("n"), quantiles.alias("boundaries"))
        .select("slot", "n", posexplode("boundaries").alias("position", "boundary"))
        .select("slot", (col("position") + 1).alias("boundary_no"), "n", "boundary")
    )


def compute_slot_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the per-slot means of two datasets and their exact Kolmogorov-Smirnov distance."""
    is_old = col("is_old")
    value = col("slot_value")
    combined_df = old_df.select("slots", lit(True).alias("is_old")).unionByName(
        new_df.select("slots", lit(False).alias("is_old"))
    )
    counts = (
        explode_slots(combined_df, "is_old")
        .groupBy("slot", value)
        .agg(count_if(is_old).alias("old"), count_if(~is_old).alias("new"))
    )
    cumulative = with_running(
        counts, ["slot"], ["slot_value"], F.sum, old_upto="old", new_upto="new"
    )
    # Every example has every slot, so any single slot gives the row counts of both datasets.
    sizes = cumulative.filter(col("slot") == 0).agg(F.sum("old"), F.sum("new")).first()
    old_size, new_size = (lit(size or None).cast("bigint") for size in sizes)
    cdf_diff = F.abs(col("old_upto") / old_size - col("new_upto") / new_size)
    all_slots = create_local_df(
        old_df.sparkSession, [(slot,) for slot in range(len(SLOTS))], "slot int"
    )
    return (
        cumulative.unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            (F.sum(value * col("old")) / old_size).alias("old_mean"),
            (F.sum(value * col("new")) / new_size).alias("new_mean"),
            F.max(cdf_diff).alias("ks_distance"),
        )
    )
