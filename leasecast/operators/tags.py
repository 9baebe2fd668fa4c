"""Amenity tag counts and vocabulary selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
)

from leasecast.functions.labels import count_classes, mean_label
from leasecast.functions.tags import (
    multi_hot_encode,
    normalize_tag,
    normalize_tags,
    tag_bits,
)
from leasecast.runtime import collect_at_most, create_local_df
from leasecast.schema import VOCABULARY_SIZE

# At this sketch size, the error in a tag's count is at most about 0.02% of all occurrences.
SKETCH_ITEMS = 10_000

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
SKETCH_GROUPS = 256


def explode_tags(listings: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode listings to one row per normalised, non-null tag, retaining ``keep_cols``."""
    tags_df = listings.select(*keep_cols, explode("features").alias("tag"))
    return tags_df.filter(col("tag").isNotNull()).withColumn(
        "tag", normalize_tag(col("tag"))
    )


def count_tags(listings: DataFrame, *keys: str) -> DataFrame:
    """Count tag occurrences as ``(*keys, tag, n)``, including duplicates within a listing."""
    return (
        explode_tags(listings, *keys).groupBy(*keys, "tag").agg(count("*").alias("n"))
    )


def top_tags(counts: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the ``k`` most frequent tags as ``(tag_no, tag, n)``, ties in code-point order."""
    top_df = counts.orderBy(desc("n"), "tag").limit(k)
    sorted_tags = sort_array(collect_list(struct(-col("n"), "tag", "n")))
    ranked_df = top_df.agg(sorted_tags.alias("top")).select(
        posexplode("top").alias("tag_no", "entry")
    )
    return ranked_df.select("tag_no", "entry.tag", "entry.n")


def approx_top_tags(listings: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """Approximate ``top_tags`` with fixed-size frequent-items sketches, bounding the shuffle size.

    A sketch only reports tags whose counts exceed its error bound. If fewer than ``k`` do, every
    other tag's count is within that bound of 1, so any of them can be used to pad the result.
    """
    sketches = (
        explode_tags(listings)
        .withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(expr(f"approx_top_k_accumulate(tag, {SKETCH_ITEMS})").alias("sketch"))
    )
    # Spark fails when merging zero sketches. Grouping by a constant skips empty partitions.
    combined_sketch = expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS})")
    merged_df = sketches.groupBy(lit(True)).agg(combined_sketch.alias("sketch"))
    estimates = merged_df.select(
        inline(expr(f"approx_top_k_estimate(sketch, {SKETCH_ITEMS})")).alias("tag", "n")
    )
    top_counts = {row.tag: row.n for row in top_tags(estimates.dropna(), k).collect()}
    if len(top_counts) < k:
        top_counts = dict.fromkeys(_sample_tags_by_hash(listings), 1) | top_counts
    return top_tags(
        create_local_df(
            listings.sparkSession, top_counts.items(), "tag string, n bigint"
        ),
        k,
    )


def _sample_tags_by_hash(listings: DataFrame) -> list[str]:
    """Hash tags into ``SKETCH_GROUPS`` buckets and return one tag per non-empty bucket."""
    buckets = explode_tags(listings).groupBy(pmod(F.hash("tag"), lit(SKETCH_GROUPS)))
    return [row.tag for row in buckets.agg(F.min("tag").alias("tag")).collect()]


def collect_vocabulary_tags(vocabulary: DataFrame) -> list[str]:
    """Collect the tags of a vocabulary table, one per tag slot, in slot order."""
    rows = collect_at_most(
        vocabulary.orderBy("tag_no"), VOCABULARY_SIZE, "tags in a vocabulary"
    )
    return [row.tag for row in rows]


def with_tag_flags(listings: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Add the multi-hot columns ``tag_00`` to ``tag_19`` for the given vocabulary tags."""
    bitmask_df = listings.withColumn("_bits", tag_bits(col("features"), tags))
    return bitmask_df.withColumns(multi_hot_encode(col("_bits"))).drop("_bits")


def compute_interest_by_tag(labelled_df: DataFrame) -> DataFrame:
    """Compute each tag's class counts, mean label and lift over the overall mean label."""
    tagged_df = labelled_df.filter(col("features").isNotNull())
    tags = array_distinct(normalize_tags(col("features")))
    overall_mean = tagged_df.agg(avg("label")).scalar()
    return (
        tagged_df.select("label", explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(*count_classes())
        .withColumn("mean_label", mean_label())
        .withColumn("lift", try_divide(col("mean_label"), overall_mean))
    )
