"""Amenity tag jobs. Tags are lower-cased and hyphens are removed, but whitespace is not trimmed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from leasecast.operators import tags
from leasecast.schema import TAG_SLOTS
from leasecast.sources.folders import create_run
from leasecast.sources.models import saved_tags
from leasecast.sources.tables import read_labelled_listings, read_table, write_table

__all__ = [
    "tag_frequencies",
    "tag_vocabulary",
    "approx_tag_vocabulary",
    "tag_flags",
    "tag_interest",
]


def tag_frequencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count every tag in the training listings and write the counts in descending order."""
    counts = tags.count_tags(read_table(spark, data_dir, "train_listings"))
    with create_run(spark, out_dir) as run:
        return write_table(counts.orderBy(desc("n"), "tag"), f"{run}/tag_frequencies")


def tag_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select and save the 20 most frequent tags, indexed in feature slot order."""
    vocabulary = tags.top_tags(
        tags.count_tags(read_table(spark, data_dir, "train_listings"))
    )
    with create_run(spark, out_dir) as run:
        return write_table(vocabulary, f"{run}/vocabulary")


def approx_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20 most frequent tags in fixed memory, for high-cardinality free-text tags."""
    vocabulary = tags.approx_top_tags(read_table(spark, data_dir, "train_listings"))
    return vocabulary.withColumnRenamed("n", "estimated_n")


def tag_flags(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode each new listing's amenities as 20 flags using the saved vocabulary."""
    vocabulary = saved_tags(spark, data_dir, model_dir)
    listings = read_table(spark, data_dir, "test_listings")
    return tags.with_tag_flags(listings, vocabulary).select("row_id", *TAG_SLOTS)


def tag_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise interest by tag, to help select tags for the vocabulary.

    Tags are deduplicated within each listing. ``lift`` is the ratio of a tag's mean label to that
    of all listings with a non-null tag list, including empty lists.
    """
    return tags.compute_interest_by_tag(read_labelled_listings(spark, data_dir))
