"""Jobs that compute the 35 model features from listings.

Features are computed only for complete listings: those with a valid value in every column except
the addresses and the label.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count

from leasecast.functions.listing import clamp_rooms, price_per_room, stateless_features
from leasecast.operators.features import apply_features, assemble_vector, fit_features
from leasecast.plans import steps
from leasecast.schema import SLOTS
from leasecast.sources.examples import write_scoring_examples
from leasecast.sources.folders import create_run
from leasecast.sources.models import (
    load_saved_artifact,
    load_saved_artifacts,
    write_artifacts,
)
from leasecast.sources.tables import (
    read_all_listings,
    read_labelled_listings,
    read_table,
    write_table,
)

__all__ = [
    "listing_row_features",
    "clamped_room_counts",
    "listing_feature_table",
    "build_training_set",
    "build_scoring_set",
    "export_scoring_examples",
]


def listing_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training listing's array sizes, price per room, text length and posting time."""
    listings = read_table(spark, data_dir, "train_listings", spread=True)
    features = stateless_features()
    return listings.withColumns(features).select("row_id", *features)


def clamped_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training listings whose room counts are clamped when computing price per room.

    These are studios, very large homes and data entry errors.
    """
    bedrooms = col("bedrooms")
    bathrooms = col("bathrooms")
    clamped_beds, clamped_baths = clamp_rooms(bedrooms, bathrooms)
    listings = read_table(spark, data_dir, "train_listings")
    return listings.filter(
        (clamped_beds != bedrooms) | (clamped_baths != bathrooms)
    ).select(
        "row_id",
        bedrooms,
        bathrooms,
        clamped_beds.alias("counted_bedrooms"),
        clamped_baths.alias("counted_bathrooms"),
        price_per_room().alias("price_per_room"),
    )


def listing_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write one keyed feature table for training and new listings, partitioned by dataset.

    The vocabulary and lookups are fitted on the training listings and saved; the existing
    neighborhood centers are reused.
    """
    train_listings = read_labelled_listings(spark, data_dir)
    artifacts = fit_features(
        train_listings,
        centers=load_saved_artifact(spark, data_dir, model_dir, "centers"),
    )
    listings = read_all_listings(spark, data_dir, spread=True)
    with create_run(spark, out_dir) as run_dir:
        features = apply_features(
            write_artifacts(artifacts, run_dir), listings, "dataset", "label"
        )
        feature_table = features.select("dataset", "row_id", "label", *SLOTS)
        return write_table(feature_table, f"{run_dir}/features", folder_per="dataset")


def build_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save all artifacts from the training column files, and write the examples.

    The examples are the complete labelled listings, written as LIBSVM text sorted by label. Each
    example's own label contributes to its manager and building scores (target leakage).
    """
    with create_run(spark, out_dir) as run_dir:
        return steps.write_training_set(spark, data_dir, run_dir)


def build_scoring_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write scoring examples from the unlabelled column files, using the saved artifacts."""
    artifacts = load_saved_artifacts(spark, data_dir, model_dir)
    with create_run(spark, out_dir) as run_dir:
        return steps.write_scoring_set(spark, data_dir, artifacts, run_dir)


def export_scoring_examples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export the table of new listings as sparse LIBSVM lines for a separate scoring process."""
    listings = read_table(spark, data_dir, "test_listings", spread=True)
    features = apply_features(
        load_saved_artifacts(spark, data_dir, model_dir), listings
    )
    with create_run(spark, out_dir) as run_dir:
        lines = write_scoring_examples(assemble_vector(features), run_dir)
    num_pairs = regexp_count("line_text", lit(":")).alias("num_pairs")
    return lines.select("row_id", "listing_id", num_pairs, "line_text")
