"""Jobs that profile the feature slots, to validate examples before training or prediction."""

from pyspark.sql import DataFrame, SparkSession

from leasecast.functions.labels import count_classes, mean_label
from leasecast.operators import profiling
from leasecast.operators.features import apply_features, assemble_vector
from leasecast.recipe import FOREST_BINS
from leasecast.schema import SLOTS
from leasecast.sources.examples import (
    example_lines,
    read_labelled_examples,
    read_libsvm,
)
from leasecast.sources.models import load_saved_artifacts
from leasecast.sources.tables import read_table

__all__ = [
    "category_range_check",
    "feature_statistics",
    "feature_drift",
    "interest_by_feature_value",
    "approx_feature_bins",
]

# Low-cardinality slots come first. They include the manager code, but trees treat it as continuous.
DISCRETE_SLOTS = range(SLOTS.index("num_tags"))
CONTINUOUS_SLOTS = (
    SLOTS.index("manager_code"),
    *range(SLOTS.index("num_tags"), len(SLOTS)),
)


def category_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside a slot's declared categories, such as month 12 or 1.5 bathrooms."""
    return profiling.count_invalid_categories(
        read_libsvm(example_lines(spark, data_dir)), "dataset"
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean and standard deviation of every slot in each dataset."""
    return profiling.compute_slot_statistics(
        read_libsvm(example_lines(spark, data_dir)), "dataset"
    )


def feature_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure per-slot distribution drift between the training examples and the new listings."""
    listings = read_table(spark, data_dir, "test_listings", spread=True)
    new_examples = assemble_vector(
        apply_features(load_saved_artifacts(spark, data_dir, model_dir), listings)
    )
    return profiling.compute_slot_drift(
        read_labelled_examples(spark, data_dir), new_examples
    )


def interest_by_feature_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution for each value of the discrete features."""
    slot_values = profiling.explode_slots(
        read_labelled_examples(spark, data_dir), "label", slots=DISCRETE_SLOTS
    )
    class_counts = slot_values.groupBy("slot", "slot_value").agg(*count_classes())
    return class_counts.withColumn("mean_label", mean_label())


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 32 equal-frequency bins for each continuous feature."""
    examples = read_labelled_examples(spark, data_dir)
    return profiling.approx_bin_boundaries(examples, CONTINUOUS_SLOTS, FOREST_BINS)
