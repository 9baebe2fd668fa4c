"""Jobs that read, resample and split LIBSVM examples."""

from pyspark.sql import DataFrame, SparkSession

from leasecast.operators.sampling import (
    count_leaked_copies,
    filter_class,
    binarize_labels,
    rebalance,
    with_train_validation_split,
)
from leasecast.recipe import UNDERSAMPLING_RATES
from leasecast.schema import HIGH
from leasecast.sources.examples import (
    example_lines,
    read_labelled_examples,
    quarantine_lines,
    read_libsvm,
    write_libsvm,
)
from leasecast.sources.folders import create_run

__all__ = [
    "read_example_lines",
    "select_interest_class",
    "rebalance_classes",
    "undersample_classes",
    "collapse_labels",
    "holdout_split",
    "split_leakage_audit",
]


def read_example_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse LIBSVM lines into a label and 35 feature slots, quarantining invalid lines.

    Blank lines and comments are skipped. A valid line has the label 0, 1 or 2, strictly ascending
    indexes from 1 to 35 and finite values.
    """
    lines = example_lines(spark, data_dir)
    with create_run(spark, out_dir) as run_dir:
        quarantine_lines(lines, run_dir)
    return read_libsvm(lines)


def select_interest_class(
    spark: SparkSession, data_dir: str, label: int = HIGH
) -> DataFrame:
    """Return the labelled examples of one class (high interest by default) for inspection."""
    return filter_class(read_labelled_examples(spark, data_dir), label)


def rebalance_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Oversample high 6x and medium 2x, undersample low to 55%, and save the examples."""
    resampled = rebalance(read_labelled_examples(spark, data_dir), "line_id")
    with create_run(spark, out_dir) as run_dir:
        write_libsvm(resampled, f"{run_dir}/rebalanced_examples")
    return resampled.select("line_id", "copy_no", "label", "slots")


def undersample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the training set, keeping all high, 35% of medium and 55% of low examples."""
    return rebalance(
        read_labelled_examples(spark, data_dir), "line_id", UNDERSAMPLING_RATES
    ).drop("copy_no")


def collapse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a binary classification training set: low interest versus medium and high."""
    examples = binarize_labels(read_labelled_examples(spark, data_dir))
    return examples.select("line_id", "original_label", "label", "slots")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled examples deterministically into 70% training and 30% validation."""
    return with_train_validation_split(
        read_labelled_examples(spark, data_dir), "line_id"
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per label, the validation rows duplicated in the interest forest's training set.

    This leakage occurs because classes are rebalanced before the split, and it inflates accuracy.
    """
    return count_leaked_copies(read_labelled_examples(spark, data_dir), "line_id")
