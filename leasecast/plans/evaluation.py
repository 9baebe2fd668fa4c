"""Jobs that evaluate a saved forest against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from leasecast.operators import metrics
from leasecast.operators.voting import Forest, predict_class
from leasecast.operators.what_if import compute_permutation_importance
from leasecast.runtime import checkpoint
from leasecast.sources.examples import read_labelled_examples
from leasecast.sources.models import saved_forest, load_saved_model
from leasecast.sources.tables import read_labelled_listings

__all__ = [
    "forest_confusion_matrix",
    "monthly_class_metrics",
    "cold_start_metrics",
    "accuracy_by_tree_count",
    "vote_calibration",
    "permutation_importance",
]

TREE_COUNTS = (1, 5, 10, 25, 50, 100, 250, 500)
SHARE_BINS = 10


def forest_confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved forest's confusion matrix and accuracy on all labelled examples."""
    forest = Forest(saved_forest(spark, data_dir, model_dir))
    return metrics.compute_confusion_matrix(
        predict_class(forest, read_labelled_examples(spark, data_dir))
    )


def monthly_class_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's precision, recall and F1 on labelled listings by posting month."""
    listings = read_labelled_listings(spark, data_dir, spread=True).withColumn(
        "posted_month", substring("created", 1, len("yyyy-MM"))
    )
    model = load_saved_model(spark, data_dir, model_dir)
    scored = model.score_complete(listings, "posted_month", "label")
    return metrics.compute_class_metrics(scored, "posted_month")


def cold_start_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare precision, recall and F1 between seen and unseen managers and buildings.

    A manager or building missing from the saved lookups gets the fallback score. The gap shows
    the potential gain from refitting the lookups.
    """
    seen_cols = ("manager_seen", "building_seen")
    listings = read_labelled_listings(spark, data_dir, spread=True)
    scored = load_saved_model(spark, data_dir, model_dir).score_complete(
        listings, "label", *seen_cols
    )
    return metrics.compute_class_metrics(scored, *seen_cols)


def accuracy_by_tree_count(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute accuracy by tree count, to check whether 500 trees are necessary and sufficient."""
    forest = Forest(saved_forest(spark, data_dir, model_dir))
    return metrics.compute_accuracy_by_tree_count(
        forest, read_labelled_examples(spark, data_dir), TREE_COUNTS
    )


def vote_calibration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Check whether the forest's vote shares are calibrated probabilities, in ten bins per class."""
    forest = Forest(saved_forest(spark, data_dir, model_dir))
    return metrics.compute_calibration(
        forest, read_labelled_examples(spark, data_dir), SHARE_BINS
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the drop in the saved forest's accuracy when each feature is permuted in turn.

    Unlike impurity-based importance, this needs no training and isn't biased towards
    high-cardinality features such as the listing id.
    """
    forest = Forest(saved_forest(spark, data_dir, model_dir))
    return compute_permutation_importance(
        forest, checkpoint(read_labelled_examples(spark, data_dir)), "line_id"
    )
