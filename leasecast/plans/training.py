"""Jobs that train and save models."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from leasecast.functions.labels import class_columns, argmax_class
from leasecast.operators import classifiers
from leasecast.operators.features import apply_features, assemble_vector, fit_features
from leasecast.operators.forest import train_forest
from leasecast.operators.label_events import attach_labels
from leasecast.operators.sampling import (
    TRAINING,
    binarize_labels,
    rebalance,
    subset,
    with_train_validation_split,
)
from leasecast.operators.text import filter_with_description
from leasecast.operators.voting import Forest, predict_class
from leasecast.plans import steps
from leasecast.recipe import FOREST_DEPTH, FOREST_TREES
from leasecast.runtime import checkpoint
from leasecast.schema import TRAIN
from leasecast.sources.examples import (
    example_lines,
    read_labelled_examples,
    read_training_lines,
)
from leasecast.sources.folders import create_run
from leasecast.sources.models import write_artifacts, write_forest, write_model
from leasecast.sources.predictions import write_predictions
from leasecast.sources.tables import (
    union_datasets,
    read_labelled_listings,
    read_table,
    write_table,
)

__all__ = [
    "train_interest_forest",
    "train_from_column_files",
    "retrain_with_late_labels",
    "forest_class_probabilities",
    "train_logistic_model",
    "train_boosted_trees",
    "train_description_model",
]


def train_interest_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Train and save the random forest on the labelled examples, and return validation results.

    After class rebalancing, 70% of the resampled rows are used to train the forest (500 trees by
    default) and the rest to compute the confusion matrix. Use ``leak_free_evaluation`` to estimate
    accuracy on new listings.
    """
    with create_run(spark, out_dir) as run_dir:
        return steps.train_and_evaluate(
            example_lines(spark, data_dir, TRAIN), run_dir, trees, depth
        )


def train_from_column_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Fit and save artifacts and a forest from training column files; return validation results."""
    with create_run(spark, out_dir) as run_dir:
        steps.write_training_set(spark, data_dir, run_dir)
        return steps.train_and_evaluate(
            read_training_lines(spark, run_dir), run_dir, trees, depth
        )


def retrain_with_late_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Refit the artifacts and forest with late-arriving labels, and score unlabelled listings.

    New listings that have since been labelled are added to the training set. The forest is trained
    on the full set, with no holdout.
    """
    new_listings = attach_labels(
        read_table(spark, data_dir, "test_listings", spread=True),
        read_table(spark, data_dir, "label_events"),
    )
    listings = union_datasets(
        read_labelled_listings(spark, data_dir, spread=True), new_listings
    )
    # row_id is only unique within a dataset, so build a composite key.
    listings = listings.withColumn("listing_key", concat_ws("/", "dataset", "row_id"))
    has_label = col("label").isNotNull()
    with create_run(spark, out_dir) as run_dir:
        artifacts = write_artifacts(fit_features(listings.filter(has_label)), run_dir)
        features = apply_features(artifacts, listings, "listing_key", "label")
        examples = assemble_vector(write_table(features, f"{run_dir}/features"))
        resampled = rebalance(examples.filter(has_label), "listing_key")
        forest = Forest(
            write_forest(train_forest(resampled, "listing_key", trees, depth), run_dir)
        )
        predictions = predict_class(forest, examples.filter(~has_label))
        return write_predictions(
            predictions.select(
                "row_id", "manager_score", "building_score", "prediction"
            ),
            run_dir,
        )


def _split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        with_train_validation_split(read_labelled_examples(spark, data_dir), "line_id")
    )


def forest_class_probabilities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the forest without rebalancing, and return class probabilities per example.

    ``soft_prediction`` is the most probable class; ``hard_prediction`` has the most tree votes.
    """
    examples = _split_examples(spark, data_dir)
    with create_run(spark, out_dir) as run_dir:
        forest = Forest(
            write_forest(train_forest(subset(examples, TRAINING), "line_id"), run_dir)
        )
    probabilities = col("shares")
    return examples.withColumns(
        {"shares": forest.shares(), "votes": forest.votes()}
    ).select(
        "line_id",
        "label",
        "subset",
        *class_columns(probabilities, "p"),
        argmax_class(probabilities).alias("soft_prediction"),
        argmax_class(col("votes")).alias("hard_prediction"),
    )


def _train_save_and_predict(
    train_fn: Callable[[DataFrame, str], PipelineModel],
    df: DataFrame,
    key: str,
    out_dir: str | None,
) -> DataFrame:
    """Fit and save a model on the training subset, then score all rows with the reloaded model."""
    spark = df.sparkSession
    with create_run(spark, out_dir) as run_dir:
        model = write_model(spark, train_fn(subset(df, TRAINING), key), run_dir)
    scored = classifiers.with_probabilities(model, df)
    return scored.withColumn("prediction", argmax_class(col("probabilities")))


def _build_three_class_report(scored: DataFrame, key: str) -> DataFrame:
    probabilities = class_columns(col("probabilities"), "p")
    return scored.select(key, "label", "subset", *probabilities, "prediction")


def train_logistic_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a multinomial logistic regression baseline, and return class probabilities."""
    examples = _split_examples(spark, data_dir)
    scored = _train_save_and_predict(
        classifiers.train_logistic, examples, "line_id", out_dir
    )
    return _build_three_class_report(scored, "line_id")


def train_boosted_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a binary boosted-tree classifier: medium or high interest (label 1) vs low."""
    examples = binarize_labels(_split_examples(spark, data_dir))
    scored = _train_save_and_predict(
        classifiers.train_boosting, examples, "line_id", out_dir
    )
    p_interest = col("probabilities")[1].alias("p_interest")
    return scored.select("line_id", "label", "subset", p_interest, "prediction")


def train_description_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a description-only model to measure the text's signal beyond its length."""
    listings = filter_with_description(
        read_labelled_listings(spark, data_dir, spread=True)
    )
    examples = with_train_validation_split(
        listings.select("row_id", "label", "description"), "row_id"
    )
    scored = _train_save_and_predict(
        classifiers.train_on_descriptions, examples, "row_id", out_dir
    )
    return _build_three_class_report(scored, "row_id")
