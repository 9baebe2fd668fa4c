"""The four pipeline steps from column files to predictions. Each writes to a run directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from leasecast.functions.labels import encode_label
from leasecast.operators.features import (
    FeatureArtifacts,
    FeatureEncoder,
    apply_features,
    assemble_vector,
    fit_features,
)
from leasecast.operators.forest import train_forest
from leasecast.operators.metrics import (
    compute_confusion_matrix,
    count_examples_per_label,
)
from leasecast.operators.sampling import (
    TRAINING,
    VALIDATION,
    rebalance_then_split,
    subset,
)
from leasecast.operators.voting import Forest, predict_class
from leasecast.recipe import FOREST_DEPTH, FOREST_TREES
from leasecast.runtime import run_concurrently
from leasecast.schema import (
    LABELLED_COLUMNS,
    REQUIRED_COLUMNS,
    LENGTH_ONLY_COLUMNS,
    SLOTS,
    TEST,
    TRAIN,
)
from leasecast.sources.column_files import read_listings
from leasecast.sources.examples import (
    quarantine_lines,
    read_libsvm,
    store_examples,
    write_scoring_examples,
    write_training_examples,
)
from leasecast.sources.folders import temporary_folder
from leasecast.sources.models import write_artifacts, write_forest
from leasecast.sources.predictions import write_predictions
from leasecast.sources.tables import write_table


def write_training_set(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Fit and save the artifacts from column files, then write and return the labelled features."""
    label = when(col("has_interest_level"), encode_label(col("interest_level")))
    with temporary_folder(spark) as staging_dir:
        raw_listings = read_listings(
            spark,
            data_dir,
            TRAIN,
            LABELLED_COLUMNS,
            LENGTH_ONLY_COLUMNS,
            run,
            staging_dir,
        )
        labelled = raw_listings.select(
            "row_id", *REQUIRED_COLUMNS, label.alias("label")
        )
        listings = write_table(labelled, f"{run}/listings")
    artifacts = write_artifacts(fit_features(listings), run)
    features = apply_features(artifacts, listings.dropna(subset="label"), "label")
    stored_features = write_table(features, f"{run}/features")
    write_training_examples(assemble_vector(stored_features), run)
    return stored_features


def write_scoring_set(
    spark: SparkSession, data_dir: str, artifacts: FeatureArtifacts, run: str
) -> DataFrame:
    """Write and return the features of unlabelled column files, without refitting the artifacts."""
    with temporary_folder(spark) as staging_dir:
        read_args = TEST, REQUIRED_COLUMNS, LENGTH_ONLY_COLUMNS
        load_listings = partial(
            read_listings, spark, data_dir, *read_args, run, staging_dir
        )
        listings, encoder = run_concurrently(
            spark, load_listings, partial(FeatureEncoder, artifacts)
        )
        stored_features = write_table(
            encoder.encode_complete(listings), f"{run}/features"
        )
    write_scoring_examples(assemble_vector(stored_features), run)
    return stored_features


def train_and_evaluate(
    lines: DataFrame, run: str, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH
) -> DataFrame:
    """Train and save a forest from numbered LIBSVM lines; write and return its validation report.

    Classes are rebalanced before the split, so duplicated examples leak between the training and
    validation sets and the accuracy is optimistic. The saved forest is the one that was validated.
    """
    examples = store_examples(lines, run)
    rebalanced = rebalance_then_split(examples, "line_id")
    nodes = write_forest(
        train_forest(subset(rebalanced, TRAINING), "line_id", trees, depth), run
    )
    matrix = compute_confusion_matrix(
        predict_class(Forest(nodes), subset(rebalanced, VALIDATION))
    )
    report = matrix.select(
        "label", "prediction", count_examples_per_label(examples), "n", "accuracy"
    )
    return write_table(report, f"{run}/validation")


def score_batch(
    forest: Forest,
    lines: DataFrame,
    run: str,
    show: Mapping[str, str] | None = None,
    text_order: str | None = None,
) -> DataFrame:
    """Score every valid LIBSVM line, then write and return the predictions with their key columns.

    ``show`` maps the names of features to include in the output to their data types.
    """
    key_columns = [name for name in lines.columns if name != "line_text"]
    feature_columns = [
        col("slots")[SLOTS.index(name)].cast(data_type).alias(name)
        for name, data_type in (show or {}).items()
    ]
    predictions = predict_class(forest, read_libsvm(lines)).select(
        *key_columns, *feature_columns, "prediction"
    )
    stored_predictions, _ = run_concurrently(
        lines.sparkSession,
        partial(write_predictions, predictions, run, text_order),
        partial(quarantine_lines, lines, run),
    )
    return stored_predictions
