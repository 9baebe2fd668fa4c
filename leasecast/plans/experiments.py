"""Experiment jobs that train forests to evaluate the training configuration."""

from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from leasecast.operators.features import FeatureEncoder, assemble_vector, fit_features
from leasecast.operators.forest import prune_to_depth, slot_importances, train_forest
from leasecast.operators.interest_model import predict_if_complete
from leasecast.operators.metrics import (
    accuracy,
    compute_confusion_matrix,
    count_examples_per_label,
)
from leasecast.operators.sampling import (
    TRAINING,
    VALIDATION,
    rebalance,
    rebalance_then_split,
    subset,
    with_fold,
    with_train_validation_split,
)
from leasecast.operators.voting import Forest, predict_class
from leasecast.recipe import (
    FOREST_DEPTH,
    FOREST_TREES,
    NO_RESAMPLING_RATES,
    OVERSAMPLING_RATES,
    UNDERSAMPLING_RATES,
)
from leasecast.runtime import checkpoint, run_concurrently, create_local_df
from leasecast.schema import SLOTS
from leasecast.sources.examples import read_labelled_examples
from leasecast.sources.folders import create_run
from leasecast.sources.models import write_artifacts, write_forest
from leasecast.sources.predictions import write_predictions
from leasecast.sources.tables import read_labelled_listings, write_table

__all__ = [
    "leak_free_evaluation",
    "cross_validate_forest",
    "compare_rebalancing",
    "forest_feature_importance",
]

TRIAL_TREES = 100
FOLDS = 3
TRIAL_DEPTHS = (4, 7, 10)
STRATEGIES = {
    "none": NO_RESAMPLING_RATES,
    "oversample": OVERSAMPLING_RATES,
    "undersample": UNDERSAMPLING_RATES,
}


def leak_free_evaluation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Estimate accuracy on unseen listings, holding out 30% before any fitting to avoid leakage.

    Returns every training listing with its subset, scores and prediction (null for incomplete
    listings). The confusion matrix and accuracy of the holdout set are written to the run's
    ``validation`` table.
    """
    listings = with_train_validation_split(
        read_labelled_listings(spark, data_dir, spread=True), "row_id"
    )
    with create_run(spark, out_dir) as run_dir:
        artifacts = write_artifacts(fit_features(subset(listings, TRAINING)), run_dir)
        encoded = FeatureEncoder(artifacts).encode(listings, "label", "subset")
        features = write_table(encoded, f"{run_dir}/features")
        examples = assemble_vector(subset(features, TRAINING).filter("is_complete"))
        nodes = train_forest(rebalance(examples, "row_id"), "row_id", trees, depth)
        forest = Forest(write_forest(nodes, run_dir))
        scored = predict_if_complete(forest, features).select(
            "row_id", "label", "subset", "manager_score", "building_score", "prediction"
        )
        predictions = write_predictions(scored, run_dir)
        holdout = subset(predictions, VALIDATION).dropna(subset="prediction")
        compute_confusion_matrix(holdout).write.parquet(f"{run_dir}/validation")
    return predictions


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's depth by three-fold cross-validation, rebalancing only the training folds.

    ``is_best`` marks the depth with the highest mean recall; ties go to the smallest depth. Each
    fold's forest is trained once at the maximum depth and pruned for the other depths.
    """
    examples = checkpoint(
        with_fold(read_labelled_examples(spark, data_dir), "line_id", FOLDS)
    )

    def evaluate_fold(fold_no: int) -> dict[int, Row]:
        in_fold = col("fold") == fold_no
        resampled = rebalance(examples.filter(~in_fold), "line_id")
        nodes = checkpoint(
            train_forest(resampled, "line_id", TRIAL_TREES, max(TRIAL_DEPTHS))
        )
        forests = {
            depth: Forest(prune_to_depth(nodes, depth)) for depth in TRIAL_DEPTHS
        }
        return {
            depth: accuracy(predict_class(forest, examples.filter(in_fold))).first()
            for depth, forest in forests.items()
        }

    fold_results = run_concurrently(
        spark, *(partial(evaluate_fold, fold_no) for fold_no in range(FOLDS))
    )

    def mean_recall(depth: int) -> float:
        return fmean(
            [result[depth].mean_recall for result in fold_results if result[depth].n]
            or [0]
        )

    best_depth = max(TRIAL_DEPTHS, key=mean_recall)
    num_examples = sum(result[best_depth].n for result in fold_results)
    return create_local_df(
        spark,
        [
            (depth, fold_no, num_examples, *result[depth], depth == best_depth)
            for depth in TRIAL_DEPTHS
            for fold_no, result in enumerate(fold_results)
        ],
        "max_depth int, fold int, examples bigint, n bigint, accuracy double, mean_recall double, "
        "is_best boolean",
    )


def compare_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no rebalancing, oversampling and undersampling on the same validation set.

    Only the training set is resampled.
    """
    examples = checkpoint(
        with_train_validation_split(read_labelled_examples(spark, data_dir), "line_id")
    )

    def evaluate_strategy(strategy: str) -> DataFrame:
        resampled = rebalance(
            subset(examples, TRAINING), "line_id", STRATEGIES[strategy]
        )
        forest = Forest(train_forest(resampled, "line_id", TRIAL_TREES))
        matrix = compute_confusion_matrix(
            predict_class(forest, subset(examples, VALIDATION))
        )
        return matrix.withColumn("strategy", lit(strategy))

    matrices = run_concurrently(
        spark, *(partial(evaluate_strategy, strategy) for strategy in STRATEGIES)
    )
    return reduce(DataFrame.unionByName, matrices).select(
        "strategy", "label", "prediction", count_examples_per_label(examples), "n"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 35 features by their normalized Gini importance in the interest forest."""
    resampled = rebalance_then_split(
        checkpoint(read_labelled_examples(spark, data_dir)), "line_id"
    )
    importances = slot_importances(train_forest(subset(resampled, TRAINING), "line_id"))
    ranked_slots = sorted(range(len(SLOTS)), key=lambda slot: -importances[slot])
    return create_local_df(
        spark,
        [
            (slot, SLOTS[slot], importances[slot], rank)
            for rank, slot in enumerate(ranked_slots, 1)
        ],
        "slot int, feature_name string, importance double, importance_rank int",
    )
