"""Model promotion: a candidate replaces the saved model only if it is better on recent labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leasecast.operators.features import (
    FeatureArtifacts,
    FeatureEncoder,
    assemble_vector,
    fit_features,
    select_feature_inputs,
)
from leasecast.operators.forest import train_forest
from leasecast.operators.interest_model import InterestModel
from leasecast.operators.label_events import attach_labels
from leasecast.operators.metrics import accuracy
from leasecast.operators.sampling import rebalance
from leasecast.operators.voting import Forest
from leasecast.recipe import FOREST_DEPTH, FOREST_TREES
from leasecast.runtime import checkpoint
from leasecast.sources import models
from leasecast.sources.folders import create_output_folder, create_run
from leasecast.sources.tables import read_labelled_listings, read_table, write_table

__all__ = ["promote_better_model"]


def promote_better_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Train a candidate, compare it with the saved model on recent labels, and publish the winner.

    The candidate is trained on the training listings only. Both models are evaluated on the new
    listings labelled so far, and the candidate is promoted only if its mean recall is strictly
    higher. The winner's artifacts and forest are published atomically as the latest run of
    ``out_dir``, so ``out_dir`` can be used as a ``model_dir``. Within that run, the ``candidate-*``
    folder and, after a promotion, the ``previous-*`` folder also hold complete models.
    """
    model_dir = model_dir and models.resolve_model_run(spark, model_dir)
    new_listings = select_feature_inputs(
        read_table(spark, data_dir, "test_listings", spread=True)
    )
    labelled = attach_labels(new_listings, read_table(spark, data_dir, "label_events"))
    holdout = checkpoint(labelled.dropna(subset="label"))
    saved_predictions = models.load_saved_model(
        spark, data_dir, model_dir
    ).score_complete(holdout, "label")
    saved = (
        models.load_saved_artifacts(spark, data_dir, model_dir),
        models.saved_forest(spark, data_dir, model_dir),
    )

    with create_run(spark, out_dir) as run:
        with create_output_folder(spark, f"{run}/candidate") as folder:
            train_listings = read_labelled_listings(spark, data_dir, spread=True)
            candidate = _train_model(train_listings, folder, trees, depth)
        candidate_model = InterestModel(
            FeatureEncoder(candidate[0]), Forest(candidate[1])
        )
        report, is_promoted = _compare_models(
            saved_predictions, candidate_model.score_all(holdout)
        )
        if is_promoted:
            with create_output_folder(spark, f"{run}/previous") as folder:
                _save_model(*saved, folder)
        _save_model(*(candidate if is_promoted else saved), run)
        return write_table(report, f"{run}/comparison")


def _train_model(
    listings: DataFrame, folder: str, trees: int, depth: int
) -> tuple[FeatureArtifacts, DataFrame]:
    """Fit and save the artifacts, then a forest on all complete listings after rebalancing."""
    artifacts = models.write_artifacts(fit_features(listings), folder)
    features = checkpoint(FeatureEncoder(artifacts).encode_complete(listings, "label"))
    nodes = train_forest(
        rebalance(assemble_vector(features), "row_id"), "row_id", trees, depth
    )
    return artifacts, models.write_forest(nodes, folder)


def _save_model(artifacts: FeatureArtifacts, nodes: DataFrame, folder: str) -> None:
    models.write_artifacts(artifacts, folder)
    models.write_forest(nodes, folder)


def _compare_models(
    saved_predictions: DataFrame, candidate_predictions: DataFrame
) -> tuple[DataFrame, bool]:
    """Return both models' predictions and mean recalls, and whether to promote the candidate."""
    score_columns = ["manager_score", "building_score"]
    saved = saved_predictions.select(
        "row_id", "label", col("prediction").alias("saved_prediction")
    )
    candidate = candidate_predictions.withColumnRenamed(
        "prediction", "candidate_prediction"
    )
    comparison = checkpoint(
        saved.join(candidate, "row_id").select(
            "row_id",
            "label",
            *score_columns,
            "saved_prediction",
            "candidate_prediction",
        )
    )
    saved_recall, candidate_recall = (
        accuracy(comparison.withColumnRenamed(column, "prediction")).first().mean_recall
        for column in ("saved_prediction", "candidate_prediction")
    )
    is_promoted = saved_recall is not None and candidate_recall > saved_recall
    summary_columns = {
        "saved_recall": lit(saved_recall).cast("double"),
        "candidate_recall": lit(candidate_recall).cast("double"),
        "promoted": lit(is_promoted),
    }
    return comparison.withColumns(summary_columns), is_promoted
