"""Save and load training outputs: the feature artifacts and the random forest."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leasecast.functions.geo import Point
from leasecast.operators.features import FeatureArtifacts, FeatureEncoder
from leasecast.operators.interest_model import InterestModel
from leasecast.operators.neighborhoods import collect_centers
from leasecast.operators.tags import collect_vocabulary_tags
from leasecast.operators.voting import Forest
from leasecast.runtime import run_concurrently
from leasecast.schema import TABLE_SCHEMAS
from leasecast.sources.folders import read_completion_note, require_latest_run
from leasecast.sources.tables import read_table, write_table
from leasecast.sources.text_artifacts import read_lookup

_ARTIFACT_SCHEMAS = {
    "vocabulary": "tag_no int, tag string",
    "centers": "center_no int, longitude double, latitude double",
    "lookups": "lookup_name string, lookup_key string, lookup_value double",
}


def write_lookups(lookups: DataFrame, run: str) -> None:
    """Write lookups to a run folder, partitioned by name. Any key and value round-trips intact."""
    lookups.write.parquet(f"{run}/lookups", partitionBy="lookup_name")


def write_artifacts(artifacts: FeatureArtifacts, run: str) -> FeatureArtifacts:
    """Write the vocabulary, the centers and the three lookups, and return the reloaded artifacts."""
    spark = artifacts.lookups.sparkSession
    vocabulary = artifacts.vocabulary.withColumn("tag_no", col("tag_no").cast("int"))
    centers = artifacts.centers.withColumn("center_no", col("center_no").cast("int"))
    run_concurrently(
        spark,
        partial(vocabulary.write.parquet, f"{run}/vocabulary"),
        partial(centers.write.parquet, f"{run}/centers"),
        partial(write_lookups, artifacts.lookups, run),
    )
    return read_artifacts(spark, run)


def read_artifact(spark: SparkSession, run: str, name: str) -> DataFrame:
    """Read the "vocabulary", "centers" or "lookups" artifact from a run folder."""
    return spark.read.schema(_ARTIFACT_SCHEMAS[name]).parquet(f"{run}/{name}")


def read_artifacts(spark: SparkSession, run: str) -> FeatureArtifacts:
    """Read all feature artifacts from a training run folder."""
    return FeatureArtifacts(
        *(read_artifact(spark, run, name) for name in FeatureArtifacts._fields)
    )


def write_forest(nodes: DataFrame, run: str) -> DataFrame:
    """Write a forest's nodes to a run folder, and return the reloaded nodes."""
    return write_table(nodes, f"{run}/forest")


def read_forest(spark: SparkSession, run: str) -> DataFrame:
    """Read the forest's nodes from a training run folder."""
    return spark.read.schema(TABLE_SCHEMAS["saved_forest"]).parquet(f"{run}/forest")


def resolve_model_run(spark: SparkSession, model_dir: str) -> str:
    """Return ``model_dir`` if it is a completed run, otherwise the latest run under it."""
    is_run = read_completion_note(spark, model_dir) is not None
    return model_dir if is_run else require_latest_run(spark, model_dir)


def load_saved_artifact(
    spark: SparkSession, data_dir: str, model_dir: str | None, name: str
) -> DataFrame:
    """Load an artifact from ``model_dir`` if given, else from a ``saved_*`` table in ``data_dir``."""
    if model_dir:
        return read_artifact(spark, resolve_model_run(spark, model_dir), name)
    if name == "lookups":
        return read_lookup(read_table(spark, data_dir, "saved_lookups", spread=True))
    return read_table(
        spark, data_dir, "saved_tags" if name == "vocabulary" else "saved_centers"
    )


def load_saved_artifacts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> FeatureArtifacts:
    """Load all saved artifacts from the same run, even if another run completes concurrently."""
    run = model_dir and resolve_model_run(spark, model_dir)
    return FeatureArtifacts(
        *(
            load_saved_artifact(spark, data_dir, run, name)
            for name in FeatureArtifacts._fields
        )
    )


def saved_tags(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> list[str]:
    """Return the tags of the saved vocabulary in feature slot order."""
    return collect_vocabulary_tags(
        load_saved_artifact(spark, data_dir, model_dir, "vocabulary")
    )


def saved_centers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> list[Point]:
    """Return the saved cluster centers ordered by ``center_no``."""
    return collect_centers(load_saved_artifact(spark, data_dir, model_dir, "centers"))


def saved_lookups(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the entries of the saved lookups."""
    return load_saved_artifact(spark, data_dir, model_dir, "lookups")


def saved_forest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the forest's nodes from ``model_dir`` if given, else the ``saved_forest`` table."""
    if model_dir:
        return read_forest(spark, resolve_model_run(spark, model_dir))
    return read_table(spark, data_dir, "saved_forest")


def load_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> InterestModel:
    """Load the saved artifacts and forest of a single run for scoring."""
    run = model_dir and resolve_model_run(spark, model_dir)
    encoder, forest = run_concurrently(
        spark,
        lambda: FeatureEncoder(load_saved_artifacts(spark, data_dir, run)),
        lambda: Forest(saved_forest(spark, data_dir, run)),
    )
    return InterestModel(encoder, forest)


def write_model(spark: SparkSession, model: PipelineModel, run: str) -> PipelineModel:
    """Save a Spark ML model to a run folder, and return the reloaded model."""
    model.write().session(spark).save(f"{run}/model")
    return PipelineModel.read().session(spark).load(f"{run}/model")
