"""Jobs that exchange listings, examples and models with other tools, as plain files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leasecast.operators.cells import to_listings_table
from leasecast.operators.features import (
    FeatureArtifacts,
    apply_features,
    assemble_vector,
)
from leasecast.operators.sampling import filter_class
from leasecast.schema import CLASS_NAMES, DATASETS
from leasecast.sources.column_files import read_listings, write_column_folders
from leasecast.sources.examples import (
    read_libsvm,
    read_training_lines,
    write_training_examples,
)
from leasecast.sources.folders import create_run
from leasecast.sources.mllib_models import read_mllib_centers, read_mllib_forest
from leasecast.sources.models import load_saved_artifacts, write_artifacts, write_forest
from leasecast.sources.tables import read_labelled_listings, read_table, write_table
from leasecast.sources.text_artifacts import (
    read_lookup_folders,
    read_vocabulary,
    write_lookup_folders,
    write_vocabulary,
)

__all__ = [
    "export_column_files",
    "export_training_examples",
    "export_text_artifacts",
    "import_model",
]


def export_column_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the typed listings as plain JSON column files, with one folder of shards per column.

    The run directory can be used as the ``data_dir`` of any job that reads column files. Returns
    the listings read back from the export.
    """
    with create_run(spark, out_dir) as run_dir:
        for dataset in DATASETS:
            write_column_folders(
                read_table(spark, data_dir, f"{dataset}_listings"), run_dir, dataset
            )
    return to_listings_table(read_listings(spark, run_dir))


def export_training_examples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    only_class: str | None = None,
) -> DataFrame:
    """Export the complete training listings as LIBSVM text sorted by label, using saved artifacts.

    ``only_class`` ("low", "medium" or "high") restricts the export to one class. Returns the
    examples read back from the export, numbered by line.
    """
    listings = read_labelled_listings(spark, data_dir, spread=True)
    if only_class:
        listings = filter_class(listings, CLASS_NAMES.index(only_class))
    features = apply_features(
        load_saved_artifacts(spark, data_dir, model_dir), listings, "label"
    )
    with create_run(spark, out_dir) as run_dir:
        write_training_examples(
            assemble_vector(write_table(features, f"{run_dir}/features")), run_dir
        )
    return read_libsvm(read_training_lines(spark, run_dir))


def _build_artifact_entries(vocabulary: DataFrame, lookups: DataFrame) -> DataFrame:
    tag_entries = vocabulary.select(
        lit("vocabulary"), "tag", col("tag_no").cast("double")
    )
    lookup_entries = lookups.select("lookup_name", "lookup_key", "lookup_value")
    return tag_entries.union(lookup_entries).toDF(
        "artifact", "entry_key", "entry_value"
    )


def export_text_artifacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export the saved vocabulary and lookups as text, excluding invalid and superseded lines.

    Returns all entries read back from the export; a tag's value is its vocabulary index.
    """
    artifacts = load_saved_artifacts(spark, data_dir, model_dir)
    with create_run(spark, out_dir) as run_dir:
        write_vocabulary(artifacts.vocabulary, f"{run_dir}/vocabulary")
        write_lookup_folders(artifacts.lookups, run_dir)
    return _build_artifact_entries(
        read_vocabulary(spark, f"{run_dir}/vocabulary"),
        read_lookup_folders(spark, run_dir),
    )


def import_model(
    spark: SparkSession,
    out_dir: str,
    vocabulary: str,
    lookups: str,
    centers: str,
    forest: str,
) -> DataFrame:
    """Import an externally trained model so that ``out_dir`` can be used as a ``model_dir``.

    ``vocabulary`` is text with one tag per line. ``lookups`` holds the text folders building_score,
    manager_score and manager_code. ``centers`` and ``forest`` are a k-means model and a random
    forest saved by ``spark.mllib``. Returns the vocabulary and lookup entries.
    """
    artifacts = FeatureArtifacts(
        read_vocabulary(spark, vocabulary),
        read_mllib_centers(spark, centers),
        read_lookup_folders(spark, lookups),
    )
    with create_run(spark, out_dir) as run_dir:
        write_forest(read_mllib_forest(spark, forest), run_dir)
        saved_artifacts = write_artifacts(artifacts, run_dir)
    return _build_artifact_entries(saved_artifacts.vocabulary, saved_artifacts.lookups)
