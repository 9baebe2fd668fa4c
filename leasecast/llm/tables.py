"""Read the corpus tables and materialize intermediate results to shared storage."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leasecast.runtime import new_scratch_path, session_settings
from leasecast.sources.folders import temporary_folder
from leasecast.sources.tables import repartition_if_small, get_table_path

Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``documents``, ``labels``, ``benchmark`` or ``pages`` tables."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few files to use all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return repartition_if_small(documents, get_table_path(data_dir, "documents"))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss.

    ``path`` defaults to a new scratch location.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda df: materialize(df, f"{temp_dir}/{uuid.uuid4().hex}")
