"""Spark runtime utilities: shared scratch storage, checkpointing, caching and concurrency."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Each training iteration has per-partition overhead, so cap the count and let partitions grow.
MAX_FITTING_TASKS = 8192


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible from every node.

    It may only be left unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="leasecast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/leasecast-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is kept, so lost blocks can be recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def repartition_for_fitting(
    frame: DataFrame, keys: Sequence[str], tasks: float
) -> DataFrame:
    """Hash-partition and sort rows by ``keys``, using ``tasks`` as the target partition count.

    Spark ML's random draws depend on partition and row order, so this makes a seeded fit
    reproducible regardless of input file layout, cluster size or recomputation of lost partitions.
    """
    num_partitions = min(max(1, math.ceil(tasks)), MAX_FITTING_TASKS)
    return frame.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model table, raising if it exceeds ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"there may be at most {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so reads need no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
