"""Versioned output directories with atomic commits.

Jobs never overwrite or delete output. Each run writes a new numbered directory and adds a
completion marker last; readers use the latest complete run. A rerun therefore supersedes the output
without duplicating it, and a failed run leaves the previous output current.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, regexp_replace, xxhash64

from leasecast.runtime import new_scratch_path, create_local_df

COMPLETION_MARKER = "_COMPLETE"
_RUN_NAME_PATTERN = re.compile(r"run-(\d{6})-\w+")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at a path or glob."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files the scan skips."""
    paths = create_local_df(df.sparkSession, zip(df.inputFiles()), "path string")
    return paths.withColumn("path", regexp_replace("path", r"^(\w+):///", "$1:/"))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    children = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(child.getPath().getName() for child in children)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory and delete it on exit."""
    folder = new_scratch_path(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def create_output_folder(
    spark: SparkSession, prefix: str, note: str = ""
) -> Iterator[str]:
    """Yield a new path ``<prefix>-<random>``; on success, write ``note`` to a completion marker."""
    folder = f"{prefix}-{uuid.uuid4().hex[:8]}"
    yield folder
    fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/{COMPLETION_MARKER}")
    stream = fs.create(marker_path, False)
    try:
        stream.write(note.encode())
    finally:
        stream.close()


def read_completion_note(spark: SparkSession, folder: str) -> str | None:
    """Return the contents of a directory's completion marker, or None if it has no marker."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/{COMPLETION_MARKER}")
    if not fs.exists(marker_path):
        return None
    stream = fs.open(marker_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _list_runs(spark: SparkSession, out_dir: str) -> list[re.Match]:
    return [
        run
        for run in map(_RUN_NAME_PATTERN.fullmatch, list_child_names(spark, out_dir))
        if run
    ]


@contextmanager
def create_run(
    spark: SparkSession, out_dir: str | None, note: str = ""
) -> Iterator[str]:
    """Yield the next run directory under ``out_dir``, or under a scratch path if it is None."""
    out_dir = out_dir or new_scratch_path(spark)
    run_number = 1 + max((int(run[1]) for run in _list_runs(spark, out_dir)), default=0)
    with create_output_folder(
        spark, f"{out_dir}/run-{run_number:06d}", note
    ) as run_dir:
        yield run_dir


def iter_complete_runs(spark: SparkSession, out_dir: str) -> Iterator[str]:
    """Iterate over the complete run directories under ``out_dir``, newest first."""
    run_dirs = (f"{out_dir}/{run[0]}" for run in reversed(_list_runs(spark, out_dir)))
    return (
        run_dir
        for run_dir in run_dirs
        if read_completion_note(spark, run_dir) is not None
    )


def find_latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """Return the latest complete run directory under ``out_dir``, or None if there is none."""
    return next(iter_complete_runs(spark, out_dir), None)


def require_latest_run(spark: SparkSession, out_dir: str) -> str:
    """Return the latest complete run directory under ``out_dir``, raising if there is none."""
    run_dir = find_latest_run(spark, out_dir)
    if run_dir is None:
        raise FileNotFoundError(f"no complete run under {out_dir}")
    return run_dir
