"""Read and write folders of text files, preserving line order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    md5,
    monotonically_increasing_id,
    unhex,
)

from leasecast.operators.ordered import with_running
from leasecast.runtime import checkpoint

# Broadcasting the line offsets of this many file splits (250 TB of text) takes about 100 MB.
MAX_BROADCAST_SPLITS = 2_000_000


def write_lines(df: DataFrame, line: Column, path: str, *order: str) -> None:
    """Write one line per row. With ``order``, lines are globally sorted across files in name order."""
    (df.orderBy(*order) if order else df).select(line).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``(line_id, line_text)``, numbered from 1 in file-name order.

    Line counts per file split give each split's starting number, which avoids sorting the lines.
    The lines are checkpointed first, because Spark may split the files differently after executors
    are added or removed.
    """
    lines = checkpoint(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    split_key = unhex(md5(concat_ws("@", "file", "start"))).alias("split")
    split_counts = lines.groupBy("file", "start").agg(
        count("*").alias("n"), F.max("position").alias("last_position")
    )
    running_counts = with_running(
        split_counts, [], ["file", "start"], F.sum, last_id="n"
    )
    offsets = running_counts.select(
        split_key, (col("last_id") - col("last_position")).alias("shift")
    )
    if running_counts.count() <= MAX_BROADCAST_SPLITS:
        offsets = broadcast(offsets)
    joined_df = lines.select(split_key, "position", "line_text").join(offsets, "split")
    return joined_df.select(
        (col("position") + col("shift")).alias("line_id"), "line_text"
    )
