"""Read feeds as streams and merge them into stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first

from leasecast.runtime import session_settings
from leasecast.schema import TABLE_SCHEMAS
from leasecast.sources.merged_tables import MergedTables
from leasecast.sources.tables import get_table_path

# Caps the micro-batch size when processing a backlog, so that an interruption loses little work.
BYTES_PER_CORE_AND_BATCH = 1 << 30

# By default, Spark ignores files last modified more than a week before the newest one.
UNLIMITED_FILE_AGE = "36500d"

# Use RocksDB because state is kept for every id and listing, which is too large for the executor
# heap. These defaults apply only where the session has not set its own value.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(spark: SparkSession, glob: str, schema: str) -> DataFrame:
    """Read the Parquet files matching a glob as a stream. Files added later arrive as new rows."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=spark.sparkContext.defaultParallelism
        * BYTES_PER_CORE_AND_BATCH,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return reader.parquet(glob)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    # The braces make the path a glob, which unlike a plain path may also match a single file.
    return read_parquet_stream(
        spark, get_table_path(data_dir, f"{{{name}}}"), TABLE_SCHEMAS[name]
    )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose id has been seen before, with no time limit.

    An id is new if the first and last micro-batch containing it are the same. Unlike
    ``dropDuplicates``, an aggregation combines duplicates map-side first, so a row resent millions
    of times doesn't overload the single task that holds its id's state.
    """
    first_values = [
        first(name).alias(name) for name in stream.columns if name != id_column
    ]
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    by_id = stream.withColumn("batch_time", current_timestamp()).groupBy(id_column)
    return by_id.agg(*first_values, is_new).filter("is_new").select(*stream.columns)


def merge_stream(
    stream: DataFrame, tables: MergedTables, merge_batch: Callable[[DataFrame], None]
) -> None:
    """Process all available input, calling ``merge_batch`` to add each micro-batch to ``tables``.

    The checkpoint is stored alongside the tables. If the query stopped between committing a batch
    and checkpointing it, Spark replays the batch; the replay only updates the streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no == tables.next_batch:
            merge_batch(batch_df)
        elif batch_no == tables.next_batch - 1:
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the tables in {tables.path} don't belong to its checkpoint"
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer.option("checkpointLocation", f"{tables.path}/checkpoint")
    spark = stream.sparkSession
    missing_conf = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, missing_conf):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
