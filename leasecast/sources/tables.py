"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from leasecast.functions.labels import encode_label
from leasecast.runtime import new_scratch_path
from leasecast.schema import TABLE_SCHEMAS, TEST, TRAIN
from leasecast.sources.folders import get_size_bytes

# A scan task reads at least MIN_SCAN_BYTES, and at least one row group of about ROW_GROUP_BYTES.
MIN_SCAN_BYTES = 4 << 20
ROW_GROUP_BYTES = 128 << 20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def _scan_underutilizes_cores(spark: SparkSession, path: str) -> bool:
    """Return whether a table has too few bytes or row groups for its scan to use most cores."""
    min_tasks = 0.75 * spark.sparkContext.defaultParallelism
    size_bytes = get_size_bytes(spark, path)
    if size_bytes < min_tasks * MIN_SCAN_BYTES:
        return True
    if size_bytes >= min_tasks * ROW_GROUP_BYTES:
        return False
    nonempty_partitions = (
        spark.read.parquet(path).select(spark_partition_id()).distinct().count()
    )
    return nonempty_partitions < min_tasks


def repartition_if_small(table: DataFrame, path: str) -> DataFrame:
    """Repartition a table across all cores by its first column if its scan would underuse them."""
    spark = table.sparkSession
    if _scan_underutilizes_cores(spark, path):
        return table.repartition(
            spark.sparkContext.defaultParallelism, table.columns[0]
        )
    return table


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` to repartition a small table ahead of expensive per-row work.
    """
    path = get_table_path(data_dir, name)
    table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_if_small(table, path) if spread else table


def read_labelled_listings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the training listings and add the encoded ``label`` column."""
    listings = read_table(spark, data_dir, "train_listings", spread)
    return listings.withColumn("label", encode_label(col("interest_level")))


def union_datasets(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test listings, adding a ``dataset`` column to distinguish them."""
    return train_df.withColumn("dataset", lit(TRAIN)).unionByName(
        test_df.withColumn("dataset", lit(TEST)), allowMissingColumns=True
    )


def read_all_listings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the listings of both datasets. Test listings have a null ``label``."""
    return union_datasets(
        read_labelled_listings(spark, data_dir, spread),
        read_table(spark, data_dir, "test_listings", spread),
    )


def write_table(df: DataFrame, path: str, folder_per: str | None = None) -> DataFrame:
    """Write a new table, optionally partitioned by ``folder_per``, and return it reloaded."""
    df.write.parquet(path, partitionBy=folder_per)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize_large_rows(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Materialize megabyte-sized rows in scratch space.

    Rows per file are capped because Spark reads thousands of a file's rows in one batch.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
