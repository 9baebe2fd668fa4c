"""Read models saved with the legacy ``spark.mllib`` API into this library's table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, unwrap_udt


def read_mllib_centers(spark: SparkSession, path: str) -> DataFrame:
    """Read the cluster centers of a k-means model trained on (longitude, latitude)."""
    point = unwrap_udt("point")["values"]
    return spark.read.parquet(f"{path}/data").select(
        col("id").alias("center_no"),
        point[0].alias("longitude"),
        point[1].alias("latitude"),
    )


def read_mllib_forest(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of a random forest trained on the 35 feature slots."""
    return spark.read.parquet(f"{path}/data").select(
        col("treeId").alias("tree_no"),
        col("nodeId").alias("node_no"),
        col("isLeaf").alias("is_leaf"),
        coalesce("split.feature", lit(-1)).alias("slot"),
        coalesce("split.threshold", lit(0.0)).alias("threshold"),
        coalesce("split.categories", array()).alias("categories"),
        col("predict.predict").alias("prediction"),
    )
