"""SparkSession setup for jobs run from the command line."""

import os

from pyspark.sql import SparkSession

# Spark ML keeps trees in driver memory during training, and the 1 GB default is too small.
SESSION_MEMORY = "8g"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows wide plans severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the default config plus ``conf_overrides``.

    The master, executors and ``spark.checkpoint.dir`` are left to the cluster configuration. Jobs
    produce the same results in any other session.
    """
    os.environ.setdefault("SPARK_DRIVER_MEMORY", SESSION_MEMORY)
    builder = SparkSession.builder.appName("leasecast")
    return builder.config(map=DEFAULT_SPARK_CONF | (conf_overrides or {})).getOrCreate()
