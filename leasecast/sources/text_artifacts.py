"""Text-format artifacts: a vocabulary with one tag per line, and lookups of ``(key,value)`` lines."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    max_by,
    raise_error,
    regexp_extract,
    when,
)

from leasecast.functions.common import DECIMAL_PATTERN, with_pushdown_barrier, is_finite
from leasecast.operators.encoders import LOOKUP_ENTITIES
from leasecast.runtime import cached, run_concurrently
from leasecast.sources.text_lines import read_lines, write_lines

# Only the outer parentheses and the last comma are delimiters, so a key may contain either.
_LOOKUP_LINE_PATTERN = rf"(?s)\A\((.*),({DECIMAL_PATTERN})\)\z"


def _require_single_line(text: Column) -> Column:
    """Return ``text``, failing the job on a line break, which would be read back as two lines."""
    error = raise_error(concat(lit("a line of text cannot hold a line break: "), text))
    return when(text.rlike(r"[\r\n]"), error).otherwise(text)


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Write a vocabulary as text, one tag per line in feature slot order."""
    write_lines(vocabulary, _require_single_line(col("tag")), path, "tag_no")


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a text vocabulary as ``(tag_no, tag)``. Line order determines the feature slots."""
    return read_lines(spark, path).select(
        (col("line_id") - 1).cast("int").alias("tag_no"), col("line_text").alias("tag")
    )


def _is_manager_code() -> Column:
    return col("lookup_name") == "manager_code"


def _with_lookup_value(lines: DataFrame) -> DataFrame:
    """Add the parsed ``lookup_value``, which is null if and only if the line is invalid."""
    raw_value = regexp_extract("line_text", _LOOKUP_LINE_PATTERN, 2)
    code = when(
        raw_value.rlike(r"\A[+-]?\d+\z"), raw_value.try_cast("int").cast("double")
    )
    score = raw_value.try_cast("double")
    value = when(_is_manager_code(), code).when(is_finite(score), score)
    return lines.select("*", with_pushdown_barrier(value).alias("lookup_value"))


def read_lookup(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into ``(lookup_name, lookup_key, lookup_value)``.

    Duplicate keys take the value of their last valid line.
    """
    key = regexp_extract("line_text", _LOOKUP_LINE_PATTERN, 1).alias("lookup_key")
    return (
        _with_lookup_value(lines)
        .filter(col("lookup_value").isNotNull())
        .groupBy("lookup_name", key)
        .agg(max_by("lookup_value", "line_id").alias("lookup_value"))
    )


def read_lookup_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the three text lookups, each from ``<root>/<lookup_name>``."""
    line_dfs = (
        read_lines(spark, f"{root}/{name}").withColumn("lookup_name", lit(name))
        for name in LOOKUP_ENTITIES
    )
    return read_lookup(reduce(DataFrame.unionByName, line_dfs))


def quarantine_lookup_lines(lines: DataFrame, run: str) -> None:
    """Write the invalid lookup lines to the run's quarantine folder."""
    invalid_df = (
        _with_lookup_value(lines)
        .filter(col("lookup_value").isNull())
        .drop("lookup_value")
    )
    invalid_df.write.parquet(f"{run}/quarantine/lookup_lines")


def write_lookup_folders(lookups: DataFrame, root: str) -> None:
    """Write the three lookups as text, each to ``<root>/<lookup_name>``."""
    key = col("lookup_key")
    value = col("lookup_value")
    value_text = when(_is_manager_code(), value.cast("int").cast("string")).otherwise(
        value.cast("string")
    )
    line = _require_single_line(concat(lit("("), key, lit(","), value_text, lit(")")))

    def write_lookup(name: str) -> None:
        write_lines(lookups.filter(col("lookup_name") == name), line, f"{root}/{name}")

    with cached(lookups):
        run_concurrently(
            lookups.sparkSession,
            *(partial(write_lookup, name) for name in LOOKUP_ENTITIES),
        )
