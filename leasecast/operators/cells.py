"""Pivot the typed cells of column files into listings and validate them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    getbit,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from leasecast.functions.common import explode_records
from leasecast.functions.listing import column_validity_checks
from leasecast.runtime import checkpoint
from leasecast.schema import LABELLED_LISTING_TYPES, TRAIN

CELL_KEY = ("dataset", "column_name", "row_id")

# Deduplication order for a cell: keep the last entry from the file with the highest id.
CELL_ORDER = ("file_id", "entry_no")

# Number of cells a task can sort in memory. Counts per hash bucket of the row key detect skew.
CELLS_PER_TASK = 500_000
KEY_BUCKETS = 4096

_FIELD_BY_TYPE = {
    "double": "number_value",
    "bigint": "whole_value",
    "string": "text_value",
    "array<string>": "list_value",
}


def repartition_by_listing(cells: DataFrame) -> DataFrame:
    """Repartition materialized cells by ``row_id`` ahead of ``align_columns``.

    Otherwise, partial aggregation widens every cell to a full listing row before the shuffle. That
    only pays off when a listing has too many cells for one task, so skewed input is left unchanged.
    """
    bucket_counts = cells.groupBy(pmod(F.hash("row_id"), lit(KEY_BUCKETS))).count()
    total, max_bucket_size = bucket_counts.agg(F.sum("count"), F.max("count")).first()
    if not total or max_bucket_size > CELLS_PER_TASK + 2 * total / KEY_BUCKETS:
        return cells
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    return cells.repartition(
        max(parallelism, math.ceil(total / CELLS_PER_TASK)), "row_id"
    )


def align_columns(
    cells: DataFrame, columns: Sequence[str], measured: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per listing, with each column's latest value and a ``has_<column>`` flag.

    Columns in ``measured`` hold the value's length instead. A single aggregation covers all
    columns, whereas joining them would need one shuffle per column.
    """
    column_no = array_position(lit(list(columns)), col("column_name")).cast("int")
    presence_mask = bit_or(expr("shiftleft(1L, column_no)"))
    aggregates = []
    for name in columns:
        field = (
            "length"
            if name in measured
            else _FIELD_BY_TYPE[LABELLED_LISTING_TYPES[name]]
        )
        position = lit(columns.index(name) + 1)
        order = when(col("column_no") == position, struct(*CELL_ORDER))
        aggregates.append(max_by(field, order).alias(name))
        aggregates.append((getbit(presence_mask, position) == 1).alias(f"has_{name}"))
    return (
        cells.withColumn("column_no", column_no)
        .groupBy("row_id", "dataset")
        .agg(*aggregates)
    )


def to_listings_table(aligned: DataFrame) -> DataFrame:
    """Select all listing columns, keeping ``has_label`` as the only presence flag."""
    has_label = col("has_interest_level").alias("has_label")
    return aligned.select("dataset", "row_id", *LABELLED_LISTING_TYPES, has_label)


def find_validation_errors(aligned: DataFrame) -> DataFrame:
    """Return ``(dataset, row_id, column_name, reason)`` for each missing or invalid required value."""

    def error_reason(name: str, is_valid: Column) -> Column:
        return when(~col(f"has_{name}"), "absent").when(~is_valid, "unusable")

    reasons = {
        name: error_reason(name, is_valid)
        for name, is_valid in column_validity_checks().items()
    }
    needs_label = col("dataset") == TRAIN
    reasons["interest_level"] = when(needs_label & ~col("has_interest_level"), "absent")
    errors = explode_records(
        {"column_name": name, "reason": reason} for name, reason in reasons.items()
    )
    return aligned.select("dataset", "row_id", errors).dropna(subset="reason")


def count_file_entries(cells: DataFrame) -> DataFrame:
    """Count keys, duplicates, nulls, mistyped values and superseded keys per non-empty file."""
    has_value = (
        col("number_value").isNotNull()
        | col("text_value").isNotNull()
        | col("list_value").isNotNull()
    )
    key_stats = checkpoint(
        cells.groupBy(*CELL_KEY, "file_id").agg(
            count("*").alias("entries"),
            max_by("is_null", "entry_no").alias("is_null"),
            max_by(~has_value & ~col("is_null"), "entry_no").alias("is_mistyped"),
        )
    )
    file_stats = key_stats.groupBy("file_id").agg(
        count("*").alias("num_keys"),
        F.sum(col("entries") - 1).alias("repeated_entries"),
        count_if("is_null").alias("null_values"),
        count_if("is_mistyped").alias("mistyped_values"),
    )
    latest_counts = (
        key_stats.groupBy(*CELL_KEY)
        .agg(F.max("file_id").alias("file_id"))
        .groupBy("file_id")
        .count()
    )
    superseded = col("num_keys") - coalesce("count", lit(0))
    return (
        file_stats.join(latest_counts, "file_id", "left")
        .withColumn("superseded_keys", superseded)
        .drop("count")
    )
