"""Tables clustered by key hash, so that key lookups read only the Parquet pages that may match.

Rows are sorted by a hash of their key. A lookup is translated into a few hash ranges, which Parquet
uses to skip row groups and pages. The more keys are requested, the closer it gets to a full scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright

from leasecast.operators.joins import fits_broadcast, estimate_row_bytes
from leasecast.sources.folders import (
    read_completion_note,
    find_latest_run,
    compute_fingerprint,
    create_run,
)
from leasecast.sources.tables import read_table, get_table_path

KEY_HASH = "key_hash"

ROWS_PER_PAGE = 2000

# Lookup hashes are aggregated into 4096 buckets, then coalesced into at most MAX_RANGES ranges.
_CELL_SHIFT = 20
MAX_RANGES = 128


def write_by_key(df: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write a table sorted by an added ``KEY_HASH`` column. A hot key spans several files."""
    hashed_df = df.withColumn(KEY_HASH, F.hash(*keys))
    partitioned_df = hashed_df.repartitionByRange(KEY_HASH, F.hash(*df.columns))
    writer = partitioned_df.sortWithinPartitions(KEY_HASH).write
    writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(path)


class KeyLookup:
    """A filter on a batch's keys, which are evaluated once for statistics and once per lookup."""

    def __init__(self, keys: DataFrame):
        key_hash = F.hash(*keys.columns)
        agg_exprs = F.min(key_hash), F.max(key_hash), F.sum(estimate_row_bytes(keys))
        buckets = sorted(
            keys.groupBy(shiftright(key_hash, _CELL_SHIFT)).agg(*agg_exprs).collect()
        )
        can_broadcast = fits_broadcast(
            keys.sparkSession, sum(size for *_, size in buckets)
        )
        self._keys = broadcast(keys) if can_broadcast else keys
        self._ranges = _coalesce_ranges([(low, high) for _, low, high, _ in buckets])

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return the rows matching the keys. ``table`` must be clustered by the same columns."""
        is_selective = sum(high - low for low, high in self._ranges) < 2**31
        if is_selective:
            table = table.filter(col(KEY_HASH).isNull() | _in_ranges(self._ranges))
        return table.join(self._keys, self._keys.columns, "left_semi").drop(KEY_HASH)


def get_or_create_keyed_copy(
    spark: SparkSession,
    data_dir: str,
    name: str,
    out_dir: str,
    narrow: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return a copy of an input table, transformed by ``narrow`` and clustered by ``row_id``.

    The copy is rebuilt only if the input changes.
    """
    fingerprint = compute_fingerprint(spark, get_table_path(data_dir, name))
    run = find_latest_run(spark, out_dir)
    if run is None or read_completion_note(spark, run) != fingerprint:
        with create_run(spark, out_dir, note=fingerprint) as run:
            write_by_key(
                narrow(read_table(spark, data_dir, name)), ["row_id"], f"{run}/{name}"
            )
    return spark.read.parquet(f"{run}/{name}")


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges across the smallest gaps until at most ``MAX_RANGES`` remain."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    bounds = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in zip(bounds, bounds[1:])
    ]


def _in_ranges(ranges: list[tuple[int, int]]) -> Column:
    if len(ranges) <= 1:
        return col(KEY_HASH).between(*ranges[0]) if ranges else lit(False)
    mid = len(ranges) // 2
    return _in_ranges(ranges[:mid]) | _in_ranges(ranges[mid:])
