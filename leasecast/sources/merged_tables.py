"""Merge-on-read tables that are updated incrementally without full rewrites.

Each batch appends one folder containing only its changed rows, and reads merge the folders, e.g. by
taking the latest row or the sum per key. A folder becomes visible once it is marked complete, so a
batch commits atomically across all tables, and a committed batch number is never applied again.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leasecast.operators.keyed import latest_per_key, sum_per_key
from leasecast.runtime import run_concurrently, new_scratch_path, create_local_df
from leasecast.sources.folders import (
    list_child_names,
    read_completion_note,
    create_output_folder,
)
from leasecast.sources.key_layout import KEY_HASH, KeyLookup, write_by_key

# Tiered compaction: every 8th batch compacts the previous 7, every 64th the previous 63, and so on.
# Read and write amplification therefore grow only logarithmically with the batch count.
COMPACTION_INTERVAL = 8

_PART_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-\w+")


class Table(NamedTuple):
    """A table's schema and merge function, ``fold``.

    ``fold`` must be associative: merging in stages must equal merging all at once. A table that
    batches look rows up in is clustered by its ``lookup_keys``.
    """

    schema: str
    fold: Callable[[DataFrame], DataFrame]
    lookup_keys: Sequence[str] = ()
    later_batch_wins: bool = False

    @classmethod
    def of_rows(cls, schema: str, lookup_keys: Sequence[str] = ()) -> "Table":
        """Define an append-only table."""
        return cls(schema, lambda df: df, lookup_keys)

    @classmethod
    def of_latest(
        cls, schema: str, keys: Sequence[str], order: Sequence[str]
    ) -> "Table":
        """Define a table that keeps the latest row per key according to ``order``."""
        return cls(schema, partial(latest_per_key, keys=keys, order=order))

    @classmethod
    def of_replacements(
        cls, schema: str, keys: Sequence[str], order: Sequence[str]
    ) -> "Table":
        """Like ``of_latest``, for batches that look up their keys and upsert only newer rows."""
        return cls.of_latest(schema, keys, order)._replace(
            lookup_keys=keys, later_batch_wins=True
        )

    @classmethod
    def of_sums(cls, schema: str, keys: Sequence[str]) -> "Table":
        """Define a table that sums its rows per key."""
        return cls(schema, partial(sum_per_key, keys=keys))


class _Part(NamedTuple):
    last_batch: int
    first_batch: int
    folder: str


class MergedTables:
    """Tables stored under ``path`` or a new scratch folder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str | None, **tables: Table):
        self.path = path or new_scratch_path(spark)
        self._spark = spark
        self._tables = tables
        self._parts = self._current_parts()

    @property
    def next_batch(self) -> int:
        """The number of the first batch that hasn't been merged."""
        return self._parts[-1].last_batch + 1 if self._parts else 0

    def read(self, name: str, key_lookup: KeyLookup | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to the keys in ``key_lookup``."""
        table = self._tables[name]
        df = self._scan(name, self._parts, key_lookup)
        if len(self._parts) <= 1:
            return df
        if key_lookup or not table.later_batch_wins:
            return table.fold(df)
        # The oldest folder is by far the largest; the anti join avoids shuffling it if changes are few.
        keys = list(table.lookup_keys)
        changes_df = self._scan(name, self._parts[1:])
        unchanged_df = self._scan(name, self._parts[:1]).join(
            changes_df.select(keys), keys, "left_anti"
        )
        return table.fold(changes_df).unionByName(unchanged_df)

    def merge(self, **changes: DataFrame) -> None:
        """Commit the next batch, given the changes for every table with at most one row per key."""
        last_batch, span = self.next_batch, 1
        while (last_batch + 1) % (span * COMPACTION_INTERVAL) == 0:
            span *= COMPACTION_INTERVAL
        first_batch = last_batch + 1 - span
        retained_parts = [part for part in self._parts if part.last_batch < first_batch]
        parts_to_compact = self._parts[len(retained_parts) :]

        def write_part(name: str, folder: str) -> None:
            table = self._tables[name]
            df = changes[name].to(StructType.fromDDL(table.schema))
            if parts_to_compact:
                df = table.fold(df.unionByName(self._scan(name, parts_to_compact)))
            if table.lookup_keys:
                write_by_key(df, table.lookup_keys, f"{folder}/{name}")
            else:
                df.write.parquet(f"{folder}/{name}")

        with create_output_folder(
            self._spark, f"{self.path}/batches-{first_batch}-{last_batch}"
        ) as folder:
            run_concurrently(
                self._spark,
                *(partial(write_part, name, folder) for name in self._tables),
            )
        self._parts = [*retained_parts, _Part(last_batch, first_batch, folder)]

    def _scan(
        self, name: str, parts: list[_Part], key_lookup: KeyLookup | None = None
    ) -> DataFrame:
        schema = self._tables[name].schema
        if not parts:
            return create_local_df(self._spark, [], schema)
        reader = self._spark.read.schema(f"{schema}, {KEY_HASH} int")
        df = reader.parquet(*(f"{part.folder}/{name}" for part in parts))
        return key_lookup.rows_of(df) if key_lookup else df.drop(KEY_HASH)

    def _current_parts(self) -> list[_Part]:
        """List the committed parts not superseded by a later compaction, oldest first."""
        matches = filter(
            None,
            map(_PART_NAME_PATTERN.fullmatch, list_child_names(self._spark, self.path)),
        )
        candidates = [
            _Part(int(match[2]), int(match[1]), f"{self.path}/{match[0]}")
            for match in matches
        ]
        parts: list[_Part] = []
        for part in sorted(candidates, reverse=True):
            is_superseded = bool(parts) and part.last_batch >= parts[0].first_batch
            if (
                not is_superseded
                and read_completion_note(self._spark, part.folder) is not None
            ):
                parts.insert(0, part)
        return parts
