"""Tests for run directories, merged tables and the shared scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leasecast.runtime import (
    checkpoint,
    new_scratch_path,
    get_checkpoint_dir,
    create_local_df,
)
from leasecast.sources import tables as parquet_tables
from leasecast.sources.folders import require_latest_run, create_run, temporary_folder
from leasecast.sources.key_layout import KeyLookup
from leasecast.sources.merged_tables import MergedTables, Table
from leasecast.sources.text_lines import read_lines
from tests.support import physical_plan, rows_of, override_conf

SUMS_TABLE = Table.of_sums("key int, n bigint", keys=["key"])
LATEST_TABLE = Table.of_latest("key int, n bigint", keys=["key"], order=["n"])


def test_run_is_visible_only_after_commit(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        require_latest_run(spark, out_dir)
    with create_run(spark, out_dir) as first_run:
        spark.range(1).write.parquet(f"{first_run}/table")
    with pytest.raises(InterruptedError), create_run(spark, out_dir) as interrupted_run:
        spark.range(2).write.parquet(f"{interrupted_run}/table")
        raise InterruptedError
    assert require_latest_run(spark, out_dir) == first_run
    with create_run(spark, out_dir) as third_run:
        assert require_latest_run(spark, out_dir) == first_run
    assert require_latest_run(spark, out_dir) == third_run


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - before
    assert checkpointed_df.count() == 3


def test_temporary_folder_cleanup_preserves_other_scratch_data(spark):
    stored_df = parquet_tables.write_table(spark.range(1), new_scratch_path(spark))
    with temporary_folder(spark) as temp_dir:
        stored_df.write.parquet(f"{temp_dir}/copy")
    assert not Path(temp_dir).exists() and stored_df.count() == 1


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_merged_tables_compact_batches_and_can_be_reopened(spark, out_dir):
    tables = MergedTables(spark, out_dir, sums=SUMS_TABLE, latest=LATEST_TABLE)
    assert tables.read("sums").count() == 0
    for n in range(10):
        batch_df = create_local_df(spark, [(n % 2, n)], SUMS_TABLE.schema)
        tables.merge(sums=batch_df, latest=batch_df)

    reopened = MergedTables(spark, out_dir, sums=SUMS_TABLE, latest=LATEST_TABLE)
    assert reopened.next_batch == 10
    assert rows_of(reopened.read("sums")) == [(0, 20), (1, 25)]
    assert rows_of(reopened.read("latest")) == [(0, 8), (1, 9)]
    key_lookup = KeyLookup(create_local_df(spark, [(1,)], "key int"))
    assert rows_of(reopened.read("sums", key_lookup)) == [(1, 25)]
    assert len({Path(file).parent for file in reopened.read("sums").inputFiles()}) == 3


def test_merge_is_atomic_across_tables(spark, out_dir):
    valid_df = create_local_df(spark, [(1, 1)], SUMS_TABLE.schema)
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "if(id = 0, raise_error('lost'), id) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        MergedTables(spark, out_dir, sums=SUMS_TABLE, latest=LATEST_TABLE).merge(
            sums=valid_df, latest=failing_df
        )

    tables = MergedTables(spark, out_dir, sums=SUMS_TABLE, latest=LATEST_TABLE)
    assert tables.next_batch == 0
    tables.merge(sums=valid_df, latest=valid_df)
    assert rows_of(MergedTables(spark, out_dir, sums=SUMS_TABLE).read("sums")) == [
        (1, 1)
    ]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(300)]
    for name, part in (("a", lines[:10]), ("b", lines[10:250]), ("c", lines[250:])):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in part))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.openCostInBytes": "1",
    }
    with override_conf(spark, split_conf):
        numbered_df = read_lines(spark, str(tmp_path))
        assert rows_of(numbered_df) == list(enumerate(lines, 1))
    # Line numbers must stay stable when the query is replanned with different split settings.
    assert rows_of(numbered_df.select("*")) == list(enumerate(lines, 1))


@pytest.mark.parametrize("rows_per_group, is_spread", [(100_000, True), (100, False)])
def test_repartitions_only_tables_with_few_row_groups(
    spark, tmp_path, monkeypatch, rows_per_group, is_spread
):
    path = str(tmp_path / "table.parquet")
    pq.write_table(
        pa.table({"id": range(100_000)}), path, row_group_size=rows_per_group
    )
    monkeypatch.setattr(parquet_tables, "MIN_SCAN_BYTES", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        df = parquet_tables.repartition_if_small(spark.read.parquet(path), path)
    assert ("Exchange" in physical_plan(df)) == is_spread
