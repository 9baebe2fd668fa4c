"""Test that streaming results are independent of batch boundaries and restarts."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from leasecast.cli import JOBS
from leasecast.sources.merged_tables import MergedTables
from leasecast.streaming import centers, labels, labels_sql, listings, listings_sql
from tests.awkward_tables import (
    MALFORMED_BODIES,
    SAVED_MODEL,
    START_TIME,
    TABLES,
    make_listing,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    capture_executed_plans,
    rows_of,
    override_conf,
    write_tables,
)

OLD_MTIME = 10**9
FEEDS = ("listing_updates", "label_events", "column_files")
STREAMS = {name: getattr(listings_sql, name.upper()) for name in listings.__all__} | {
    name: getattr(labels_sql, name.upper()) for name in labels.__all__
}


def write_feed_batch(data_dir, offset: int) -> None:
    """Append every third row of each feed from `offset`, plus rows duplicated in every batch."""
    write_tables(
        data_dir, **{name: TABLES[name][offset::3] + TABLES[name][:5] for name in FEEDS}
    )


def run_with_crash_at_merge(monkeypatch, run_stream, is_stored: bool) -> None:
    """Run a stream and crash it just before its next merge, or just after if `is_stored`."""
    original_merge = MergedTables.merge

    def failing_merge(tables, **changes):
        if is_stored:
            original_merge(tables, **changes)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(MergedTables, "merge", failing_merge)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()


@pytest.mark.parametrize("name", STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch, name
):
    static_tables = {
        table: rows for table, rows in TABLES.items() if table not in FEEDS
    }
    data_dir = write_tables(tmp_path / "data", **static_tables)

    def run_stream():
        return JOBS[name](spark, data_dir, out_dir)

    write_feed_batch(data_dir, 2)
    run_with_crash_at_merge(monkeypatch, run_stream, is_stored=True)
    write_feed_batch(data_dir, 0)
    run_with_crash_at_merge(monkeypatch, run_stream, is_stored=False)
    write_feed_batch(data_dir, 1)
    for file in Path(data_dir).glob("*/*.parquet"):
        os.utime(file, (OLD_MTIME, OLD_MTIME))
    assert_matches_sql(run_stream(), STREAMS[name], awkward_dir)


@pytest.mark.parametrize("session_settings", [{}, LARGE_DATA_CONF])
def test_late_update_rejoins_only_later_labels(
    spark, tmp_path, out_dir, session_settings
):
    def process_batch(update_days, label_days):
        def make_rows(id_column, time_column, days):
            common = {"row_id": "busy", "arrived_at": START_TIME}
            return [
                {id_column: d, time_column: START_TIME + timedelta(d), **common}
                for d in days
            ]

        data_dir = write_tables(
            tmp_path / "data",
            listing_updates=make_rows("update_id", "updated_at", update_days),
            label_events=make_rows("event_id", "labelled_at", label_days),
        )
        with override_conf(spark, session_settings):
            return labels.stream_attach_labels(spark, data_dir, out_dir)

    process_batch(update_days=[10, 20, 98], label_days=range(0, 100, 2))
    joined_df = process_batch(update_days=[94], label_days=[91])
    assert rows_of(joined_df.select("event_id", "update_id")) == [
        (day, max(update_day for update_day in (10, 20, 94, 98) if update_day <= day))
        for day in sorted([*range(10, 100, 2), 91])
    ]
    rewritten_df = spark.read.parquet(f"{out_dir}/batches-1-1-*/labelled_versions")
    assert rows_of(rewritten_df.select("event_id")) == [
        (91,),
        (92,),
        (94,),
        (96,),
        (98,),
    ]


def test_malformed_files_are_quarantined_once(spark, awkward_dir, out_dir):
    for _ in range(2):
        listings.stream_assemble_listings(spark, awkward_dir, out_dir)
    files = spark.read.parquet(f"{out_dir}/quarantine/batches-*/column_files").collect()
    assert sorted(file.body for file in files) == sorted(MALFORMED_BODIES * 2)


def test_deduplicates_before_shuffle_and_stores_state_on_disk(
    spark, awkward_dir, out_dir
):
    with capture_executed_plans(spark) as plans:
        listings.stream_tag_vocabulary(spark, awkward_dir, out_dir)
    assert "partial_first" in "".join(plans) and "InArrow" not in "".join(plans)
    assert list(Path(out_dir, "checkpoint/state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_centers_weight_updates_with_exponential_decay(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "data", **SAVED_MODEL)

    def update_centers(*updates):
        rows = [
            make_listing(
                update_id=update_id,
                row_id="1",
                updated_at=START_TIME + timedelta(days=day),
                arrived_at=START_TIME,
                longitude=-73.96,
                latitude=latitude,
            )
            for update_id, day, latitude in updates
        ]
        write_tables(data_dir, listing_updates=rows)
        return rows_of(centers.stream_neighborhood_centers(spark, data_dir, out_dir))[
            1:3
        ]

    # Center 1 starts at (-73.96, 40.6) with the weight of ten updates; center 2 gets no updates.
    first = update_centers(
        *((n, 0, 40.62) for n in range(10)), (0, 0, 40.62), (99, 0, 0.0)
    )
    assert_same_rows(
        first,
        [(1, -73.96, 40.61, 20.0, START_TIME), (2, -73.9, 40.6, 10.0, START_TIME)],
    )

    # After two half-lives the weight of 20 decays to 5. Four new and four late updates add 5 more.
    new = [(n, 60, 40.63) for n in range(10, 14)]
    late = [(n, 0, 40.63) for n in range(14, 18)]
    now = START_TIME + 2 * centers.HALF_LIFE
    second = update_centers(*new, *late, (0, 0, 40.62))
    assert_same_rows(
        second, [(1, -73.96, 40.62, 10.0, now), (2, -73.9, 40.6, 2.5, now)]
    )
