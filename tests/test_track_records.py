"""Test lookup persistence, idempotency and corrections, and target encoding results and cost."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from leasecast.operators import encoders
from leasecast.plans import track_records, track_records_sql
from leasecast.sources.folders import require_latest_run
from tests.awkward_tables import START_TIME, TABLES, make_listing
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    capture_record_counts,
    physical_plan,
    rows_of,
    override_conf,
    write_tables,
)

LOOKUP_COLUMNS = ["lookup_name", "lookup_key", "lookup_value"]

# Synthetic data: duplicate and null row ids, null and empty entity ids, and tied timestamps.
EDGE_CASE_LISTINGS = [
    ("first", "m", "b", "2024-01-01 00:00:00", "high"),
    ("twice", "m", "b", "2024-01-02 00:00:00", "low"),
    ("twice", "m", "b", "2024-01-02 00:00:00", "low"),
    ("tied", "m", None, "2024-01-02 00:00:00", None),
    (None, "m", "", "2024-01-03 00:00:00", "high"),
    ("last", "m", "", "2024-02-30 25:61:61", "medium"),
    ("swapped", "b", "m", "2024-03-01 00:00:00", "low"),
    ("no ids", None, None, "2024-03-01 00:00:00", "high"),
    ("undated", None, "b", None, "high"),
]


def write_listings(data_dir, rows) -> str:
    columns = ["row_id", "manager_id", "building_id", "created", "interest_level"]
    return write_tables(
        data_dir, train_listings=[dict(zip(columns, row)) for row in rows]
    )


def test_lookups_round_trip_through_storage(spark, awkward_dir, out_dir):
    def run_and_read_lookups(job):
        job(spark, awkward_dir, out_dir)
        return spark.read.parquet(
            f"{require_latest_run(spark, out_dir)}/lookups"
        ).select(LOOKUP_COLUMNS)

    buildings = run_and_read_lookups(track_records.building_scores)
    managers = run_and_read_lookups(track_records.manager_scores_and_codes)
    assert_matches_sql(
        buildings.union(managers), track_records_sql.LEARNED_LOOKUPS, awkward_dir
    )


def test_lookup_refresh_is_idempotent(spark, awkward_dir, out_dir):
    first = track_records.refresh_saved_lookups(spark, awkward_dir, out_dir)
    second = track_records.refresh_saved_lookups(spark, awkward_dir, out_dir)
    assert rows_of(second) == rows_of(first)
    assert {row.status for row in second.collect()} == {"added", "replaced", "kept"}
    assert spark.read.parquet(f"{out_dir}/batches-2-2-*/lookups").isEmpty()


def test_leave_one_out_scores_do_not_leak_own_label(spark, tmp_path):
    def encode_with_label(level):
        listing = make_listing(
            row_id="own", manager_id="m1", building_id="no other", interest_level=level
        )
        data_dir = write_tables(
            tmp_path / level, train_listings=[*TABLES["train_listings"], listing]
        )
        scores = track_records.leave_one_out_scores(spark, data_dir)
        return scores.filter("row_id = 'own'").drop("label").first()

    assert encode_with_label("low") == encode_with_label("high")


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONF])
def test_leave_one_out_scores_handle_edge_cases(spark, tmp_path, options):
    with override_conf(spark, options):
        scores = track_records.leave_one_out_scores(
            spark, write_listings(tmp_path, EDGE_CASE_LISTINGS)
        )
        expected = [
            ("first", 2, 10, 0.8, 2 / 3),
            ("twice", 0, 10, 1.2, 4 / 3),
            ("twice", 0, 10, 1.2, 4 / 3),
            ("tied", 1, 10, 1.0, None),
            (None, 2, 10, 0.8, 1.0),
            ("last", 1, 10, 1.0, 2.0),
            ("swapped", 0, -1, 1.0, 1.25),
            ("no ids", 2, None, None, None),
            ("undated", 2, None, None, 2 / 3),
        ]
        assert_same_rows(scores, expected)


def test_leave_one_out_scores_handle_hash_collisions(spark, awkward_dir, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: xxhash64(*columns) % 7)
    with override_conf(spark, LARGE_DATA_CONF):
        scores = track_records.leave_one_out_scores(spark, awkward_dir)
        assert_matches_sql(scores, track_records_sql.LEAVE_ONE_OUT_SCORES, awkward_dir)


def test_leave_one_out_scores_scan_twice_and_join_on_hashed_ids(spark, awkward_dir):
    with override_conf(spark, LARGE_DATA_CONF), capture_record_counts(
        spark
    ) as record_counts:
        scores = track_records.leave_one_out_scores(spark, awkward_dir)
        plan_lines = physical_plan(scores).splitlines()
        listing_count = len(scores.collect())
    assert record_counts["read"] == 2 * listing_count
    id_lines = [
        line for line in plan_lines if "manager_id#" in line or "building_id#" in line
    ]
    assert id_lines and all(
        "FileScan" in line or "xxhash64" in line for line in id_lines
    )


def test_point_in_time_scores_handle_edge_cases(spark, tmp_path):
    with override_conf(spark, LARGE_DATA_CONF):
        scores = track_records.point_in_time_scores(
            spark, write_listings(tmp_path, EDGE_CASE_LISTINGS)
        )
        expected = [
            ("first", 0, None, 0, None),
            ("twice", 1, 2.0, 1, 2.0),
            ("tied", 1, 2.0, 0, None),
            ("last", 5, 1.0, 1, 2.0),
            ("swapped", 0, None, 0, None),
            ("no ids", 0, None, 0, None),
        ]
        assert_same_rows(scores, expected)


def test_point_in_time_scores_have_bounded_shuffle_volume(spark, large_dir):
    with capture_record_counts(spark) as record_counts:
        scores = track_records.point_in_time_scores(spark, large_dir).collect()
    # A listing is shuffled by each of its two ids and back again; only hot keys add a shuffle.
    assert record_counts["shuffled"] < 5 * len(scores)


def test_point_in_time_scores_shuffle_times_and_entities_as_numbers(
    spark, tmp_path, monkeypatch
):
    with_running, dtypes = encoders.with_running, {}

    def capture_dtypes(df, *args, **kwargs):
        dtypes.update(df.dtypes)
        return with_running(df, *args, **kwargs)

    monkeypatch.setattr(encoders, "with_running", capture_dtypes)
    # Synthetic data: out-of-range and malformed timestamps, and duplicate and null ids.
    rows = [
        ("least", "m", "m", "0000-00-00 00:00:00", "high"),
        ("impossible", "m", None, "2024-02-99 99:99:99", "low"),
        ("impossible", "m", None, "2024-02-99 99:99:99", "low"),
        (None, "m", "m", "2024-03-00 00:00:00", None),
        ("greatest", "m", "m", "9999-99-99 99:99:99", "low"),
        ("digits only", "m", "m", "20240101000000", "high"),
        ("empty", "m", "m", "", "high"),
        ("undated", "m", "m", None, "high"),
    ]
    scores = track_records.point_in_time_scores(spark, write_listings(tmp_path, rows))
    expected = [
        ("least", 0, None, 0, None),
        ("impossible", 1, 2.0, 0, None),
        ("greatest", 4, 0.75, 2, 1.5),
    ]
    assert_same_rows(scores, expected)
    assert {name for name, dtype in dtypes.items() if dtype == "string"} == {
        "entity_id",
        "row_id",
    }


def test_label_correction_retracts_old_count_and_replay_is_noop(
    spark, tmp_path, out_dir
):
    listing = make_listing(
        row_id="1", manager_id="m", building_id=None, interest_level="medium"
    )

    def merge_event(name, event_id, level):
        event = {
            "event_id": event_id,
            "row_id": "1",
            "interest_level": level,
            "arrived_at": START_TIME,
        }
        event["labelled_at"] = START_TIME + timedelta(seconds=event_id)
        data_dir = write_tables(
            tmp_path / name,
            train_listings=[listing],
            test_listings=[listing],
            label_events=[event],
        )
        return rows_of(
            track_records.update_scores_with_labels(spark, data_dir, out_dir, batches=1)
        )

    assert merge_event("first", 2, "low") == [("manager", "m", 1, 1, 0, 0.5)]
    corrected = [("manager", "m", 0, 1, 1, 1.5)]
    assert merge_event("correction", 3, "high") == corrected
    assert merge_event("replay", 3, "high") == corrected
    assert merge_event("outdated", 1, "medium") == corrected
