"""Test that a small incremental batch reads and writes only a fraction of a large store."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from leasecast.cli import JOBS
from leasecast.schema import TABLE_SCHEMAS
from leasecast.sources import key_layout
from leasecast.sources.key_layout import KeyLookup, write_by_key
from tests.awkward_tables import SAVED_MODEL, START_TIME, make_listing
from tests.awkward_tables import TABLES as AWKWARD
from tests.support import capture_record_counts, rows_of, write_tables

NUM_ROWS = 100_000

UPDATE = make_listing(
    update_id=-1,
    row_id="7",
    updated_at=START_TIME + timedelta(1),
    arrived_at=START_TIME,
)
EVENT = {
    "event_id": -1,
    "row_id": "7",
    "labelled_at": START_TIME + timedelta(2),
    "arrived_at": START_TIME,
}


@pytest.mark.parametrize("wanted", [0, 3, 300])
def test_key_lookup_is_exact_regardless_of_range_merging(
    spark, out_dir, monkeypatch, wanted
):
    monkeypatch.setattr(key_layout, "MAX_RANGES", 100)
    write_by_key(spark.range(NUM_ROWS), ["id"], out_dir)
    matched_df = KeyLookup(spark.range(-2, 7 * wanted, 7)).rows_of(
        spark.read.parquet(out_dir)
    )
    assert rows_of(matched_df) == [(n,) for n in range(5, 7 * wanted, 7)]


@pytest.mark.parametrize(
    "name, effect",
    [
        ("upsert_listing_updates", "update_id = -1"),
        ("stream_manager_scores", "n_high = 1"),
        ("stream_attach_labels", "event_id = -1 AND update_id = -1"),
        ("stream_accuracy_monitor", "label = 2"),
    ],
)
def test_small_batch_avoids_full_scan_and_rewrite(
    spark, tmp_path, out_dir, name, effect
):
    model = SAVED_MODEL | {"saved_lookups": AWKWARD["saved_lookups"]}
    data_dir = write_tables(tmp_path / "data", **model)
    id_columns = dict.fromkeys(
        ["row_id", "manager_id", "update_id", "event_id"], col("id")
    )
    timestamps = dict.fromkeys(
        ["updated_at", "labelled_at", "arrived_at"], str(START_TIME)
    )
    values = make_listing(interest_level="low", **id_columns, **timestamps)
    for table in ("test_listings", "listing_updates", "label_events"):
        fields = (field.split() for field in TABLE_SCHEMAS[table].split(", "))
        df = spark.range(NUM_ROWS).select(
            [lit(values[c]).cast(t).alias(c) for c, t in fields]
        )
        df.write.parquet(f"{data_dir}/{table}.parquet")
    JOBS[name](spark, data_dir, out_dir)

    if name == "upsert_listing_updates":
        data_dir = write_tables(tmp_path / "next", test_listings=[])
    correction = EVENT | {"interest_level": "high"}
    write_tables(data_dir, listing_updates=[UPDATE], label_events=[correction])
    with capture_record_counts(spark) as record_counts:
        result = JOBS[name](spark, data_dir, out_dir)
    assert record_counts["read"] < NUM_ROWS / 4 and record_counts["written"] < 10
    assert result.filter(effect).count() == 1
