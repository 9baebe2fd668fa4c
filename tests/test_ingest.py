"""Tests for ingestion job outputs and for loading from plain files."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count

from leasecast.cli import JOBS
from leasecast.plans import examples, ingest, ingest_sql, track_records
from leasecast.sources import column_files
from leasecast.sources.folders import require_latest_run
from tests.awkward_tables import (
    INVALID_LINES,
    INVALID_LOOKUP_LINES,
    MALFORMED_BODIES,
    TABLES,
)
from tests.support import (
    assert_matches_sql,
    capture_executed_plans,
    rows_of,
    write_tables,
)


def read_quarantine(spark, out_dir, kind):
    return spark.read.parquet(f"{require_latest_run(spark, out_dir)}/quarantine/{kind}")


def test_malformed_files_are_quarantined_in_full(spark, awkward_dir, out_dir):
    ingest.audit_column_files(spark, awkward_dir, out_dir)
    assert rows_of(
        read_quarantine(spark, out_dir, "column_files").select("file_id", "body")
    ) == [
        (file["file_id"], file["body"])
        for file in TABLES["column_files"]
        if file["body"] in MALFORMED_BODIES
    ]


def test_invalid_examples_are_quarantined_but_comments_are_not(
    spark, awkward_dir, out_dir
):
    examples.read_example_lines(spark, awkward_dir, out_dir)
    assert rows_of(
        read_quarantine(spark, out_dir, "example_lines").select("line_id", "line_text")
    ) == [
        (line["line_id"], line["line_text"])
        for line in TABLES["example_lines"]
        if line["line_text"] in INVALID_LINES
    ]


def test_invalid_lookup_lines_are_quarantined(spark, awkward_dir, out_dir):
    track_records.read_saved_lookups(spark, awkward_dir, out_dir)
    lines = read_quarantine(spark, out_dir, "lookup_lines").filter(
        "lookup_name = 'manager_score'"
    )
    assert [
        line.line_text for line in lines.orderBy("line_id").collect()
    ] == INVALID_LOOKUP_LINES


def test_rerun_overwrites_listings_table(spark, awkward_dir, small_dir, out_dir):
    ingest.load_listings_table(spark, awkward_dir, out_dir)
    columns = ingest.load_listings_table(spark, small_dir, out_dir).columns
    table_path = Path(require_latest_run(spark, out_dir), "listings")
    assert {folder.name for folder in table_path.glob("dataset=*")} == {
        "dataset=train",
        "dataset=test",
    }
    stored_df = spark.read.parquet(str(table_path)).select(columns)
    assert_matches_sql(stored_df, ingest_sql.LOAD_LISTINGS_TABLE, small_dir)


def get_body_scan_filters(plans: list[str]) -> list[str]:
    """Return the pushed filters of each ``column_files`` scan that reads the ``body`` column."""
    scan_pattern = (
        r"Output.*\bbody#.*\n(?:.+\n)*?Location.*column_files.*\nPushedFilters: (.*)"
    )
    return [filters for plan in plans for filters in re.findall(scan_pattern, plan)]


@pytest.mark.parametrize(
    "name", ["read_column_files", "audit_column_files", "load_listings_table"]
)
def test_file_bodies_are_scanned_once(spark, small_dir, name):
    with capture_executed_plans(spark) as plans:
        JOBS[name](spark, small_dir).collect()
    assert len(get_body_scan_filters(plans)) == 1


@pytest.mark.parametrize("name", ["build_scoring_set", "load_selected_columns"])
def test_address_columns_are_skipped_and_large_values_dropped(
    spark, small_dir, monkeypatch, name
):
    original_parse = column_files.parse_files
    counts = []

    def parse_and_count(*args):
        delivery = original_parse(*args)
        large_cells = delivery.cells.filter("column_name IN ('description', 'photos')")
        counts.extend(
            large_cells.select([count(c) for c in ("text_value", "list_value")]).first()
        )
        assert not large_cells.dropna(subset="length").isEmpty()
        return delivery

    monkeypatch.setattr(column_files, "parse_files", parse_and_count)
    with capture_executed_plans(spark) as plans:
        JOBS[name](spark, small_dir).collect()
    (filters,) = get_body_scan_filters(plans)
    assert "In(column_name" in filters and "address" not in filters
    assert counts == [0, 0]


def test_only_selected_columns_are_loaded_and_quarantined(spark, awkward_dir, out_dir):
    loaded_df = ingest.load_selected_columns(
        spark, awkward_dir, out_dir, "photos,latitude"
    )
    assert loaded_df.columns == ["dataset", "row_id", "num_photos", "latitude"]
    assert read_quarantine(spark, out_dir, "column_files").isEmpty()
    with pytest.raises(ValueError, match="rent"):
        ingest.load_selected_columns(spark, awkward_dir, columns="rent")


def test_new_file_changes_only_its_dataset_fingerprint(spark, tmp_path):
    def write_and_fingerprint(files):
        data_dir = write_tables(tmp_path, column_files=files)
        return [
            column_files.compute_dataset_fingerprint(spark, data_dir, d)
            for d in ("train", "test")
        ]

    *initial_files, new_file = TABLES["column_files"]
    before = write_and_fingerprint(initial_files)
    after = write_and_fingerprint([new_file])
    assert (
        new_file["dataset"] == "test"
        and before[0] == after[0]
        and before[1] != after[1]
    )


def test_exported_files_are_split_at_target_byte_size(spark, out_dir, monkeypatch):
    monkeypatch.setattr(column_files, "LARGE_FILE_BYTES", 500_000)
    listings = spark.range(30_000, numPartitions=1).selectExpr(
        "string(id) AS row_id", "1d AS price", "repeat('é', 20) AS description"
    )
    column_files.write_column_folders(listings, out_dir, "train")
    price_file_sizes, description_file_sizes = (
        sorted(
            file.stat().st_size
            for file in Path(out_dir, "train", folder).glob("part-*")
        )
        for folder in ("train_price", "train_description")
    )
    assert len(price_file_sizes) == 1 and len(description_file_sizes) == 4
    assert all(499_900 < size <= 500_000 for size in description_file_sizes[1:])


def test_loads_column_from_single_file(spark, tmp_path):
    (tmp_path / "train").mkdir()
    (tmp_path / "train" / "train_price").write_text('{"4": 1,\n "4": 3, "5": 1e999}')
    (tmp_path / "train" / "train_interest_level").write_text('{"4": null}')
    listings = ingest.load_listings_table(spark, str(tmp_path))
    assert rows_of(listings.select("dataset", "row_id", "price", "has_label")) == [
        ("train", "4", 3.0, True),
        ("train", "5", None, False),
    ]


def test_reads_examples_from_text_directories(spark, tmp_path):
    for name, text in (
        ("train_data", "1 1:4\n# note\n2 1:5\n"),
        ("test_data", "0 1:6\n"),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-00000").write_text(text)
    examples_df = examples.read_example_lines(spark, str(tmp_path))
    assert rows_of(
        examples_df.select("dataset", "line_id", "label", col("slots")[0])
    ) == [
        ("test", 10**15 + 1, 0, 6.0),
        ("train", 1, 1, 4.0),
        ("train", 3, 2, 5.0),
    ]


def test_upsert_handles_out_of_order_and_duplicate_updates(
    spark, awkward_dir, tmp_path, out_dir
):
    updates = sorted(TABLES["listing_updates"], key=lambda update: update["updated_at"])
    for n, batch in enumerate([updates[100:], updates[:100], updates[50:150]]):
        data_dir = write_tables(
            tmp_path / str(n),
            test_listings=TABLES["test_listings"],
            listing_updates=batch,
        )
        merged_df = ingest.upsert_listing_updates(spark, data_dir, out_dir)
    assert_matches_sql(merged_df, ingest_sql.UPSERT_LISTING_UPDATES, awkward_dir)
