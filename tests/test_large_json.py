"""Check that sharded and unsharded reads of a large JSON object give the same result."""

import gzip
import json
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, regexp_extract

from leasecast.plans import ingest, ingest_sql
from leasecast.sources import column_files, large_json
from leasecast.sources.folders import require_latest_run
from tests.awkward_tables import MALFORMED_BODIES, START_TIME, TABLES
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    override_conf,
    write_plain_files,
    write_tables,
)

# Use 200-byte splits and Arrow batches of up to five fragments to exercise many shard boundaries.
TINY_CHUNKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.maxPartitionNum": "16",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


def draw_edge_case_object(rng: random.Random) -> str:
    """Generate a valid JSON object with quotes, escapes, commas and brackets in its keys and values."""

    def random_text() -> str:
        return "".join(rng.choices('",:\\[]{} \né😀a', k=rng.randrange(6)))

    def random_value(depth: int):
        factories = [random_text, rng.random, lambda: None]
        if depth:
            factories.append(
                lambda: [random_value(depth - 1) for _ in range(rng.randrange(5))]
            )
            factories.append(
                lambda: {
                    random_text(): random_value(depth - 1)
                    for _ in range(rng.randrange(4))
                }
            )
        return rng.choice(factories)()

    entries = {random_text(): random_value(2) for _ in range(rng.randrange(1, 30))}
    return json.dumps(
        entries, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def corrupt_text(text: str, rng: random.Random) -> str:
    """Deliberately corrupt test input by deleting, inserting or replacing one character."""
    position = rng.randrange(len(text))
    return (
        text[:position]
        + rng.choice(["", *'",[]{}\\'])
        + text[position + rng.randrange(2) :]
    )


def parse_entries(text: str) -> list | None:
    """Return a JSON object's entries in order, including duplicate keys, or None for any other text."""
    try:
        parsed = json.loads(text, object_pairs_hook=tuple)
    except ValueError:
        return None
    return list(parsed) if isinstance(parsed, tuple) else None


def write_column_files_table(data_dir, files: list[dict]) -> str:
    return write_tables(data_dir, column_files=files)


def make_price_files(texts: list[str]) -> list[dict]:
    metadata = {"dataset": "train", "column_name": "price", "arrived_at": START_TIME}
    return [{"file_id": n, "body": text, **metadata} for n, text in enumerate(texts)]


def with_numeric_file_id(df):
    """Replace ``file_id`` with the number extracted from the plain file's name."""
    file_number = regexp_extract(col("file_id").cast("string"), r"(\d+)[.a-z]*$", 1)
    return df.withColumn("file_id", file_number.cast("bigint"))


def group_parts_by_file(parts_df) -> dict[int, list]:
    parts_by_file = defaultdict(list)
    for part in with_numeric_file_id(parts_df).orderBy("part_no").collect():
        parts_by_file[part.file_id].append(part)
    return parts_by_file


@pytest.fixture
def cut_files(spark, monkeypatch):
    """Provide a function that shards every file in a directory and returns the parts by file ID."""
    results = []

    def shard_and_capture(fragments):
        results.append(large_json.cut_into_shards(fragments))
        return results[-1]

    def shard_files(data_dir) -> dict[int, list]:
        with override_conf(spark, TINY_CHUNKS_CONF | LARGE_DATA_CONF):
            column_files.read_delivery(spark, str(data_dir))
        return group_parts_by_file(results[-1])

    monkeypatch.setattr(column_files, "cut_into_shards", shard_and_capture)
    monkeypatch.setattr(column_files, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(column_files, "FRAGMENT_CHARS", 20)
    return shard_files


@pytest.mark.parametrize("store", [write_plain_files, write_column_files_table])
def test_sharding_preserves_valid_entries_and_malformed_text(
    cut_files, tmp_path, store
):
    rng = random.Random(3)
    valid_texts = [draw_edge_case_object(rng) for _ in range(60)]
    stray_commas = [
        '{,"a": 1}',
        '{"a": 1,}',
        '{"a": 1,,"b": 2}',
        '{"a": 1},',
        ',{"a": 1}',
        "{,}",
    ]
    texts = [*valid_texts, "{}", *stray_commas, *filter(None, MALFORMED_BODIES)]
    texts += [corrupt_text(text, rng) for text in valid_texts * 3]

    parts = cut_files(store(tmp_path, make_price_files(texts)))
    for n, text in enumerate(texts):
        assert {part.is_valid for part in parts[n]} == {
            parse_entries(text) is not None
        }, text
        if parse_entries(text) is None:
            assert "".join(part.body for part in parts[n]) == text
        else:
            assert sum(
                (parse_entries(part.body) for part in parts[n]), []
            ) == parse_entries(text)
    assert sum(len(parts[n]) for n in range(len(valid_texts))) > 4 * len(valid_texts)


def test_shard_size_is_bounded(cut_files, tmp_path, monkeypatch):
    monkeypatch.setattr(large_json, "MAX_SHARD_BYTES", 500)
    text = json.dumps({str(n): n for n in range(300)})
    unclosed_text = text.replace(": 7,", ": [7,")
    write_plain_files(tmp_path, make_price_files([unclosed_text]))
    Path(tmp_path, "train/train_price/1.gz").write_bytes(gzip.compress(text.encode()))
    parts = cut_files(tmp_path)
    assert "".join(part.body for part in parts[0] if not part.is_valid) == unclosed_text
    assert sum((parse_entries(part.body) for part in parts[1]), []) == parse_entries(
        text
    )
    assert max(len(part.body) for part in parts[0] + parts[1]) < 100


def test_oversized_entry_fails_the_job(cut_files, tmp_path, monkeypatch):
    monkeypatch.setattr(large_json, "MAX_SHARD_BYTES", 500)
    write_plain_files(
        tmp_path, make_price_files([json.dumps({"a": 1, "b": "x," * 400, "c": 3})])
    )
    with pytest.raises(ValueError, match="00000.json has an entry of over 500 bytes"):
        cut_files(tmp_path)


@pytest.mark.parametrize(
    "store, large",
    [
        (write_plain_files, 60),
        (write_column_files_table, 60),
        (write_plain_files, 10**6),
    ],
)
def test_results_are_independent_of_large_file_threshold(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch, store, large
):
    monkeypatch.setattr(column_files, "LARGE_FILE_BYTES", large)
    monkeypatch.setattr(column_files, "FRAGMENT_CHARS", 20)
    data_dir = store(tmp_path / "data", TABLES["column_files"])
    with override_conf(spark, TINY_CHUNKS_CONF):
        delivery = column_files.read_delivery(spark, data_dir)
    for module in (ingest, column_files):
        monkeypatch.setattr(module, "read_delivery", lambda *_: delivery)

    listings = ingest.load_listings_table(spark, data_dir)
    assert_matches_sql(listings, ingest_sql.LOAD_LISTINGS_TABLE, awkward_dir)
    cells = with_numeric_file_id(ingest.read_column_files(spark, data_dir))
    assert_matches_sql(cells, ingest_sql.READ_COLUMN_FILES, awkward_dir)
    audit = with_numeric_file_id(ingest.audit_column_files(spark, data_dir, out_dir))
    assert_matches_sql(audit, ingest_sql.AUDIT_COLUMN_FILES, awkward_dir)
    quarantine = spark.read.parquet(
        f"{require_latest_run(spark, out_dir)}/quarantine/column_files"
    )
    texts = {
        n: "".join(p.body for p in parts)
        for n, parts in group_parts_by_file(quarantine).items()
    }
    assert texts == {
        file["file_id"]: file["body"]
        for file in TABLES["column_files"]
        if file["body"] in MALFORMED_BODIES
    }
