"""Read and write raw listings as column files: JSON objects mapping row IDs to one column's values.

Files for the requested columns are read once into a table of parsed entries. Cells, per-file
validation results and quarantined files are all derived from that table, regardless of file size.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from leasecast.functions import json_objects
from leasecast.functions.text import description_length
from leasecast.operators.cells import align_columns, repartition_by_listing
from leasecast.runtime import checkpoint, run_concurrently, new_scratch_path
from leasecast.schema import DATASETS, LABELLED_LISTING_TYPES
from leasecast.sources.folders import exists, compute_fingerprint, list_input_files
from leasecast.sources.large_json import FILE, cut_into_shards
from leasecast.sources.tables import read_table, get_table_path, write_table

ALL_COLUMNS = tuple(LABELLED_LISTING_TYPES)

# Files larger than this are split into shards before parsing.
LARGE_FILE_BYTES = 8 << 20

# Large bodies in a table are split into fragments at the first comma after this many characters.
FRAGMENT_CHARS = 32_768

# Schema for streaming reads of the cells in a table of parsed files.
CELLS = (
    "dataset string, column_name string, row_id string, file_id bigint, entry_no bigint, "
    "number_value double, whole_value bigint, text_value string, length int"
)

_LAYOUT = rf"/({'|'.join(DATASETS)})/\1_(\w+)(?:/[^/]+)?\z"


class ParsedColumnFiles(NamedTuple):
    """Parsed column files: one row per entry, plus one per file or file part with no entries."""

    rows: DataFrame

    @property
    def cells(self) -> DataFrame:
        """One typed cell per entry of each valid file, with ``entry_no`` giving the entry order."""
        return self.rows.filter(col("row_id").isNotNull())

    @property
    def files(self) -> DataFrame:
        """``(*FILE, is_valid)`` per file, where a valid file is a single JSON object."""
        return self.rows.filter(col("entry_no") == 0).select(*FILE, "is_valid")

    @property
    def malformed(self) -> DataFrame:
        """``(*FILE, part_no, body)`` for invalid files. Only large files have multiple parts."""
        return self.rows.filter(~col("is_valid")).select(*FILE, "part_no", "body")


def read_delivery(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    columns: Sequence[str] = ALL_COLUMNS,
    measured: Sequence[str] = (),
    folder: str | None = None,
) -> ParsedColumnFiles:
    """Parse the ``column_files`` table in ``data_dir``, falling back to raw files if it is absent.

    Other datasets and columns are filtered out at scan time. For ``measured`` columns, only the
    ``length`` is kept. Entries are written to ``folder``, by default a new scratch directory.
    """
    if unknown := set(columns) - set(ALL_COLUMNS):
        raise ValueError(
            f"unknown columns {sorted(unknown)}; the columns are {ALL_COLUMNS}"
        )
    folder = folder or new_scratch_path(spark)
    if not exists(spark, get_table_path(data_dir, "column_files")):
        return _parse_folders(
            spark, _build_folder_glob(data_dir, dataset, columns), folder, measured
        )
    files = read_table(spark, data_dir, "column_files", spread=True)
    predicate = col("dataset").isin(*_resolve_datasets(dataset)) & col(
        "column_name"
    ).isin(*columns)
    return parse_files(files.filter(predicate), folder, measured)


def read_listings(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    columns: Sequence[str] = ALL_COLUMNS,
    measured: Sequence[str] = (),
    run: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return one row per listing present in any of ``columns``, with ``has_<column>`` flags.

    If ``run`` is given, malformed files for those columns are quarantined in that directory.
    """
    parsed = read_delivery(spark, data_dir, dataset, columns, measured, folder)
    if run:
        quarantine_files(parsed, run)
    return align_columns(
        repartition_by_listing(_with_file_numbers(parsed)), columns, measured
    )


def _with_file_numbers(parsed: ParsedColumnFiles) -> DataFrame:
    """Return the cells with file paths replaced by order-preserving numeric IDs.

    This shrinks the rows, since paths are longer than most values. The paths are safe to broadcast
    because the driver has already held them all in memory to plan the scan.
    """
    if dict(parsed.rows.dtypes)["file_id"] != "string":
        return parsed.cells
    paths = parsed.files.select("file_id").distinct().orderBy("file_id")
    file_numbers = checkpoint(
        paths.withColumn("file_no", monotonically_increasing_id())
    )
    numbered_cells = parsed.cells.join(broadcast(file_numbers), "file_id")
    return numbered_cells.drop("file_id").withColumnRenamed("file_no", "file_id")


def quarantine_files(parsed: ParsedColumnFiles, run: str) -> None:
    """Write malformed files, with their full contents, to the run's quarantine directory."""
    parsed.malformed.write.parquet(f"{run}/quarantine/column_files")


def compute_dataset_fingerprint(
    spark: SparkSession, data_dir: str, dataset: str
) -> str:
    """Return a fingerprint that changes whenever a file is added to or removed from the dataset."""
    if not exists(spark, get_table_path(data_dir, "column_files")):
        return compute_fingerprint(
            spark, _build_folder_glob(data_dir, dataset, ALL_COLUMNS)
        )
    files = read_table(spark, data_dir, "column_files").filter(
        col("dataset") == dataset
    )
    return str(files.agg(bit_xor(xxhash64(*FILE, "arrived_at"))).first()[0])


def parse_files(
    files: DataFrame, folder: str, measured: Sequence[str] = ()
) -> ParsedColumnFiles:
    """Parse ``(*FILE, body)`` rows into tables under a new ``folder``, scanning the input once.

    The scan only splits large bodies into fragments, which are then sharded and parsed in parallel.
    """
    body = col("body")
    is_large = col("file_size") > LARGE_FILE_BYTES
    fragments = regexp_extract_all(
        body, lit(f"(?s)(.{{1,{FRAGMENT_CHARS}}}+[^,]*+),?"), 1
    )
    parts = posexplode(when(is_large, fragments).otherwise(array(body)))
    large_file_metrics = Observation()
    validated = (
        files.select(*FILE, octet_length(body).cast("bigint").alias("file_size"), body)
        .observe(large_file_metrics, count_if(is_large).alias("files"))
        .select(*FILE, "file_size", parts.alias("part_no", "body"))
        .withColumn("is_valid", when(~is_large, json_objects.is_json_object(body)))
    )
    rows = write_table(read_column_json(validated, measured), f"{folder}/whole")
    parsed = rows.filter(~is_large).drop("file_size")
    if not large_file_metrics.get.get("files"):
        return ParsedColumnFiles(parsed)
    unparsed = rows.filter(is_large).select(
        *FILE,
        "file_size",
        col("part_no").alias("start"),
        body.cast("binary").alias("value"),
    )
    return _union_large_files(
        parsed, unparsed.repartition("file_id", "start"), folder, measured
    )


def read_column_json(files: DataFrame, measured: Sequence[str] = ()) -> DataFrame:
    """Parse file parts with ``part_no``, ``body`` and ``is_valid`` into ``ParsedColumnFiles`` rows.

    Each value populates the ``*_value`` column for its declared type; ``listing_id`` populates both
    ``number_value`` and, losslessly, ``whole_value``. JSON nulls and type mismatches populate none,
    and ``is_null`` distinguishes the two. ``body`` is only kept for unparsed parts.
    """
    body = col("body")
    value = col("entry.value")
    value_type = col("kind")
    metadata_cols = [name for name in files.columns if name != "body"]
    valid_entries = when(col("is_valid"), json_objects.parse_object_entries(body))
    entries = (
        files.withColumn("unparsed", when(~col("is_valid").eqNullSafe(True), body))
        .select(
            *metadata_cols,
            "unparsed",
            posexplode_outer(valid_entries).alias("position", "entry"),
        )
        .withColumn("kind", json_objects.json_type(value))
    )

    def parse_as(parser, *types: str, length_only: bool = False) -> Column:
        column_names = [
            name
            for name, declared_type in LABELLED_LISTING_TYPES.items()
            if declared_type in types and (name in measured) == length_only
        ]
        return when(col("column_name").isin(column_names), parser(value, value_type))

    length = coalesce(
        description_length(
            parse_as(json_objects.as_string, "string", length_only=True)
        ),
        array_size(
            parse_as(json_objects.as_string_array, "array<string>", length_only=True)
        ),
    )
    entry_no = shiftleft(col("part_no").cast("bigint"), 32) + zeroifnull("position")
    return entries.select(
        *metadata_cols,
        col("unparsed").alias("body"),
        col("entry.key").alias("row_id"),
        entry_no.alias("entry_no"),
        (value_type == "VOID").alias("is_null"),
        parse_as(json_objects.as_double, "double", "bigint").alias("number_value"),
        parse_as(json_objects.as_long, "bigint").alias("whole_value"),
        parse_as(json_objects.as_string, "string").alias("text_value"),
        parse_as(json_objects.as_string_array, "array<string>").alias("list_value"),
        length.alias("length"),
    )


def _resolve_datasets(dataset: str | None) -> Sequence[str]:
    return [dataset] if dataset else DATASETS


def _build_folder_glob(root: str, dataset: str | None, columns: Sequence[str]) -> str:
    datasets = ",".join(_resolve_datasets(dataset))
    return f"{root}/{{{datasets}}}/{{{datasets}}}_{{{','.join(columns)}}}"


def _parse_folders(
    spark: SparkSession, glob: str, folder: str, measured: Sequence[str]
) -> ParsedColumnFiles:
    """Parse each file or directory of files at ``<root>/<dataset>/<dataset>_<column>``.

    The path is used as the ``file_id``, so the file whose name sorts last takes precedence.
    """
    size = col("_metadata.file_size")
    start = col("_metadata.file_block_start").alias("start")
    body = col("value")

    def with_file_keys(
        df: DataFrame, *columns: Column, path: str = "_metadata.file_path"
    ) -> DataFrame:
        key_exprs = (
            col(path),
            regexp_extract(path, _LAYOUT, 1),
            regexp_extract(path, _LAYOUT, 2),
        )
        key_cols = (expr.alias(name) for name, expr in zip(FILE, key_exprs))
        return df.filter(col(path).rlike(_LAYOUT)).select(*key_cols, *columns)

    raw_files = spark.read.text(glob, wholetext=True)
    small_files = with_file_keys(
        raw_files.filter(size <= LARGE_FILE_BYTES),
        lit(0).alias("part_no"),
        body.alias("body"),
        json_objects.is_json_object(body).alias("is_valid"),
    )
    parsed = ParsedColumnFiles(
        write_table(read_column_json(small_files, measured), f"{folder}/whole")
    )
    large_files = spark.read.text(glob, lineSep=",").filter(size > LARGE_FILE_BYTES)
    if not large_files.isEmpty():
        fragments = with_file_keys(large_files, size, start, body.cast("binary"))
        parsed = _union_large_files(parsed.rows, fragments, folder, measured)

    empty_files = with_file_keys(list_input_files(raw_files), path="path").join(
        parsed.files, "file_id", "left_anti"
    )
    malformed_values = {"part_no": 0, "entry_no": 0, "body": "", "is_valid": False}
    empty_files = empty_files.withColumns(
        {name: lit(value) for name, value in malformed_values.items()}
    )
    return ParsedColumnFiles(
        parsed.rows.unionByName(empty_files, allowMissingColumns=True)
    )


def _union_large_files(
    parsed: DataFrame, fragments: DataFrame, folder: str, measured: Sequence[str]
) -> ParsedColumnFiles:
    rows = write_table(
        read_column_json(cut_into_shards(fragments), measured), f"{folder}/cut"
    )
    return ParsedColumnFiles(parsed.unionByName(rows))


def write_column_folders(listings: DataFrame, root: str, dataset: str) -> None:
    """Write one dataset's listings as a directory of JSON files per column, including nulls.

    Each task rolls over to a new file at ``LARGE_FILE_BYTES``. ``listings`` is scanned once per
    column, so it should be materialized first.
    """
    spark = listings.sparkSession
    max_bytes = LARGE_FILE_BYTES - len("{}\n")
    columns = [name for name in listings.columns if name in LABELLED_LISTING_TYPES]

    def build_file_bodies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()

        def flush() -> pa.RecordBatch:
            body = "{" + buffer[:-1].decode() + "}"
            buffer.clear()
            return pa.record_batch({"body": [body]})

        for batch in batches:
            entries = pc.binary_slice(batch["cell"].cast(pa.binary()), 1, -1)
            entries = entries.to_numpy(zero_copy_only=False)
            if len(buffer) + len(joined := b",".join([*entries, b""])) <= max_bytes:
                buffer += joined
                continue
            for entry in entries:
                if buffer and len(buffer) + len(entry) > max_bytes:
                    yield flush()
                buffer += entry + b","
        if buffer:
            yield flush()

    def write_column(name: str) -> None:
        cells = listings.select(to_json(create_map("row_id", name)).alias("cell"))
        bodies = cells.mapInArrow(build_file_bodies, "body string")
        bodies.write.option("maxRecordsPerFile", 1).text(
            f"{root}/{dataset}/{dataset}_{name}"
        )

    run_concurrently(spark, *(partial(write_column, name) for name in columns))
