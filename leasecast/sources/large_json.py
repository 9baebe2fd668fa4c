"""Split a JSON object that is too large for one task into many small objects (shards).

The text is split at commas into chunks that are scanned in parallel. Whether a comma separates two
top-level entries depends on only two properties of the preceding text: the quote count and the
nesting depth. Both are running sums over the chunks. The object is split at one such comma per
chunk, and it is valid if and only if all its shards are.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasecast.functions.common import explode_records
from leasecast.functions.json_objects import is_json_object
from leasecast.operators.joins import broadcast_if_small
from leasecast.operators.ordered import with_running
from leasecast.runtime import checkpoint
from leasecast.sources.tables import materialize_large_rows

FILE = ("file_id", "dataset", "column_name")

# Bounds task memory: the job fails if more bytes than this pass without an entry boundary.
MAX_SHARD_BYTES = 256 << 20

# A chunk, and therefore a shard, is at most one Arrow batch of fragments: typically up to 1 MB.
CHUNKS_PER_FILE = 100

_CHUNK_ORDER = ["start", "batch_no"]
_CHUNK_KEY = ["file_id", *_CHUNK_ORDER]

# ``readings`` holds two scan results, assuming the chunk starts outside or inside a string. Each
# has the chunk's net change in nesting depth, and the offset and depth of its shallowest comma.
_SCANNED = (
    "batch_no bigint, text binary, size bigint, quotes bigint, "
    "readings array<struct<deepens: bigint, comma: bigint, comma_depth: bigint>>"
)


def cut_into_shards(fragments: DataFrame) -> DataFrame:
    """Build ``(*FILE, part_no, body, is_valid)`` rows from comma-delimited file fragments.

    Each fragment has a ``file_size``, a ``start`` sort key, and its bytes in ``value``. Fragments
    with the same ``start`` must be consecutive within one task. The parts of a valid file are JSON
    objects holding its entries in order. The parts of a malformed file concatenate to its text.
    """
    chunks = materialize_large_rows(_scan_chunks(fragments), CHUNKS_PER_FILE)
    cuts = checkpoint(_choose_split_points(chunks.drop("text")))
    positions = cuts.select(
        *_CHUNK_KEY, "cut", "shard_no", "chunks_so_far", "bytes_so_far"
    )
    chunks = chunks.join(broadcast_if_small(positions), _CHUNK_KEY)

    unbalanced_files = checkpoint(_find_unbalanced_files(cuts))
    _check_shard_sizes(cuts.join(unbalanced_files, "file_id", "left_anti"))
    balanced_chunks = chunks.join(
        broadcast_if_small(unbalanced_files), "file_id", "left_anti"
    )
    shards = materialize_large_rows(_assemble_shards(balanced_chunks), CHUNKS_PER_FILE)

    malformed_files = broadcast_if_small(
        checkpoint(_find_files_with_invalid_shards(shards).union(unbalanced_files))
    )
    valid_df = shards.join(malformed_files, "file_id", "left_anti").withColumn(
        "is_valid", lit(True)
    )
    invalid_df = _restore_original_text(
        chunks.join(malformed_files, "file_id", "left_semi")
    )
    return valid_df.unionByName(invalid_df.withColumn("is_valid", lit(False)))


def _scan_chunks(fragments: DataFrame) -> DataFrame:
    """Concatenate fragments into one chunk per Arrow batch and ``start``, and scan each chunk.

    A chunk is scanned for both initial states: outside a string and inside one.
    """
    key_schema = fragments.drop("value").schema
    schema = StructType([*key_schema, *StructType.fromDDL(_SCANNED)])
    arrow_schema = to_arrow_schema(schema)

    def scan_chunk(text: bytes) -> dict:
        chars = np.frombuffer(re.sub(rb"(?s)\\.", b"  ", text), "S1")
        token_offsets = np.flatnonzero(np.isin(chars.view(np.uint8), list(b'",[]{}')))
        chars = chars[token_offsets]
        is_quote = chars == b'"'
        depth_deltas = np.isin(chars, [b"[", b"{"]).astype(np.int64) - np.isin(
            chars, [b"]", b"}"]
        )
        results = []
        for starts_in_string in (0, 1):
            is_unquoted = np.cumsum(is_quote) % 2 == starts_in_string
            depths = np.cumsum(depth_deltas * is_unquoted)
            commas = np.flatnonzero(is_unquoted & (chars == b","))
            result = {
                "deepens": depth_deltas[is_unquoted].sum(),
                "comma": -1,
                "comma_depth": 0,
            }
            if len(commas):
                shallowest = commas[depths[commas].argmin()]
                result.update(
                    comma=token_offsets[shallowest], comma_depth=depths[shallowest]
                )
            results.append(result)
        # The size includes the comma that followed the chunk.
        return {
            "text": text,
            "size": len(text) + 1,
            "quotes": is_quote.sum(),
            "readings": results,
        }

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_no, batch in enumerate(batches):
            by_split = pa.table(batch).group_by(key_schema.names, use_threads=False)
            splits = by_split.aggregate([("value", "list")])
            texts = pc.binary_join(splits["value_list"], b",").to_pylist()
            for split, text in zip(
                splits.drop_columns("value_list").to_pylist(), texts
            ):
                chunk = {**split, "batch_no": batch_no, **scan_chunk(text)}
                yield pa.RecordBatch.from_pylist([chunk], arrow_schema)

    return fragments.mapInArrow(to_chunks, schema)


def _choose_split_points(chunks: DataFrame) -> DataFrame:
    """Add ``cut``, the offset of a top-level comma, and the ``shard_no`` that follows it."""

    def with_running_sums(df: DataFrame, **outputs: str) -> DataFrame:
        return with_running(df, ["file_id"], _CHUNK_ORDER, F.sum, **outputs)

    starts_in_string = (col("quotes_so_far") - col("quotes")) % 2
    counted_df = chunks.withColumn("one", lit(1))
    resolved_df = (
        with_running_sums(
            counted_df, quotes_so_far="quotes", bytes_so_far="size", chunks_so_far="one"
        )
        .withColumn("reading", get("readings", starts_in_string.cast("int")))
        .select("*", "reading.*")
        .drop("readings", "reading")
    )
    comma_depth = col("depth") - col("deepens") + col("comma_depth")
    is_split_point = (col("comma") >= 0) & (comma_depth == 1)
    flagged_df = with_running_sums(resolved_df, depth="deepens").withColumns(
        {
            "cut": when(is_split_point, col("comma").cast("int")),
            "cuts": is_split_point.cast("int"),
        }
    )
    return with_running_sums(flagged_df, shard_no="cuts")


def _find_unbalanced_files(cuts: DataFrame) -> DataFrame:
    """Return the files with an unterminated string, unbalanced brackets or a trailing comma."""
    is_unclosed = (F.sum("quotes") % 2 == 1) | (F.sum("deepens") != 0)
    ends_with_comma = F.sum("size") == F.max("file_size")
    files = cuts.groupBy("file_id").agg(
        (is_unclosed | ends_with_comma).alias("is_unbalanced")
    )
    return files.where("is_unbalanced").select("file_id")


def _check_shard_sizes(cuts: DataFrame) -> None:
    shard_sizes = cuts.groupBy("file_id", "shard_no").agg(F.sum("size").alias("size"))
    if oversized := shard_sizes.where(col("size") > MAX_SHARD_BYTES).first():
        raise ValueError(
            f"file {oversized.file_id} has an entry of over {MAX_SHARD_BYTES:,} bytes"
        )


def _assemble_shards(chunks: DataFrame) -> DataFrame:
    """Concatenate the text between split points, each closing one object and opening the next."""
    split_offset = col("cut")
    shard_no = col("shard_no")
    before = concat(substring("text", 1, split_offset).cast("string"), lit("}"))
    after = concat(lit("{"), substr("text", split_offset + 2).cast("string"))
    parts = explode_records(
        [
            {"part_no": shard_no - 1, "part": before},
            {"part_no": shard_no, "part": coalesce(after, col("text").cast("string"))},
        ]
    )
    sorted_parts = sort_array(collect_list(struct(*_CHUNK_ORDER, "part")))
    return (
        chunks.select(*FILE, *_CHUNK_ORDER, parts)
        .dropna(subset="part")
        .groupBy(*FILE, "part_no")
        .agg(array_join(sorted_parts["part"], ",").alias("body"))
    )


def _find_files_with_invalid_shards(shards: DataFrame) -> DataFrame:
    """Return the files with an invalid shard, or with an empty one caused by an extra comma."""
    body = col("body")
    has_empty_shard = (count("*") > 1) & bool_or(body.rlike(r"\A\s*\{\s*\}"))
    is_invalid = has_empty_shard | bool_or(~is_json_object(body))
    return (
        shards.groupBy("file_id")
        .agg(is_invalid.alias("faulty"))
        .where("faulty")
        .drop("faulty")
    )


def _restore_original_text(chunks: DataFrame) -> DataFrame:
    """Return each chunk as a part of its file's text, restoring the commas removed by splitting."""
    leading_comma = when(col("chunks_so_far") > 1, ",")
    trailing_comma = when(col("bytes_so_far") == col("file_size"), ",")
    body = concat_ws("", leading_comma, col("text").cast("string"), trailing_comma)
    return chunks.select(
        *FILE, (col("chunks_so_far") - 1).alias("part_no"), body.alias("body")
    )
