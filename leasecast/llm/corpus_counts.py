"""Look up the corpus-wide frequency of each text's hashed n-grams.

There are about as many n-grams as words, too many to shuffle one row each. Texts are therefore
partitioned into blocks, and hashes into buckets. A block sends each bucket one packed row (a packet)
of its distinct hashes and their counts, and the bucket responds with the totals greater than one.

With millions of buckets, a packet would hold a single hash, and a hot n-gram's bucket would receive
a packet from every block. Above ``FAN_OUT`` buckets, packets therefore pass through relays, each of
which pre-aggregates the requests from a subset of blocks to a range of buckets. This does not
change the counts.

Within a bucket, a hash is identified by a 32-bit fingerprint. About one in a thousand collides, so
a count can be an overestimate. It is never an underestimate, and it is consistent across texts.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasecast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_bytes,
    starts_run,
)

BLOCK_BYTES = 4 << 20
BLOCKS_PER_BUCKET = 2

# Maximum packets sent per block or relay. One relay layer handles corpora from 64 GB to 512 TB.
FAN_OUT = 8192

CountLookup = Callable[[np.ndarray], np.ndarray]

_PACKET_SCHEMA = "sender int, receiver int, keys binary, counts binary"
_SLICE_BYTES = 1 << 19
_HALF_WORD_BITS = np.uint64(32)
_MAX_UINT32 = np.uint64(2**32 - 1)


def map_with_counts(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    map_fn: Callable[[pa.RecordBatch, CountLookup], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn(batch, lookup_counts)`` to batches of the deduplicated rows of ``texts``.

    ``texts`` has a ``text`` column; its other columns form the row key. ``lookup_counts`` takes
    64-bit hashes and returns how often ``hash_fn`` produces each of them across all texts.
    """
    key_columns = [name for name in texts.columns if name != "text"]
    sizes = texts.groupBy(*key_columns, octet_length("text").alias("bytes")).count()
    total_bytes, max_copies = sizes.agg(F.sum("bytes"), F.max("count")).first()
    if (max_copies or 0) > 1:
        texts = texts.dropDuplicates(key_columns)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(2 * parallelism, math.ceil((total_bytes or 0) / BLOCK_BYTES))
    n_buckets = math.ceil(n_blocks / BLOCKS_PER_BUCKET)
    span = 1
    while span * FAN_OUT < n_buckets:
        span *= FAN_OUT
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def request_counts(block: pa.Table) -> pa.Table:
        hashes = np.concatenate(
            [hash_fn(batch["text"]) for batch in _iter_batches(block)]
        )
        keys, counts = np.unique(_keys(hashes, n_buckets), return_counts=True)
        return _build_requests(block["block"][0].as_py(), keys, counts, span)

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_by_key = _build_count_lookup(responses, span)

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            return lookup_by_key(_keys(hashes, n_buckets))

        output_batches = [
            map_fn(batch, lookup_counts).cast(arrow_schema)
            for batch in _iter_batches(block)
        ]
        return pa.Table.from_batches(output_batches, arrow_schema)

    def group_by_block():
        block_id = pmod(xxhash64(*key_columns), lit(n_blocks)).cast("int")
        return texts.withColumn("block", block_id).groupBy("block")

    responses = _resolve_requests(
        group_by_block().applyInArrow(request_counts, _PACKET_SCHEMA), span
    )
    return (
        group_by_block()
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(map_block, schema)
    )


def _resolve_requests(questions: DataFrame, span: int) -> DataFrame:
    """Return the responses to request packets whose receivers each cover ``span`` buckets."""
    if span == 1:
        return questions.groupBy("receiver").applyInArrow(
            _aggregate_bucket, _PACKET_SCHEMA
        )
    next_span = span // FAN_OUT

    def relay_requests(packets: pa.Table) -> pa.Table:
        keys, inverse = np.unique(_unpack_keys(packets, span), return_inverse=True)
        counts = np.minimum(
            np.bincount(inverse, _unpack_uint32(packets["counts"])[0]), _MAX_UINT32
        )
        return _build_requests(packets["receiver"][0].as_py(), keys, counts, next_span)

    def relay_responses(packets: pa.Table, responses: pa.Table) -> pa.Table:
        keys = _unpack_keys(packets, span)
        return _build_responses(
            packets, keys, _build_count_lookup(responses, next_span)(keys)
        )

    def group_by_relay():
        return questions.withColumn("relay", col("receiver")).groupBy("relay")

    responses = _resolve_requests(
        group_by_relay().applyInArrow(relay_requests, _PACKET_SCHEMA), next_span
    )
    return (
        group_by_relay()
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(relay_responses, _PACKET_SCHEMA)
    )


def _iter_batches(block: pa.Table) -> Iterable[pa.RecordBatch]:
    for batch in block.to_batches():
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            yield batch[row_slice]


def _keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys with the bucket ID in the high 32 bits and the hash's low 32 bits as a fingerprint."""
    return (hashes >> _HALF_WORD_BITS) % np.uint64(
        n_buckets
    ) << _HALF_WORD_BITS | hashes & _MAX_UINT32


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated uint32 values of a packed column and each packet's offset."""
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(np.uint32), offsets // 4


def _unpack_keys(packets: pa.Table, span: int) -> np.ndarray:
    """Return the packets' concatenated keys, restoring the bucket ID that single-bucket packets omit."""
    if span > 1:
        return flatten_bytes(packets["keys"].combine_chunks())[0].view(np.uint64)
    fingerprints, offsets = _unpack_uint32(packets["keys"])
    buckets = np.repeat(
        packets["receiver"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    return buckets << _HALF_WORD_BITS | fingerprints


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Pack a sender's sorted keys into one request packet per range of ``span`` buckets.

    Each range has as many receivers as buckets, and senders are distributed across them.
    """
    range_ids = (keys >> _HALF_WORD_BITS).astype(np.int32) // span
    range_starts = np.flatnonzero(starts_run(range_ids))
    offsets = np.append(range_starts, len(keys))
    return pa.table(
        {
            "sender": np.full(len(range_starts), sender, np.int32),
            "receiver": range_ids[range_starts] * span + sender % span,
            "keys": to_binary_array(
                keys if span > 1 else keys.astype(np.uint32), offsets
            ),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _aggregate_bucket(questions: pa.Table) -> pa.Table:
    """Sum one bucket's counts by fingerprint and return its response packets."""
    fingerprints, _ = _unpack_uint32(questions["keys"])
    counts, _ = _unpack_uint32(questions["counts"])
    # Sorting integers with their index packed into the low bits is several times faster than argsort.
    indices = np.arange(len(counts), dtype=np.uint64)
    sorted_packed = np.sort(fingerprints.astype(np.uint64) << _HALF_WORD_BITS | indices)
    order = sorted_packed.astype(np.uint32)
    run_starts = np.flatnonzero(starts_run(sorted_packed >> _HALF_WORD_BITS))
    sums = np.minimum(
        np.add.reduceat(counts[order], run_starts, dtype=np.uint64), _MAX_UINT32
    )
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        sums.astype(np.uint32), np.diff(run_starts, append=len(order))
    )
    return _build_responses(questions, fingerprints, totals)


def _build_responses(
    questions: pa.Table, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Build response packets holding the requested keys that occur more than once and their totals."""
    is_repeated = totals > 1
    offsets = lengths_to_offsets(is_repeated)[_unpack_uint32(questions["counts"])[1]]
    responses = {
        "sender": questions["sender"],
        "receiver": questions["receiver"],
        "keys": to_binary_array(keys[is_repeated], offsets),
        "counts": to_binary_array(totals[is_repeated].astype(np.uint32), offsets),
    }
    return pa.table(responses).filter(np.diff(offsets) > 0)


def _build_count_lookup(responses: pa.Table, span: int) -> CountLookup:
    """Build a lookup from keys to total counts. Keys missing from the responses default to 1."""
    repeated_keys = pa.array(_unpack_keys(responses, span))
    totals = np.append(_unpack_uint32(responses["counts"])[0], 1)
    return lambda keys: totals[
        pc.index_in(keys, repeated_keys).fill_null(-1).to_numpy()
    ]
