"""Byte-pair encoding and decoding, with divide-and-conquer encoding of long texts.

A long text is recursively bisected into short chunks (leaves), even in the middle of a word, and
the leaves are encoded by separate tasks. Sibling encodings are then merged by re-encoding a window
around their boundary, doubling the window until its tokens match both sides. A token sequence is
the encoding of its text if and only if the same holds for each adjacent token pair, so the result
is identical to encoding the whole text at once.
"""

import os
import unicodedata
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    collect_list,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from leasecast.llm.batches import (
    to_list_array,
    flatten_lists,
    slice_by_bytes,
    split_words,
)
from leasecast.llm.expressions import text_or_empty
from leasecast.llm.joins import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    document_key,
    select_with_document_key,
)

LEAF_CHARS = 32_768
INITIAL_WINDOW_CHARS = 64

# Number of tokens a window must share with each side. One is enough within a word; the rest allow
# the pre-tokenizer's word boundaries to resynchronize.
MIN_MATCHING_TOKENS = 4

MAX_TOKENIZER_BYTES = 128 << 20
MAX_CACHED_BYTES = 32 << 20

_LEAVES_SCHEMA = "array<struct<start: int, ids: array<int>>>"


class ArrowTokenizer:
    """A tokenizer for Arrow arrays, without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = range(max(self.tokenizer.get_vocab().values()) + 1)
        self._tokens = pa.array(
            [self.tokenizer.id_to_token(i) for i in ids], pa.string()
        )
        self._by_words = self._drops_white_space()
        self._forget_words()

    def encode_one(self, text: str) -> np.ndarray:
        """Encode a single text into token ids."""
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, caching token ids per word if whitespace only acts as a separator."""
        if not self._by_words:
            return self._encode_each(texts)
        if self._words.nbytes + self._word_ids.nbytes > MAX_CACHED_BYTES:
            self._forget_words()
        words = split_words(texts.cast(pa.string()))
        cache_indexes = np.array(
            pc.index_in(words.vocabulary, self._words).fill_null(-1)
        )
        new_words = words.vocabulary.filter(cache_indexes < 0)
        cache_indexes[cache_indexes < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(new_words)]
        )
        return words.expand(self._word_ids.take(cache_indexes))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text, keeping special tokens."""
        values, offsets = flatten_lists(ids)
        if self.tokenizer.decoder is None:
            return pc.binary_join(
                to_list_array(self._tokens.take(values), offsets), " "
            )
        id_lists = to_list_array(values, offsets).to_pylist()
        return pa.array(
            self.tokenizer.decode_batch(id_lists, skip_special_tokens=False),
            pa.string(),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for batch_slice in slice_by_bytes(texts, LEAF_CHARS):
            batch = texts[batch_slice].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.extend(encoding.ids for encoding in encodings)
        return pa.array(ids, pa.list_(pa.int32()))

    def _forget_words(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _drops_white_space(self) -> bool:
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        expected_ids = [*self.encode_one("a"), *self.encode_one("b")]
        return all(len(token.content.split()) == 1 for token in added_tokens) and all(
            list(self.encode_one(f"{sep}a{sep}b{sep * 2}")) == expected_ids
            for sep in " \t\n\v\f\r"
        )


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add ``token_ids`` to documents using the ``tokenizers`` file at ``tokenizer_path``.

    ``with_decoded`` also adds ``decoded_text`` in the same pass, as ``decode_tokens`` would. Texts
    longer than ``leaf_chars`` characters are chunked and encoded in parallel across tasks. Null or
    empty texts have no tokens, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_tokenizer = _make_tokenizer_loader(docs.sparkSession, tokenizer_path)
    text = make_valid_utf8(text_or_empty())
    leaves_column = f"leaves_{uuid.uuid4().hex}"
    is_long = F.length(text) > leaf_chars
    long_docs = attach(
        docs.filter(is_long),
        document_key(),
        _encode_leaves(
            select_with_document_key(docs.filter(is_long), text=text),
            get_tokenizer,
            leaf_chars,
        ),
        lambda matched: {leaves_column: matched.leaves},
    )
    prepared = (
        docs.filter(~is_long)
        .withColumn(leaves_column, lit(None).cast(_LEAVES_SCHEMA))
        .union(long_docs)
    )

    @arrow_udf("token_ids array<int>, decoded_text string")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, leaves in batches:
            for batch_slice in slice_by_bytes(texts, 2 << 20):
                ids = _encode_or_merge(
                    get_tokenizer(), texts[batch_slice], leaves[batch_slice]
                )
                decoded = (
                    get_tokenizer().decode(ids)
                    if with_decoded
                    else pa.nulls(len(ids), pa.string())
                )
                yield pa.StructArray.from_arrays(
                    [ids, decoded], ["token_ids", "decoded_text"]
                )

    encoded = encode(text, leaves_column)
    output_columns = ["token_ids", "decoded_text"] if with_decoded else ["token_ids"]
    return prepared.withColumns({name: encoded[name] for name in output_columns}).drop(
        leaves_column
    )


def decode_tokens(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``. Null arrays and null ids contribute no text."""
    get_tokenizer = _make_tokenizer_loader(df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_tokenizer().decode(ids)

    return df.withColumn("decoded_text", decode(array_compact("token_ids")))


def bisect_text(text: str, start: int, end: int, leaf_chars: int) -> list[int]:
    """Recursively bisect ``text[start:end]`` and return the start offset of each leaf."""
    if end - start <= leaf_chars:
        return [start]
    middle = (start + end) // 2
    # Don't split before a combining mark: normalization can compose it with a base letter across
    # any number of intervening marks.
    while middle < end and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if middle == end:
        return [start]
    return bisect_text(text, start, middle, leaf_chars) + bisect_text(
        text, middle, end, leaf_chars
    )


def merge_leaf_tokens(
    encode: Callable[[str], np.ndarray],
    text: str,
    offsets: Sequence[int],
    leaves: Sequence[np.ndarray],
) -> np.ndarray:
    """Merge the token ids of adjacent leaves into those of ``text[offsets[0]:offsets[-1]]``."""
    if len(leaves) == 1:
        return leaves[0]
    half = len(leaves) // 2
    left = merge_leaf_tokens(encode, text, offsets[: half + 1], leaves[:half])
    right = merge_leaf_tokens(encode, text, offsets[half:], leaves[half:])
    middle = offsets[half]
    radius = INITIAL_WINDOW_CHARS
    while True:
        start = max(offsets[0], middle - radius)
        end = min(offsets[-1], middle + radius)
        window = encode(text[start:end])
        if (start, end) == (offsets[0], offsets[-1]):
            return window
        left_overlap = encode(text[start:middle])
        right_overlap = encode(text[middle:end])
        left_splice = _find_splice_point(
            left, left_overlap, window, start == offsets[0]
        )
        right_splice = _find_splice_point(
            right[::-1], right_overlap[::-1], window[::-1], end == offsets[-1]
        )
        if left_splice and right_splice:
            (n_left, skip_head), (n_right, skip_tail) = left_splice, right_splice
            if skip_head + skip_tail <= len(window):
                boundary_ids = window[skip_head : len(window) - skip_tail]
                return np.concatenate(
                    [left[:n_left], boundary_ids, right[len(right) - n_right :]]
                )
        radius *= 2


def _find_splice_point(
    side: np.ndarray, overlap: np.ndarray, window: np.ndarray, covers_side: bool
) -> tuple[int, int] | None:
    """Return how many tokens to keep from ``side`` and skip in ``window``, or None on a mismatch.

    ``overlap`` encodes the text common to both. It starts where the window starts and ends where
    the side ends, so its common prefix and suffix with them align the two token sequences.
    """
    prefix_length = _common_prefix_length(overlap, window)
    suffix_length = _common_prefix_length(overlap[::-1], side[::-1])
    if (
        covers_side
        or prefix_length + suffix_length - len(overlap) >= MIN_MATCHING_TOKENS
    ):
        return len(side) - len(overlap) + prefix_length, prefix_length
    return None


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _make_tokenizer_loader(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], ArrowTokenizer]:
    """Broadcast the tokenizer definition and return a function that loads it once per worker."""
    if os.path.getsize(tokenizer_path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} has more than {MAX_TOKENIZER_BYTES} bytes")
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_tokenizer() -> ArrowTokenizer:
        # Workers reuse broadcast values across tasks, so the tokenizer's word cache persists too.
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = ArrowTokenizer(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_tokenizer


def _encode_leaves(
    docs: DataFrame, get_tokenizer: Callable[[], ArrowTokenizer], leaf_chars: int
) -> DataFrame:
    """Split each document into leaves and collect their start offsets and token ids in order."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, value in enumerate(batch["text"]):
                text = value.as_py()
                starts = bisect_text(text, 0, len(text), leaf_chars)
                chunks = [
                    text[start:end]
                    for start, end in zip(starts, [*starts[1:], len(text)])
                ]
                keys = batch.select(DOCUMENT_KEY_COLUMNS).take(
                    [row_index] * len(starts)
                )
                columns = [
                    *keys.columns,
                    pa.array(starts, pa.int32()),
                    pa.array(chunks),
                ]
                yield pa.record_batch(
                    columns, [*DOCUMENT_KEY_COLUMNS, "start", "piece"]
                )

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, 2 << 20):
                yield get_tokenizer().encode(texts[batch_slice])

    chunks_df = docs.mapInArrow(
        split_into_chunks, "rank bigint, variant bigint, start int, piece string"
    )
    # This shuffle both deduplicates rows and spreads each text's chunks across partitions.
    encoded = chunks_df.distinct().select(
        *DOCUMENT_KEY_COLUMNS, "start", encode("piece").alias("ids")
    )
    sorted_leaves = sort_array(collect_list(struct("start", "ids")))
    return encoded.groupBy(*DOCUMENT_KEY_COLUMNS).agg(sorted_leaves.alias("leaves"))


def _encode_or_merge(
    tokenizer: ArrowTokenizer, texts: pa.Array, leaves: pa.ListArray
) -> pa.ListArray:
    """Return the token ids of each text, merging its pre-encoded leaves if it has any."""
    if leaves.null_count == len(leaves):
        return tokenizer.encode(texts)

    def encode_row(text: str, row_leaves: pa.StructArray | None) -> np.ndarray:
        if row_leaves is None:
            return tokenizer.encode_one(text)
        offsets = [*row_leaves.field("start").to_pylist(), len(text)]
        leaf_ids = [ids.values.to_numpy() for ids in row_leaves.field("ids")]
        return merge_leaf_tokens(tokenizer.encode_one, text, offsets, leaf_ids)

    token_ids = [
        encode_row(text.as_py(), row_leaves.values)
        for text, row_leaves in zip(texts, leaves)
    ]
    return pa.array(token_ids, pa.list_(pa.int32()))
