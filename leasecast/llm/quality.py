"""Quality filters: per-document text metrics and per-host boilerplate line removal."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    least,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    xxhash64,
)

from leasecast.llm.batches import (
    flatten_bytes,
    offsets_to_segment_ids,
    segment_sums,
    slice_by_bytes,
    split_words,
)
from leasecast.llm.expressions import array_or_empty, remove_at_indices
from leasecast.llm.joins import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    document_key,
    select_with_document_key,
)
from leasecast.llm.tables import Materializer, materialize, scratch_workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A line may appear in this many documents no matter how few documents its host has.
MIN_DOCUMENT_LIMIT = 2


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` and ``base_failed``, which flags short or repetitive texts.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    occurrences of ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in any trigram that occurs more than once. A null or empty
    ``text`` gets 0 for every metric and fails.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in METRIC_COLUMNS))
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts):
                yield _compute_metrics(texts[batch_slice].fill_null(""))

    metrics = compute_metrics("text")
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    metrics_df = docs.withColumns({name: metrics[name] for name in METRIC_COLUMNS})
    return metrics_df.withColumn("base_failed", failed)


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_documents: int = 20,
    max_host_share: float = 0.05,
    max_removed_share: float = 0.5,
) -> DataFrame:
    """Remove each host's boilerplate, adding ``kept_text``, ``n_frequent_lines`` and ``depleted``.

    A line is removed from all of a host's documents if it appears in more than ``max_documents`` of
    them, or in more than two and more than ``max_host_share`` of them. Lines are compared by their
    lowercased letters, or verbatim if they have none; blank lines are preserved. Duplicate texts
    count once, so a mirrored article is not mistaken for boilerplate. A document is flagged as
    ``depleted`` if more than ``max_removed_share`` of its characters are removed.

    Rows with a null ``host_col`` count as one host. Null and empty texts are left unchanged and are
    not flagged.
    """
    host_hash = xxhash64(col(host_col))
    with scratch_workspace(docs.sparkSession) as store:
        lines_df = store(
            _hash_lines(
                select_with_document_key(docs, host=host_hash, text=col("text"))
            )
        )
        frequent_df = store(
            _find_frequent_lines(lines_df, max_documents, max_host_share, store)
        )
        removals_df = materialize(
            lines_df.join(frequent_df, ["host", "line_hash"], "left_semi")
            .groupBy(*DOCUMENT_KEY_COLUMNS, "host", "text_chars")
            .agg(collect_set(struct("line_no", "line_chars")).alias("lines"))
        )

    def build_columns(matched: Column) -> dict[str, Column]:
        line_nos = array_or_empty(matched.lines.line_no)
        removed_chars = aggregate(
            matched.lines.line_chars, lit(0), lambda acc, x: acc + x
        )
        return {
            "kept_text": array_join(
                remove_at_indices(split("text", "\n"), line_nos), "\n"
            ),
            "n_frequent_lines": size(line_nos).cast("bigint"),
            "depleted": coalesce(
                removed_chars > max_removed_share * matched.text_chars, lit(False)
            ),
        }

    return attach(
        docs, document_key() | {"host": host_hash}, removals_df, build_columns
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its line number, length and normalized-text hash."""
    line = col("line")
    letters = regexp_replace(lower(line), r"[^\p{L}\p{M}]+", "")
    return (
        docs.withColumn("text_chars", length("text"))
        .select("*", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(line.rlike(r"\S"))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "host",
            "text_chars",
            "line_no",
            length(line).alias("line_chars"),
            xxhash64(coalesce(nullif(letters, lit("")), line)).alias("line_hash"),
        )
    )


def _find_frequent_lines(
    lines_df: DataFrame, max_documents: int, max_host_share: float, store: Materializer
) -> DataFrame:
    """Return the host and hash of each line that exceeds a document frequency threshold.

    Counting distinct texts spreads the rows of a hot line across partitions.
    """
    n_texts = count_distinct("variant")
    host_counts_df = store(lines_df.groupBy("host").agg(n_texts.alias("host_texts")))
    line_counts_df = lines_df.groupBy("host", "line_hash").agg(
        n_texts.alias("line_texts")
    )
    repeated_df = line_counts_df.filter(
        col("line_texts") > min(MIN_DOCUMENT_LIMIT, max_documents)
    )
    threshold = least(lit(max_documents), max_host_share * col("host_texts"))
    frequent_df = repeated_df.join(host_counts_df, "host").filter(
        col("line_texts") > threshold
    )
    return frequent_df.select("host", "line_hash")


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    words = split_words(lines.flatten())
    word_offsets = words.offsets[line_offsets]
    vocab_bytes, byte_offsets = flatten_bytes(words.vocabulary)
    symbol_counts = segment_sums(np.isin(vocab_bytes, list(SYMBOLS)), byte_offsets)

    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        _factorize_pairs(offsets_to_segment_ids(line_offsets), line_ids),
        return_index=True,
    )
    is_duplicate = np.diff(words.offsets) > 0
    is_duplicate[first_indices] = False

    metrics = [
        np.diff(word_offsets),
        segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], word_offsets
        ),
        segment_sums(symbol_counts[words.ids], word_offsets),
        segment_sums(is_duplicate, line_offsets),
        segment_sums(
            _is_in_repeated_trigram(words.ids, offsets_to_segment_ids(word_offsets)),
            word_offsets,
        ),
    ]
    return pa.StructArray.from_arrays(metrics, METRIC_COLUMNS)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct pair from two arrays of 32-bit integers."""
    pairs = first.astype(np.int64) << 32 | second
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _is_in_repeated_trigram(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that are part of a trigram repeated within the same text."""
    # With word ids scoped to each text, a trigram that spans two texts can occur only once.
    scoped_ids = _factorize_pairs(text_indices, word_ids)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(scoped_ids[:-2], scoped_ids[1:-1]), scoped_ids[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(3):
        is_covered[starts + offset] = True
    return is_covered
