"""Detect and remove corpus passages that also appear in a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    flatten,
    least,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from leasecast.llm.expressions import ascii_lower, text_or_empty, remove_at_indices
from leasecast.llm.joins import (
    DOCUMENT_KEY_COLUMNS,
    MAX_BROADCAST_HASHES,
    attach,
    document_key,
    select_with_document_key,
)
from leasecast.llm.tables import materialize, scratch_workspace

WINDOW_WORDS = 10

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Annotate documents with their overlap with a benchmark of ``item_id`` and ``text`` rows.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter,
    with A-Z lowercased. A document word is a hit if it falls within a matching window. Adds
    ``n_words``, ``hit_words`` (sorted hit positions), ``item_ids`` (distinct and sorted),
    ``contaminated``, and ``kept_text`` (the text without hit words and their trailing separators).

    Null and empty texts have no words and are left unchanged. Items with a null ID produce hits but
    are omitted from ``item_ids``. Window hashes are broadcast to prefilter the corpus; above
    ``max_broadcast_hashes``, all corpus windows are shuffled instead, with the same result.
    """
    with scratch_workspace(docs.sparkSession) as store:
        windows = store(_benchmark_windows(benchmark, window_words))
        matches = materialize(
            _verify_candidates(
                _find_candidate_windows(docs, windows, max_broadcast_hashes), windows
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        text = col("text")
        is_contaminated = size(result.hit_words) > 0
        cleaned_text = _remove_words(text, result.hit_words)
        return {
            "n_words": result.n_words.cast("bigint"),
            "hit_words": result.hit_words,
            "item_ids": result.item_ids,
            "contaminated": is_contaminated,
            "kept_text": when(is_contaminated, cleaned_text).otherwise(text),
        }

    return attach(docs, document_key(), matches, build_output_columns)


def _words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(f"[^{_SEPARATORS}]+"), 0
    )


def _window_slice() -> Column:
    return F.slice("words", col("start") + 1, col("length"))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows with their word count and hash."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        size("words") > 0
    )
    return (
        items.withColumn("length", least(size("words"), lit(window_words)))
        .withColumn("start", explode(sequence(lit(0), size("words") - col("length"))))
        .select(
            "item_id",
            "length",
            xxhash64(_window_slice()).alias("hash"),
            array_join(_window_slice(), " ").alias("window"),
        )
        .distinct()
    )


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, max_broadcast_hashes: int
) -> DataFrame:
    """Return candidate corpus windows with their text, prefiltered by hash if small enough to broadcast.

    Every document also keeps a row at position 0, so its words are counted in the same pass.
    """
    lengths, n_windows = windows.agg(collect_set("length"), count("*")).first()
    corpus_windows = (
        select_with_document_key(docs, words=_words())
        .select("*", posexplode_outer("words").alias("start", "word"))
        .withColumn("length", explode_outer(lit(lengths).cast("array<int>")))
    )
    is_candidate = col("start") + col("length") <= size("words")
    if n_windows <= max_broadcast_hashes:
        hashes = broadcast(windows.select("hash").distinct())
        corpus_windows = corpus_windows.join(
            hashes, xxhash64(_window_slice()) == col("hash"), "left"
        )
        is_candidate &= col("hash").isNotNull()
    return corpus_windows.filter(is_candidate | (zeroifnull("start") == 0)).select(
        *DOCUMENT_KEY_COLUMNS,
        size("words").alias("n_words"),
        "start",
        when(is_candidate, array_join(_window_slice(), " ")).alias("window"),
    )


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Match candidates to windows by exact text and collect hit positions and item IDs per document."""
    # Give word-count-only rows a join key that never matches; null keys would skew into one task.
    join_key = coalesce("window", concat_ws("#", *DOCUMENT_KEY_COLUMNS))
    joined = candidates.withColumn("window", join_key).join(windows, "window", "left")
    hit_ranges = collect_set(sequence("start", col("start") + col("length") - 1))
    return joined.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.max("n_words").alias("n_words"),
        sort_array(array_distinct(flatten(hit_ranges))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _remove_words(text: Column, indices: Column) -> Column:
    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    return concat(leading_separators, array_join(remove_at_indices(words, indices), ""))
