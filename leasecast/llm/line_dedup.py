"""Deduplicate lines across a corpus, by exact match and by edit distance."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_list,
    collect_set,
    concat,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from leasecast.llm.edit_join import MAX_BLOCK_LINES, find_near_duplicate_lines
from leasecast.llm.expressions import bind_once, array_or_empty, array_indices
from leasecast.llm.joins import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    document_key,
    select_with_document_key,
)
from leasecast.llm.tables import materialize, scratch_workspace


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars_for_max_edits: int = 30,
    max_block_lines: int = MAX_BLOCK_LINES,
) -> DataFrame:
    """Add ``kept_text``, ``n_lines``, ``n_exact_lines`` and ``n_near_lines`` to documents.

    Texts are split on ``\\n``. Lines are compared with surrounding whitespace trimmed, and ordered
    by ``document_key`` and then by line number. A line is removed as an exact duplicate if it
    equals an earlier line, or else as a near duplicate if it is within the allowed Levenshtein
    distance of an earlier line, even one that is itself removed. The allowed distance is
    ``max_edits`` if the longer line has at least ``min_chars_for_max_edits`` characters. Shorter
    lines can be similar by chance, so their limit is scaled down proportionally and rounded down.
    Blank lines are preserved as formatting.

    Duplicate rows count as one document and get the same result. A null text has no lines and stays
    null; an empty text is one empty line. ``max_block_lines`` only affects how work is partitioned.
    """
    with scratch_workspace(docs.sparkSession) as store:
        distinct_lines_df = store(_first_occurrences(docs))
        flags_df = distinct_lines_df.select("place.*", lit(False).alias("is_near"))
        remaining_df = distinct_lines_df
        for edits in range(max_edits, 0, -1):
            min_chars = math.ceil(min_chars_for_max_edits * edits / max_edits)
            candidates_df = remaining_df.filter(col("chars") >= min_chars - edits)
            if not candidates_df.isEmpty():
                near_df = find_near_duplicate_lines(
                    candidates_df, edits, store, max_block_lines, min_chars
                )
                flags_df = flags_df.unionByName(
                    near_df.select("place.*", lit(True).alias("is_near"))
                )
            remaining_df = distinct_lines_df.filter(col("chars") < min_chars)
        line_nos_df = materialize(
            flags_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                collect_list(when(~col("is_near"), col("line_no"))).alias("firsts"),
                collect_set(when(col("is_near"), col("line_no"))).alias("near"),
            )
        )

    def build_columns(matched: Column) -> dict[str, Column]:
        first_nos = array_or_empty(matched.firsts)
        near_nos = array_or_empty(matched.near)
        lines = array_or_empty(split("text", "\n"))
        blank_nos = bind_once(
            lines, lambda arr: F.filter(array_indices(arr), lambda i: _is_blank(arr[i]))
        )
        kept_nos = sort_array(concat(blank_nos, array_except(first_nos, near_nos)))
        kept_lines = bind_once(lines, lambda arr: transform(kept_nos, lambda i: arr[i]))
        return {
            "kept_text": when(col("text").isNotNull(), array_join(kept_lines, "\n")),
            "n_lines": size(lines).cast("bigint"),
            "n_exact_lines": (size(lines) - size(blank_nos) - size(first_nos)).cast(
                "bigint"
            ),
            "n_near_lines": size(near_nos).cast("bigint"),
        }

    return attach(docs, document_key(), line_nos_df, build_columns)


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r"))


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with its first position. Duplicates combine map-side."""
    lines_df = select_with_document_key(docs, text=col("text")).select(
        *DOCUMENT_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return (
        lines_df.filter(~_is_blank(col("line")))
        .groupBy(_trim_whitespace(col("line")).alias("line"))
        .agg(F.min(struct(*DOCUMENT_KEY_COLUMNS, "line_no")).alias("place"))
        .withColumn("chars", length("line"))
    )
