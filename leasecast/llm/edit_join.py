"""Find lines within a small edit distance of an earlier line, using segment partitioning.

Each line is indexed by ``max_edits + 1`` segments, at least one of which must survive the edits
intact. Lines of equal or greater length probe the index with the substrings that could match that
segment, given both lengths (Pass-Join; Li, Deng, Wang and Feng, 2011). Lines that share a key form
a block, identified by the ``cell`` column.

Templated text can make a block arbitrarily large. Oversized blocks are never compared pairwise:
the text their lines share is stripped and the remainders are partitioned again, until the block is
small or its lines differ in so few positions that all are near duplicates of the first.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_position,
    bit_count,
    call_function,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from leasecast.functions.common import explode_records
from leasecast.llm.edit_distance import (
    banded_edit_distance,
    encode_code_points,
    slice_code_points,
)
from leasecast.llm.expressions import bind_once
from leasecast.llm.tables import Materializer

# Comparing a probe with this many signatures costs about as much as partitioning it again.
MAX_BLOCK_LINES = 1024


def find_near_duplicate_lines(
    lines: DataFrame,
    max_edits: int,
    store: Materializer,
    max_block_lines: int = MAX_BLOCK_LINES,
    min_chars: int = 0,
) -> DataFrame:
    """Return the ``place`` of every line within ``max_edits`` of a line with a smaller ``place``.

    ``lines`` must be materialized and hold distinct ``line`` strings, each with a unique ``place``.
    A pair only matches if its longer line has at least ``min_chars`` characters.
    """
    rounds = _partition_into_blocks(lines, max_edits, max_block_lines, store)
    texts = store(rounds[0].select("place", "line").distinct())
    final_blocks = (members.filter("NOT crowded").drop("line") for members in rounds)
    probes, index = _split_probe_and_index(
        reduce(DataFrame.unionByName, final_blocks), max_edits, store
    )
    candidates = _find_candidate_pairs(probes, index, max_edits)

    # One earlier match is enough, so verify the other candidates only if the most similar one fails.
    most_similar = F.min(struct("unlikeness", "earlier")).earlier.alias("earlier")
    best_pairs = candidates.groupBy("place").agg(most_similar)
    first_pass = store(_verify_pairs(best_pairs, texts, max_edits, min_chars))
    failed = first_pass.filter("NOT is_near").select(
        "place", col("earlier").alias("tried")
    )
    remaining_pairs = (
        candidates.join(failed, "place")
        .filter("earlier != tried")
        .select("place", "earlier")
    )
    checked_pairs = first_pass.unionByName(
        _verify_pairs(remaining_pairs.distinct(), texts, max_edits, min_chars)
    )
    return checked_pairs.filter("is_near").select("place").distinct()


def build_probe_plan(max_edits: int) -> list[dict[str, int]]:
    """List the segments and shifts to probe for each length difference (``surplus``).

    Some intact segment i has at most i edits before it and ``max_edits - i`` after it.
    """
    return [
        {"surplus": length_diff, "segment": segment, "shift": shift}
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _partition_into_blocks(
    lines: DataFrame, max_edits: int, max_block_lines: int, store: Materializer
) -> list[DataFrame]:
    """Return the members of blocks with more than one line, as one DataFrame per partitioning round.

    An entry is the remainder of a line within one block. Every entry probes the index, and those
    flagged ``indexed`` are also added to it.
    """
    entries = lines.select(
        xxhash64("place").alias("entry"),
        lit(0).cast("bigint").alias("parent"),
        lit(True).alias("indexed"),
        col("line").alias("rest"),
        "place",
        "line",
    )
    rounds = []
    while True:
        matches = store(
            _match_probes(_generate_probes(entries, max_edits), max_block_lines, store)
        )
        rounds.append(store(_build_block_members(entries, matches, max_edits)))
        oversized_blocks = rounds[-1].filter("crowded")
        if oversized_blocks.isEmpty():
            return rounds
        entries = store(_strip_common_affixes(oversized_blocks, store))


def _segment_bounds(max_edits: int) -> tuple[Column, Column]:
    """Return the 0-based start and the length of the substring selected by a probe plan step."""
    indexed_chars = col("chars") - col("surplus")

    def boundary(segment: Column) -> Column:
        return floor(indexed_chars.cast("bigint") * segment / (max_edits + 1)).cast(
            "int"
        )

    start = boundary(col("segment"))
    return start + col("shift"), boundary(col("segment") + 1) - start


def _generate_probes(entries: DataFrame, max_edits: int) -> DataFrame:
    """Generate the block keys that each entry probes, including those of its own segments."""
    steps = [
        step | {"step": step_index}
        for step_index, step in enumerate(build_probe_plan(max_edits))
    ]
    start, length = _segment_bounds(max_edits)
    indexed_chars = col("chars") - col("surplus")
    block_key = xxhash64(
        "parent", indexed_chars, "segment", substring("rest", start + 1, length)
    )
    is_own_segment = col("indexed") & (col("surplus") == 0) & (col("shift") == 0)
    return (
        entries.withColumn("chars", F.length("rest"))
        .select("*", explode_records(steps))
        .filter((indexed_chars >= 0) & (start >= 0) & (start + length <= col("chars")))
        .select(
            block_key.alias("cell"), "entry", "step", is_own_segment.alias("indexed")
        )
    )


def _match_probes(
    probes: DataFrame, max_block_lines: int, store: Materializer
) -> DataFrame:
    """Return the probes that match another entry in the index, along with the entries they match."""
    index = store(
        probes.filter("indexed")
        .groupBy("cell")
        .agg(
            count("*").alias("size"),
            F.min("entry").alias("first_entry"),
            F.min("step").alias("own_step"),
        )
    )
    is_shared = col("size") > 1
    matched = probes.join(index, "cell").filter(
        is_shared | (col("entry") != col("first_entry"))
    )
    both_sides = explode_records(
        [
            {"entry": col("entry"), "step": col("step"), "indexed": col("indexed")},
            {"entry": col("first_entry"), "step": col("own_step"), "indexed": True},
        ]
    )
    is_oversized = (col("size") > max_block_lines).alias("too_large")
    return matched.select("cell", is_oversized, both_sides).distinct()


def _build_block_members(
    entries: DataFrame, matches: DataFrame, max_edits: int
) -> DataFrame:
    """Remove the matched segment from each matched entry and compute signatures of the remainder."""
    plan = build_probe_plan(max_edits)
    step_columns = {
        name: lit([step[name] for step in plan])[col("step")] for name in plan[0]
    }
    start, length = _segment_bounds(max_edits)
    remainder = concat(left("rest", start), substr("rest", start + length + 1))
    # A remainder of at most max_edits characters is too short to split into selective segments.
    is_splittable = col("chars") - col("surplus") - length > max_edits
    return (
        entries.drop("indexed", "parent")
        .join(matches, "entry")
        .withColumns({"chars": F.length("rest"), **step_columns})
        .withColumns({"rest": remainder, "crowded": col("too_large") & is_splittable})
        .withColumns({"letters": _parity_signature(1), "pairs": _parity_signature(2)})
        .drop("entry", "step", *step_columns)
    )


def _parity_signature(ngram_size: int) -> Column:
    """Hash the remainder's character n-grams into a 64-bit signature of their count parities."""

    def compute_signature(code_points: Column) -> Column:
        def toggle_bit(signature: Column, position: Column) -> Column:
            ngram_hash = F.hash(slice_code_points(code_points, position, ngram_size))
            return signature.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("bigint"), ngram_hash)
            )

        return aggregate(
            sequence(lit(0), F.length("rest")), lit(0).cast("bigint"), toggle_bit
        )

    return when(
        ~col("crowded"), bind_once(encode_code_points(col("rest")), compute_signature)
    )


def _strip_common_affixes(
    oversized_blocks: DataFrame, store: Materializer
) -> DataFrame:
    """Build the next round's entries by stripping each block's common prefix and suffix."""

    def common_prefix_length(text: Column) -> Column:
        # A prefix shared by the lexicographic min and max is shared by every string between them.
        min_text = split(F.min(text), "")
        max_text = split(F.max(text), "")
        char_matches = array_append(
            zip_with(min_text, max_text, lambda a, b: a.eqNullSafe(b)), False
        )
        return least(
            array_position(char_matches, False).cast("int") - 1, F.min(F.length(text))
        )

    affixes = oversized_blocks.groupBy("cell").agg(
        common_prefix_length(col("rest")).alias("prefix"),
        common_prefix_length(reverse("rest")).alias("suffix"),
        F.min(F.length("rest")).alias("shortest"),
    )
    affix_length = least(col("prefix") + col("suffix"), "shortest")
    remainder = substring("rest", col("prefix") + 1, F.length("rest") - affix_length)
    return (
        oversized_blocks.join(store(affixes), "cell")
        .groupBy(col("cell").alias("parent"), "place", remainder.alias("rest"))
        .agg(F.max("indexed").alias("indexed"))
        .withColumn("entry", xxhash64("parent", "place", "rest"))
    )


def _split_probe_and_index(
    members: DataFrame, max_edits: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and index sides of the join, subdividing blocks that are still oversized.

    The indexed lines of such a block differ in at most ``max_edits`` positions (e.g. short names in
    a large alphabet), so each only needs comparing with the first. A line whose remainder is longer
    than ``max_edits`` only needs comparing with lines whose remainder shares a character with it.
    """
    oversized_blocks = members.filter("too_large")
    is_indexed = col("indexed")
    if oversized_blocks.isEmpty():
        return members, members.filter(is_indexed)
    first_lines = store(
        oversized_blocks.filter(is_indexed)
        .groupBy("cell")
        .agg(F.min("place").alias("first"))
    )

    def split_blocks(subkeys: Column) -> DataFrame:
        sub_blocks = oversized_blocks.join(first_lines, "cell").withColumn(
            "part", explode(subkeys)
        )
        sub_blocks = sub_blocks.withColumn("cell", xxhash64("cell", "part")).drop(
            "first", "part"
        )
        return members.filter("NOT too_large").unionByName(sub_blocks)

    first_line_key = lit(["first"])
    all_lines_key = lit(["everyone"])
    char_keys = array_distinct(regexp_extract_all("rest", lit("(?s)."), 0))
    probe_keys = when(is_indexed, first_line_key).when(
        F.length("rest") > max_edits, char_keys
    )
    index_keys = when(
        col("place") == col("first"), concat(first_line_key, all_lines_key)
    ).otherwise(all_lines_key)
    index = split_blocks(concat(index_keys, char_keys)).filter(is_indexed)
    return split_blocks(probe_keys.otherwise(all_lines_key)), index


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, max_edits: int
) -> DataFrame:
    """Return the (``place``, ``earlier``) pairs within each block that pass the signature filter.

    A substitution changes up to two unigram and four bigram counts; an insertion or deletion
    changes one fewer of each.
    """
    probe, other = col("probe"), col("other")
    member = struct("place", "chars", "letters", "pairs")
    probes = probes.select("cell", member.alias("probe"))
    index = index.select("cell", member.alias("other"))
    length_diff = probe.chars - other.chars
    unigram_distance = bit_count(probe.letters.bitwiseXOR(other.letters)) + length_diff
    bigram_distance = bit_count(probe.pairs.bitwiseXOR(other.pairs)) + length_diff
    return (
        probes.join(index, "cell")
        .filter(
            (unigram_distance <= 2 * max_edits) & (bigram_distance <= 4 * max_edits)
        )
        .filter((length_diff > 0) | (probe.place > other.place))
        .select(
            greatest(probe.place, other.place).alias("place"),
            least(probe.place, other.place).alias("earlier"),
            (unigram_distance + bigram_distance).alias("unlikeness"),
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Add ``is_near`` to each candidate pair, based on the edit distance of the full lines."""
    joined = pairs.join(texts.toDF("earlier", "earlier_line"), "earlier").join(
        texts, "place"
    )
    distance = banded_edit_distance(col("line"), col("earlier_line"), max_edits)
    meets_min_length = greatest(F.length("line"), F.length("earlier_line")) >= min_chars
    return joined.select(
        "place", "earlier", (meets_min_length & distance.isNotNull()).alias("is_near")
    )
