"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Each set is sorted rarest token first, and sets are joined on their prefix tokens with the length,
positional and suffix filters of PPJoin+ (Xiao, Wang, Lin and Yu, 2008). A group of n near duplicates
has n² links, but n - 1 are enough to connect it. The sets sharing a token are therefore first
compared with a single leader, and only pairs still in different components go through the full
join. Links within each component are counted afterwards by ``link_counts``.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from leasecast.llm.components import connected_components
from leasecast.llm.corpus_counts import map_with_counts
from leasecast.llm.joins import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_RANK,
    attach,
    document_key,
    select_with_document_key,
    with_group_minima,
)
from leasecast.llm.link_counts import count_linked_documents
from leasecast.llm.shingles import (
    PROFILE_SCHEMA,
    has_min_overlap,
    build_profiles,
    shingle_sets,
)
from leasecast.llm.tables import Materializer, materialize, scratch_workspace
from leasecast.runtime import create_local_df

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75

# Keep trying new leaders while the full join would compare each posting with more outliers than this.
MAX_OUTLIERS_PER_POSTING = 32


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    with_links: bool = True,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``is_representative`` and ``n_links`` to documents.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its
    distinct shingles of ``shingle_words`` words, or one shingle of all its words if it has fewer.
    Two documents are linked if their Jaccard similarity is at least ``min_percent`` percent;
    shingles are compared by 56-bit hash. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and the representative is its first document in ``document_key`` order.
    ``n_links`` counts the other documents directly linked to a document, including exact duplicates.
    Pass ``with_links=False`` to omit that column when only the groups are needed.

    Null texts and texts without words have an empty set and no links. Duplicate rows count as one
    document and get the same result. ``component_id`` is null if no document in the component has
    an ID.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words positive"
        )
    with scratch_workspace(docs.sparkSession) as store:
        profiles = store(
            map_with_counts(
                select_with_document_key(docs, text=col("text")),
                lambda texts: np.concatenate(shingle_sets(texts, shingle_words)),
                lambda batch, lookup_counts: build_profiles(
                    batch, lookup_counts, shingle_words, min_percent
                ),
                PROFILE_SCHEMA,
            )
        )
        sets = store(_deduplicate_sets(profiles))
        labelled_sets = _with_components(
            sets, _find_components(sets, min_percent, store)
        )
        set_results = _component_representatives(labelled_sets)
        if with_links:
            set_results = set_results.join(
                _count_links(profiles, labelled_sets, min_percent, store), "set_id"
            )
        members = profiles.filter("set_id IS NOT NULL").join(
            store(set_results), "set_id"
        )
        singleton_defaults = {"first": struct(*DOCUMENT_KEY_COLUMNS), "n_links": lit(0)}
        singletons = profiles.filter("set_id IS NULL").withColumns(singleton_defaults)
        is_representative = col("first") == struct(*DOCUMENT_KEY_COLUMNS)
        link_columns = ["n_links"] if with_links else []
        columns = [
            *DOCUMENT_KEY_COLUMNS,
            "size",
            "first",
            is_representative.alias("leads"),
            *link_columns,
        ]
        groups = materialize(
            members.select(columns).unionByName(singletons.select(columns))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        representative_id = nullif(result["first"]["rank"], lit(NULL_ID_RANK))
        return {
            "n_shingles": result["size"],
            "component_id": least(representative_id, col("doc_id").cast("bigint")),
            "is_representative": result.leads,
            **{name: result[name] for name in link_columns},
        }

    return attach(docs, document_key(), groups, build_output_columns)


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set with a ``node`` ID. Materialize the result to keep IDs stable."""
    sets = (
        profiles.filter("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("document"),
            *(first(name).alias(name) for name in ("size", "prefix", "tokens")),
        )
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _component_representatives(labelled_sets: DataFrame) -> DataFrame:
    """Map each set to the first document of its component."""
    sets = labelled_sets.select("node", "set_id", "document", "component")
    representatives = with_group_minima(
        sets, "component", "node", first=col("document")
    )
    return representatives.select("set_id", "first")


def _count_links(
    profiles: DataFrame, labelled_sets: DataFrame, min_percent: int, store: Materializer
) -> DataFrame:
    """Count each set's links per document: other documents with that set plus those of linked sets."""
    distinct_docs = (
        profiles.filter("set_id IS NOT NULL")
        .select("set_id", *DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    copy_counts = distinct_docs.groupBy("set_id").agg(count("*").alias("copies"))
    sets = store(labelled_sets.drop("prefix", "document").join(copy_counts, "set_id"))
    link_counts = sets.join(
        count_linked_documents(sets, min_percent, store), "set_id", "left"
    )
    return link_counts.select(
        "set_id", (col("copies") - 1 + zeroifnull("linked")).alias("n_links")
    )


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _find_components(
    sets: DataFrame, min_percent: int, store: Materializer
) -> DataFrame:
    """Map each linked node to the root of its connected component."""
    roots = create_local_df(sets.sparkSession, [], "node bigint, root bigint")
    seen_pairs = create_local_df(sets.sparkSession, [], "low bigint, high bigint")

    def verify_and_merge(candidates: DataFrame) -> bool:
        nonlocal roots, seen_pairs
        new_pairs = candidates.join(seen_pairs, ["low", "high"], "left_anti")
        checked_pairs = store(_verify_pairs(new_pairs, sets, min_percent))
        seen_pairs = seen_pairs.union(checked_pairs.select("low", "high"))
        links = checked_pairs.filter("is_link").select("high", "low")
        if links.isEmpty():
            return False
        roots = connected_components(roots.union(links), store)
        return True

    postings = _build_prefix_postings(sets, min_percent)
    while True:
        leader_pairs = store(_pair_with_leaders(postings, store))
        has_merged = verify_and_merge(
            _filter_candidate_pairs(leader_pairs.filter("component != other.component"))
        )
        postings = store(
            _with_components(leader_pairs.drop("other", "component"), roots)
        )
        group_stats = store(_groups(postings))
        if (
            not has_merged
            or _outliers_per_posting(group_stats) <= MAX_OUTLIERS_PER_POSTING
        ):
            break
    verify_and_merge(_cross_component_pairs(postings, group_stats))
    return roots


def _build_prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Build one posting per set and prefix token, with its size bound ``reach``.

    If this is the first token that two sets share, their overlap is at most the number of tokens
    from this position on. ``reach`` is the largest size of the other set for which that overlap
    would meet the threshold.
    """
    size = col("size")
    min_overlap = ceil(min_percent * size / 100)
    remaining_tokens = min_overlap + F.size("prefix") - 1 - col("position")
    max_other_size = floor((100 + min_percent) * remaining_tokens / min_percent) - size
    tokens = sets.select(
        "node", size, "prefix", posexplode("prefix").alias("position", "token")
    )
    return tokens.select(
        "token",
        "node",
        size,
        max_other_size.alias("reach"),
        col("node").alias("component"),
    )


def _posting_struct() -> Column:
    return struct("node", "size", "reach", "component")


def _passes_positional_filter(other: Column) -> Column:
    """Check the positional filter, which equals the length filter at the first token and then tightens."""
    return (col("size") <= other.reach) & (other["size"] <= col("reach"))


def _filter_candidate_pairs(posting_pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``node`` and ``other.node`` that pass the positional filter."""
    other = col("other")
    endpoints = least("node", other.node).alias("low"), greatest(
        "node", other.node
    ).alias("high")
    return (
        posting_pairs.filter(_passes_positional_filter(other))
        .select(*endpoints)
        .distinct()
    )


def _pair_with_leaders(postings: DataFrame, store: Materializer) -> DataFrame:
    """Pair each posting with its token's leader as ``other``, for tokens spanning several components.

    The leader is the set with the smallest share of its tokens before this one, usually the closest
    to the original document. It is paired with all other postings here, so its own is dropped.
    """
    sort_key = struct(
        (col("size") / col("reach")).alias("ratio"), _posting_struct().alias("posting")
    )
    token_stats = postings.groupBy("token").agg(
        F.min(sort_key).alias("best"),
        (F.min("component") != F.max("component")).alias("is_split"),
    )
    # A token with no indexed posting cannot produce a pair that passes the filter.
    leaders = token_stats.filter("is_split AND best.ratio <= 1")
    leaders = store(leaders.select("token", col("best.posting").alias("other")))
    return postings.join(leaders, "token").filter("node != other.node")


def _is_indexed() -> Column:
    """Check whether a posting can belong to the smaller set of a pair, i.e. ``size <= reach``."""
    return col("size") <= col("reach")


def _groups(postings: DataFrame) -> DataFrame:
    """Count postings by token and component, with the min size and max reach of the indexed ones."""
    return postings.groupBy("token", "component").agg(
        count("*").alias("members"),
        count_if(_is_indexed()).alias("indexed"),
        F.min(when(_is_indexed(), col("size"))).alias("size"),
        F.max(when(_is_indexed(), col("reach"))).alias("reach"),
    )


def _outliers_per_posting(group_stats: DataFrame) -> float:
    """Return the mean number of sets indexed under a posting's token outside its largest component."""
    n_outliers = (F.sum("indexed") - F.max("indexed")).cast("double").alias("strays")
    token_stats = group_stats.groupBy("token").agg(
        n_outliers, F.sum("members").alias("members")
    )
    return (
        token_stats.selectExpr("sum(strays * members) / sum(members)").first()[0] or 0
    )


def _cross_component_pairs(postings: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Return all remaining candidates, pruning on each component's bounds before joining its members."""
    target = col("component").alias("target")
    summaries = group_stats.filter("indexed > 0").select(
        "token", target, struct("size", "reach").alias("summary")
    )
    members = postings.filter(_is_indexed()).select(
        "token", target, _posting_struct().alias("other")
    )
    summary = col("summary")
    probes = postings.join(summaries, "token").filter(
        (col("component") != col("target"))
        & (summary["size"] <= col("size"))
        & _passes_positional_filter(summary)
    )
    return _filter_candidate_pairs(
        probes.join(members, ["token", "target"]).filter("other.size <= size")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Add ``is_link`` to each node pair, indicating whether it meets the Jaccard threshold."""

    def select_side(side: str) -> DataFrame:
        return sets.select("node", "size", "tokens").toDF(
            side, f"{side}_size", f"{side}_tokens"
        )

    min_overlap = ceil(
        min_percent * (col("low_size") + col("high_size")) / (100 + min_percent)
    )
    is_link = arrow_udf(has_min_overlap, "boolean")(
        "low_tokens", "high_tokens", min_overlap
    )
    joined = pairs.join(select_side("low"), "low").join(select_side("high"), "high")
    return joined.select("low", "high", is_link.alias("is_link"))
