"""Term frequencies and TF-IDF weights for listing descriptions.

Terms outnumber listings about 100 to 1, so they are counted within each listing's row and at most
the rare terms are shuffled.
"""

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    log,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
)

from leasecast.functions.text import terms
from leasecast.operators.joins import Lookup, get_broadcast_threshold, join_lookups
from leasecast.runtime import checkpoint

TERM_BUCKETS = 1 << 20

# For a large dictionary, only the most frequent terms up to this byte length are broadcast: as many
# as fit within the session's broadcast threshold at the worst-case row size.
COMMON_TERM_BYTES = 24
COMMON_ROW_BYTES = COMMON_TERM_BYTES + 40


def filter_with_description(listings: DataFrame) -> DataFrame:
    """Return the listings with a non-null description, even if it contains no terms."""
    return listings.filter(col("description").isNotNull())


def _description_terms() -> Column:
    return terms(col("description"))


def compute_term_frequencies(listings: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``(*keep_cols, term, tf)`` by run-length encoding each listing's sorted terms."""
    sorted_terms = col("in_order")
    boundaries = col("edges")
    run_boundaries = F.filter(
        sequence(lit(0), size(sorted_terms)),
        lambda i: ~get(sorted_terms, i - 1).eqNullSafe(get(sorted_terms, i)),
    )
    term_counts = transform(
        array_remove(boundaries, 0),
        lambda end, i: struct(
            sorted_terms[end - 1], (end - boundaries[i]).cast("bigint")
        ),
    )
    return (
        listings.select(*keep_cols, sort_array(_description_terms()).alias("in_order"))
        .withColumn("edges", run_boundaries)
        .select(*keep_cols, inline(term_counts).alias("term", "tf"))
    )


def compute_document_frequencies(listings: DataFrame) -> DataFrame:
    """Return ``(term, df)``, where ``df`` is the number of descriptions containing the term."""
    doc_terms = listings.select(
        explode(array_distinct(_description_terms())).alias("term")
    )
    return doc_terms.groupBy("term").agg(count("*").alias("df"))


def compute_tfidf(listings: DataFrame, train_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``(*keys, term, tf, df, weight)`` per listing and term, with IDF from ``train_df``."""
    dictionary = Lookup.measured(
        checkpoint(compute_document_frequencies(train_df)), ["term"]
    )
    if dictionary.is_small:
        counts = join_lookups(compute_term_frequencies(listings, *keys), dictionary)
    else:
        counts = _join_large_dictionary(listings, dictionary, *keys)
    doc_freq = coalesce("df", lit(0))
    num_docs = train_df.agg(count("description")).scalar()
    weight = col("tf") * log((num_docs + 1) / (doc_freq + 1))
    return counts.select(
        *keys, "term", "tf", doc_freq.alias("df"), weight.alias("weight")
    )


def _join_large_dictionary(
    listings: DataFrame, dictionary: Lookup, *keys: str
) -> DataFrame:
    """Join term counts to their document frequencies, using a broadcast join for common terms.

    Common terms make up most of any text. Tokenising the descriptions a second time for the rare
    terms is cheaper than shuffling all terms.
    """
    max_rows = (
        max(0, get_broadcast_threshold(listings.sparkSession)) // COMMON_ROW_BYTES
    )
    short_terms = dictionary.table.filter(octet_length("term") <= COMMON_TERM_BYTES)
    common_terms = broadcast(short_terms.orderBy(desc("df"), "term").limit(max_rows))
    rare_counts = checkpoint(
        listings.select(*keys, explode(_description_terms()).alias("term"))
        .join(common_terms, "term", "left_anti")
        .groupBy(*keys, "term")
        .agg(count("*").alias("tf"))
    )
    common_counts = compute_term_frequencies(listings, *keys).join(common_terms, "term")
    return common_counts.unionByName(join_lookups(rare_counts, dictionary))


def compute_hashed_tfidf(listings: DataFrame) -> DataFrame:
    """Return sparse TF-IDF vectors as parallel ``buckets``, ``counts`` and ``weights`` arrays.

    Every task receives the IDF of all ``TERM_BUCKETS`` buckets, so the vectors do not need to be
    exploded for a join.
    """
    documents = filter_with_description(listings).select(
        "row_id", _description_terms().alias("terms")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=TERM_BUCKETS
    )
    vectors = hashing_tf.transform(documents)
    if documents.isEmpty():
        vectors = vectors.withColumn("weights", col("counts"))
    else:
        vectors = (
            IDF(inputCol="counts", outputCol="weights").fit(vectors).transform(vectors)
        )
    counts = unwrap_udt("counts")
    weights = unwrap_udt("weights")
    return vectors.select(
        "row_id",
        size("terms").cast("bigint").alias("num_terms"),
        counts["indices"].alias("buckets"),
        counts["values"].cast("array<bigint>").alias("counts"),
        weights["values"].alias("weights"),
    )
