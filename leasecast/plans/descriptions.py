"""Text feature jobs for listing descriptions."""

from pyspark.sql import DataFrame, SparkSession

from leasecast.operators.text import (
    compute_hashed_tfidf,
    compute_term_frequencies,
    compute_tfidf,
)
from leasecast.sources.tables import read_all_listings, read_table

__all__ = ["description_term_counts", "description_tfidf", "hashed_tfidf_vectors"]


def description_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in each training listing's description."""
    return compute_term_frequencies(
        read_table(spark, data_dir, "train_listings", spread=True), "row_id"
    )


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for training and new listings, with IDF from the training set.

    The weight is ``tf * ln((N + 1) / (df + 1))``, where N is the number of training descriptions
    and ``df`` is the number that contain the term.
    """
    listings = read_all_listings(spark, data_dir, spread=True)
    train_df = read_table(spark, data_dir, "train_listings", spread=True)
    return compute_tfidf(listings, train_df, "dataset", "row_id")


def hashed_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse TF-IDF vectors for training descriptions by feature hashing (2^20 buckets)."""
    return compute_hashed_tfidf(
        read_table(spark, data_dir, "train_listings", spread=True)
    )
