"""Fit the feature artifacts and provide the shared transform from listings to their 35 features."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from leasecast.functions.geo import assign_neighborhood
from leasecast.functions.listing import is_complete, stateless_features
from leasecast.functions.tags import multi_hot_encode, tag_bits
from leasecast.operators.encoders import (
    ENTITIES,
    TrackRecordEncoder,
    count_classes_by_entity,
    lookups_from_counts,
)
from leasecast.operators.neighborhoods import (
    collect_centers,
    clusters_to_df,
    fit_clusters,
)
from leasecast.operators.tags import count_tags, top_tags, collect_vocabulary_tags
from leasecast.runtime import run_concurrently
from leasecast.schema import (
    LENGTH_FEATURES,
    REQUIRED_COLUMNS,
    LENGTH_ONLY_COLUMNS,
    SLOTS,
)


class FeatureArtifacts(NamedTuple):
    """The fitted tables needed to compute a listing's features."""

    vocabulary: DataFrame
    centers: DataFrame
    lookups: DataFrame


def fit_features(
    listings: DataFrame, centers: DataFrame | None = None
) -> FeatureArtifacts:
    """Fit the feature artifacts, reusing the neighborhood ``centers`` if given.

    Each artifact is fitted on every listing that has the values it needs, including incomplete
    listings. The lookups require a ``label``, which is null for unlabelled listings.
    """
    if centers is None:
        centers = clusters_to_df(listings.sparkSession, fit_clusters(listings))
    counts = count_classes_by_entity(listings.filter(col("label").isNotNull()))
    return FeatureArtifacts(
        top_tags(count_tags(listings)), centers, lookups_from_counts(counts)
    )


def select_feature_inputs(listings: DataFrame) -> DataFrame:
    """Select the feature input columns, replacing photos and description with their lengths."""
    lengths = {
        name: stateless_features()[LENGTH_FEATURES[name]]
        for name in LENGTH_ONLY_COLUMNS
    }
    return listings.select("row_id", *REQUIRED_COLUMNS).withColumns(lengths)


class FeatureEncoder:
    """Computes features from loaded artifacts for training and scoring, in batch and streaming."""

    def __init__(self, artifacts: FeatureArtifacts):
        self._tags, self._centers, self._track_records = run_concurrently(
            artifacts.lookups.sparkSession,
            lambda: collect_vocabulary_tags(artifacts.vocabulary),
            lambda: collect_centers(artifacts.centers),
            lambda: TrackRecordEncoder(artifacts.lookups),
        )

    def encode(self, listings: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``(row_id, *extra_cols, <the 35 features>, is_complete)`` for every listing.

        A listing is complete when none of its features is null. Photos and description may be
        given as precomputed lengths.
        """
        length_cols = [
            name for name in LENGTH_ONLY_COLUMNS if dict(listings.dtypes)[name] == "int"
        ]
        has_scores = all(
            self._track_records.fallback_score(e) is not None for e in ENTITIES
        )
        base_features = listings.withColumns(
            {
                **stateless_features(length_cols),
                "neighborhood": assign_neighborhood(self._centers),
                "tag_bits": tag_bits(col("features"), self._tags),
                "is_complete": is_complete() & lit(has_scores),
            }
        )
        # Keep the 20 tag flags packed in one integer until after the lookup joins, which may shuffle.
        tag_flags = multi_hot_encode(col("tag_bits"))
        features = self._track_records.attach(base_features).withColumns(tag_flags)
        return features.select("row_id", *extra_cols, *SLOTS, "is_complete")

    def encode_complete(self, listings: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``(row_id, *extra_cols, <the 35 features>)`` for complete listings only."""
        return (
            self.encode(listings, *extra_cols).filter("is_complete").drop("is_complete")
        )


def apply_features(
    artifacts: FeatureArtifacts, listings: DataFrame, *extra_cols: str
) -> DataFrame:
    """Encode the complete listings with a single-use ``FeatureEncoder``."""
    return FeatureEncoder(artifacts).encode_complete(listings, *extra_cols)


def assemble_vector(features: DataFrame) -> DataFrame:
    """Add ``slots``, the 35 feature columns as one array of doubles."""
    return features.withColumn(
        "slots", expr(f"array({', '.join(SLOTS)})").cast("array<double>")
    )
