"""DuckDB SQL equivalents of the feature jobs."""

from leasecast.plans.common_sql import (
    ALL_LISTINGS,
    IS_COMPLETE,
    LABEL,
    ROOMS,
    ROW_FEATURES,
)
from leasecast.plans.ingest_sql import LOAD_LISTINGS_TABLE
from leasecast.plans.neighborhoods_sql import with_neighborhood
from leasecast.plans.tags_sql import TAG_VOCABULARY, vocabulary_sql, with_tag_flags_sql
from leasecast.plans.track_records_sql import (
    LEARNED_LOOKUPS,
    READ_SAVED_LOOKUPS,
    lookups_sql,
    with_track_records,
)

FEATURES = f"""
    neighborhood, manager_code, created_month, created_day, created_hour, bathrooms, bedrooms,
    {", ".join(f"tag_{n:02d}" for n in range(20))},
    num_tags, price, price_per_room, description_length, num_photos, listing_id,
    manager_score, building_score
"""


def with_features(
    listings: str,
    vocabulary: str = "FROM saved_tags",
    lookups: str = READ_SAVED_LOOKUPS,
) -> str:
    """Return SQL selecting complete listings with features, using saved artifacts by default."""
    complete_listings = (
        f"SELECT *, {ROW_FEATURES} FROM ({listings}) WHERE {IS_COMPLETE}"
    )
    return f"""
    SELECT * FROM ({with_track_records(with_tag_flags_sql(with_neighborhood(complete_listings), vocabulary), lookups)})
    WHERE manager_score IS NOT NULL AND building_score IS NOT NULL
    """


INGESTED_TRAIN_LISTINGS = f"FROM ({LOAD_LISTINGS_TABLE}) WHERE dataset = 'train'"
INGESTED_TEST_LISTINGS = f"FROM ({LOAD_LISTINGS_TABLE}) WHERE dataset = 'test'"
_INGESTED_LABELLED_LISTINGS = (
    f"SELECT *, {LABEL} AS label FROM ({INGESTED_TRAIN_LISTINGS}) WHERE has_label"
)
_INGESTED_ARTIFACTS = (
    vocabulary_sql(INGESTED_TRAIN_LISTINGS),
    lookups_sql(_INGESTED_LABELLED_LISTINGS),
)

LISTING_ROW_FEATURES = f"SELECT row_id, {ROW_FEATURES} FROM train_listings"

CLAMPED_ROOM_COUNTS = f"""
SELECT row_id, bedrooms, bathrooms,
    CASE WHEN bedrooms < 1 THEN 1 WHEN bedrooms > 4 THEN 4 ELSE bedrooms END AS counted_bedrooms,
    if(bathrooms > 2, 2, bathrooms) AS counted_bathrooms,
    price / nullif({ROOMS}, 0) AS price_per_room
FROM train_listings
WHERE bedrooms NOT BETWEEN 1 AND 4 OR bathrooms > 2
"""

LISTING_FEATURE_TABLE = f"""
SELECT dataset, row_id, label, {FEATURES}
FROM ({with_features(ALL_LISTINGS, TAG_VOCABULARY, LEARNED_LOOKUPS)})
"""

BUILD_SCORING_SET = (
    f"SELECT row_id, {FEATURES} FROM ({with_features(INGESTED_TEST_LISTINGS)})"
)

# Fitting neighborhoods and trees can't be expressed in SQL; these two queries cover the other columns.
TRAINING_SET_WITHOUT_NEIGHBORHOOD = f"""
SELECT * EXCLUDE neighborhood FROM (
    SELECT row_id, label, {FEATURES}
    FROM ({with_features(_INGESTED_LABELLED_LISTINGS, *_INGESTED_ARTIFACTS)})
)
"""
INGESTED_TRACK_RECORDS = f"""
SELECT row_id, listing_id, manager_code, manager_score, building_score
FROM ({with_features(INGESTED_TEST_LISTINGS, *_INGESTED_ARTIFACTS)})
"""

NEW_LISTING_SLOTS = f"""
SELECT row_id, listing_id, [{FEATURES}]::DOUBLE[] AS slots
FROM ({with_features("FROM test_listings")})
"""
