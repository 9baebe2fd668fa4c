"""DuckDB expressions that several checks share. They spell constants out, to stay independent."""

LABEL = "CASE interest_level WHEN 'low' THEN 0 WHEN 'high' THEN 2 ELSE 1 END"

CLASS_COUNTS = """
    count(*) FILTER (label = 0) AS n_low,
    count(*) FILTER (label = 1) AS n_medium,
    count(*) FILTER (label = 2) AS n_high
"""

ALL_CLASSES = "(VALUES (0), (1), (2))"

DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

HAS_TIMESTAMP_FORM = r"regexp_full_match(created, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')"

IN_CITY = "(longitude > -74.05 AND longitude < -73.75 AND latitude > 40.55 AND latitude < 40.95)"

ROOMS = """(
    1 + CASE WHEN bedrooms < 1 THEN 1 WHEN bedrooms > 4 THEN 4 ELSE bedrooms END
      + CASE WHEN bathrooms > 2 THEN 2 ELSE bathrooms END / 2
)"""

DESCRIPTION_TERMS = "regexp_extract_all(description, '[^[:punct:][:space:]]+')"

NORMALISED_TAGS = "[replace(lower(t), '-', '') FOR t IN features IF t IS NOT NULL]"

ROW_FEATURES = f"""
    len(features)::INT AS num_tags,
    len(photos)::INT AS num_photos,
    price / nullif({ROOMS}, 0) AS price_per_room,
    CASE
        WHEN description = '' THEN 1
        WHEN len({DESCRIPTION_TERMS}) = 0 THEN 0
        ELSE len({DESCRIPTION_TERMS}) + regexp_matches(description, '^[[:punct:][:space:]]')::INT
    END::INT AS description_length,
    CASE WHEN {HAS_TIMESTAMP_FORM} THEN created[6:7]::INT END AS created_month,
    CASE WHEN {HAS_TIMESTAMP_FORM} THEN created[9:10]::INT END AS created_day,
    CASE WHEN {HAS_TIMESTAMP_FORM} THEN created[12:13]::INT END AS created_hour
"""

IS_COMPLETE = f"""(
    listing_id IS NOT NULL AND manager_id IS NOT NULL AND building_id IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL
    AND features IS NOT NULL AND photos IS NOT NULL AND description IS NOT NULL
    AND {HAS_TIMESTAMP_FORM} AND {ROOMS} <> 0
)"""

LABELLED_LISTINGS = f"SELECT *, {LABEL} AS label FROM train_listings"

ALL_LISTINGS = f"""
SELECT 'train' AS dataset, * FROM ({LABELLED_LISTINGS})
UNION ALL BY NAME
SELECT 'test' AS dataset, * FROM test_listings
"""

LATEST_UPDATES = """
SELECT * FROM listing_updates
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

LATE_LABELLED_LISTINGS = f"""
SELECT test_listings.*, {LABEL} AS label
FROM test_listings JOIN label_events USING (row_id)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY labelled_at DESC, event_id DESC) = 1
"""


def uniform_draw(*parts: object) -> str:
    """A number in [0, 1) from the hash of a seed and some SQL expressions."""
    digest = f"md5(concat_ws(':', {', '.join(map(str, parts))}))"
    return f"('0x' || {digest}[1:8])::BIGINT / 4294967296"
