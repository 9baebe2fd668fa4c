"""DuckDB reference queries for the final output of the listing streaming jobs."""

from leasecast.plans.common_sql import (
    IS_COMPLETE,
    LATEST_UPDATES,
    NORMALISED_TAGS,
    ROOMS,
    ROW_FEATURES,
)
from leasecast.plans.ingest_sql import LOAD_LISTINGS_TABLE
from leasecast.plans.neighborhoods_sql import with_neighborhood
from leasecast.plans.scoring_sql import scored_listings_sql

_UPDATES = "SELECT DISTINCT ON (update_id) * FROM listing_updates"

STREAM_SCORE_LISTINGS = f"""
SELECT row_id, update_id, listing_id, prediction
FROM ({LATEST_UPDATES})
LEFT JOIN (SELECT row_id, prediction FROM ({scored_listings_sql(LATEST_UPDATES)})) USING (row_id)
"""

STREAM_ASSEMBLE_LISTINGS = f"""
SELECT dataset, row_id, listing_id, manager_id, building_id, has_label, {ROW_FEATURES}
FROM ({LOAD_LISTINGS_TABLE})
WHERE {IS_COMPLETE}
"""

STREAM_TAG_VOCABULARY = f"""
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, tag) - 1)::INT AS tag_no,
    tag, count(*) AS n, tag IN (SELECT saved.tag FROM saved_tags saved) AS is_saved
FROM (
    SELECT date_trunc('week', updated_at)::DATE AS week_start, unnest({NORMALISED_TAGS}) AS tag
    FROM ({_UPDATES})
)
GROUP BY week_start, tag
QUALIFY tag_no < 20
"""

STREAM_NEIGHBORHOOD_ACTIVITY = f"""
SELECT updated_at::DATE - days_back::INT AS window_start, neighborhood, count(*) AS updates,
    avg(price / nullif({ROOMS}, 0)) AS mean_price_per_room
FROM (SELECT *, unnest(range(7)) AS days_back FROM ({with_neighborhood(_UPDATES)}))
WHERE neighborhood IS NOT NULL
GROUP BY ALL
"""
