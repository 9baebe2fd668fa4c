"""DuckDB SQL equivalents of the jobs that use the saved neighborhoods."""

from leasecast.plans.common_sql import CLASS_COUNTS, IN_CITY, LABELLED_LISTINGS, ROOMS


def with_neighborhood(listings_sql: str) -> str:
    """Return SQL that adds each listing's ``neighborhood`` and squared ``distances`` to centers."""
    return f"""
    SELECT *, CASE WHEN {IN_CITY} THEN list_position(distances, list_min(distances)) - 1
        WHEN longitude + latitude IS NOT NULL THEN 20 END AS neighborhood
    FROM (
        SELECT *, [(longitude - c[1]) ** 2 + (latitude - c[2]) ** 2 FOR c IN centers] AS distances
        FROM (
            SELECT *,
                (SELECT list([c.longitude, c.latitude] ORDER BY center_no) FROM saved_centers c)
                    AS centers
            FROM ({listings_sql})
        )
    )
    """


ASSIGN_NEIGHBORHOODS = f"""
SELECT row_id, neighborhood FROM ({with_neighborhood("FROM test_listings")})
"""

CITY_LISTING_DISTANCES = f"""
SELECT row_id, longitude, latitude, neighborhood AS center_no, sqrt(list_min(distances)) AS distance
FROM ({with_neighborhood("FROM train_listings")})
WHERE {IN_CITY}
"""

NEIGHBORHOOD_COST = f"""
SELECT center_no::INT AS center_no, count(row_id) AS n,
    coalesce(sum(list_min(distances)), 0) AS cost, sum(cost) OVER () AS total_cost
FROM saved_centers
LEFT JOIN ({with_neighborhood("FROM train_listings")}) ON center_no = neighborhood
GROUP BY center_no
"""

NEIGHBORHOOD_PROFILE = f"""
SELECT neighborhood, {CLASS_COUNTS}, avg(label) AS mean_label, median(price) AS median_price,
    median(price / nullif({ROOMS}, 0)) AS median_price_per_room
FROM ({with_neighborhood(LABELLED_LISTINGS)})
WHERE neighborhood IS NOT NULL
GROUP BY neighborhood
"""
