"""DuckDB SQL equivalents of the scoring jobs."""

from leasecast.plans.examples_sql import READ_EXAMPLE_LINES
from leasecast.plans.features_sql import INGESTED_TEST_LISTINGS, FEATURES, with_features

VOTES = "[count(*) FILTER (vote = 0), count(*) FILTER (vote = 1), count(*) FILTER (vote = 2)]"
MAJORITY_CLASS = "list_position(votes, list_max(votes)) - 1"


def tree_votes_sql(examples_sql: str, key: str) -> str:
    """Return SQL for ``(key, tree_no, vote)`` per tree and row of a query with ``slots``."""
    return f"""
    WITH RECURSIVE walkers AS MATERIALIZED (SELECT {key}, slots FROM ({examples_sql})), walk AS (
        SELECT {key}, unnest((SELECT list(DISTINCT tree_no) FROM saved_forest)) AS tree_no,
            1 AS node_no
        FROM walkers
        UNION ALL
        SELECT {key}, tree_no, 2 * node_no + if(
            len(categories) > 0,
            NOT list_contains(categories, slots[slot + 1]),
            slots[slot + 1] > threshold
        )::INT
        FROM walk JOIN saved_forest USING (tree_no, node_no) JOIN walkers USING ({key})
        WHERE NOT is_leaf
    )
    SELECT {key}, tree_no, prediction AS vote
    FROM walk JOIN saved_forest USING (tree_no, node_no) WHERE is_leaf
    """


def with_prediction(examples_sql: str, key: str) -> str:
    """Add the saved forest's ``votes`` and ``prediction`` to a query with a ``slots`` column."""
    return f"""
    WITH examples AS MATERIALIZED ({examples_sql})
    SELECT *, {MAJORITY_CLASS} AS prediction FROM examples JOIN (
        SELECT {key}, {VOTES}::INT[] AS votes
        FROM ({tree_votes_sql("FROM examples", key)}) GROUP BY {key}
    ) USING ({key})
    """


def scored_listings_sql(listings_sql: str) -> str:
    """Return SQL that scores a query's complete listings with the saved artifacts and forest."""
    examples_sql = f"SELECT *, [{FEATURES}]::DOUBLE[] AS slots FROM ({with_features(listings_sql)})"
    return with_prediction(examples_sql, "row_id")


_UNLABELLED_EXAMPLES = f"FROM ({READ_EXAMPLE_LINES}) WHERE dataset = 'test'"

PREDICT_INTEREST = f"""
SELECT line_id, prediction FROM ({with_prediction(_UNLABELLED_EXAMPLES, "line_id")})
"""

SCORE_COLUMN_FILES = f"SELECT row_id, listing_id, prediction FROM ({scored_listings_sql(INGESTED_TEST_LISTINGS)})"

SCORE_LISTINGS = f"""
SELECT row_id, listing_id,
    votes[1] AS votes_low, votes[2] AS votes_medium, votes[3] AS votes_high, prediction
FROM ({scored_listings_sql("FROM test_listings")})
"""

TOP_LISTINGS_PER_NEIGHBORHOOD = f"""
SELECT neighborhood,
    row_number() OVER (PARTITION BY neighborhood ORDER BY expected_interest DESC, row_id)::INT
        AS place,
    row_id, listing_id, expected_interest
FROM (
    SELECT *, (votes[2] + 2 * votes[3]) / list_sum(votes) AS expected_interest
    FROM ({scored_listings_sql("FROM test_listings")})
)
QUALIFY place <= 10
"""

_REPRICED_LISTINGS = """
SELECT * REPLACE (rent_change || '/' || row_id AS row_id, price * (1 + rent_change / 100) AS price)
FROM (SELECT *, unnest([-10, -5, 0, 5, 10]) AS rent_change FROM test_listings)
"""

RENT_SENSITIVITY = f"""
SELECT neighborhood, rent_change,
    count(*) FILTER (prediction = 0) AS n_low,
    count(*) FILTER (prediction = 1) AS n_medium,
    count(*) FILTER (prediction = 2) AS n_high,
    avg((votes[2] + 2 * votes[3]) / list_sum(votes)) AS expected_interest
FROM ({scored_listings_sql(_REPRICED_LISTINGS)})
GROUP BY neighborhood, rent_change
"""
