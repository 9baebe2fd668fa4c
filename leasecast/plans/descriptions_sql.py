"""DuckDB SQL reference implementations of the description jobs."""

from leasecast.plans.common_sql import ALL_LISTINGS, DESCRIPTION_TERMS

_TERM_COUNTS = f"""
SELECT dataset, row_id, term, count(*) AS tf
FROM (SELECT dataset, row_id, unnest({DESCRIPTION_TERMS}) AS term FROM ({ALL_LISTINGS}))
GROUP BY ALL
"""

DESCRIPTION_TERM_COUNTS = (
    f"SELECT row_id, term, tf FROM ({_TERM_COUNTS}) WHERE dataset = 'train'"
)

DESCRIPTION_TFIDF = f"""
SELECT *, tf * ln(((SELECT count(description) FROM train_listings) + 1) / (df + 1)) AS weight
FROM (
    SELECT *, count(*) FILTER (dataset = 'train') OVER (PARTITION BY term) AS df
    FROM ({_TERM_COUNTS})
)
"""
