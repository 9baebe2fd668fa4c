"""DuckDB SQL equivalents of the amenity tag jobs."""

from leasecast.plans.common_sql import CLASS_COUNTS, LABELLED_LISTINGS, NORMALISED_TAGS


def tag_frequencies_sql(listings_sql: str) -> str:
    """Return SQL that counts the occurrences of each tag in a listings query."""
    tags_sql = f"SELECT unnest({NORMALISED_TAGS}) AS tag FROM ({listings_sql})"
    return f"SELECT tag, count(*) AS n FROM ({tags_sql}) GROUP BY tag"


def vocabulary_sql(listings_sql: str) -> str:
    """Return SQL that selects the 20 most frequent tags in a listings query."""
    return f"""
    SELECT (row_number() OVER (ORDER BY n DESC, tag) - 1)::INT AS tag_no, tag, n
    FROM ({tag_frequencies_sql(listings_sql)})
    QUALIFY tag_no < 20
    """


def with_tag_flags_sql(listings_sql: str, vocab_sql: str) -> str:
    """Add the 20 tag flags to a listings query, given a ``(tag_no, tag)`` vocabulary query."""
    flag_exprs = ", ".join(
        f"if(features IS NULL, NULL, coalesce(list_contains(own_tags, slot_tags[{n + 1}]), false))"
        f"::INT AS tag_{n:02d}"
        for n in range(20)
    )
    slot_tags_sql = f"SELECT list(tag ORDER BY tag_no) FROM ({vocab_sql})"
    return f"""
    SELECT *, {flag_exprs}
    FROM (SELECT *, {NORMALISED_TAGS} AS own_tags, ({slot_tags_sql}) AS slot_tags FROM ({listings_sql}))
    """


TAG_FREQUENCIES = tag_frequencies_sql("FROM train_listings")

TAG_VOCABULARY = vocabulary_sql("FROM train_listings")

TAG_FLAGS = f"""
SELECT row_id, COLUMNS('^tag_') FROM ({with_tag_flags_sql("FROM test_listings", "FROM saved_tags")})
"""

TAG_INTEREST = f"""
WITH tagged AS (SELECT * FROM ({LABELLED_LISTINGS}) WHERE features IS NOT NULL)
SELECT tag, {CLASS_COUNTS}, avg(label) AS mean_label,
    avg(label) / (SELECT nullif(avg(label), 0) FROM tagged) AS lift
FROM (SELECT label, unnest(list_distinct({NORMALISED_TAGS})) AS tag FROM tagged)
GROUP BY tag
"""
