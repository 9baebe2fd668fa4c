"""DuckDB SQL implementations of the track-record (target encoding) jobs."""

from leasecast.plans.common_sql import (
    CLASS_COUNTS,
    DECIMAL,
    HAS_TIMESTAMP_FORM,
    LABELLED_LISTINGS,
    LATE_LABELLED_LISTINGS,
    uniform_draw,
)

# The code is the zero-based index of the first condition that the class counts satisfy.
CLASS_MIX_CODE = """(list_position([
    n_low > 0 AND n_medium + n_high = 0,
    n_low > n_medium AND n_high = 0,
    n_low > greatest(n_medium, n_high) AND n_medium > 0,
    n_low > n_high AND n_medium = 0,
    n_low > 0 AND n_high = 0,
    n_medium > greatest(n_low, n_high) AND n_low > 0,
    n_medium > 0 AND n_high = 0,
    n_medium > n_high AND n_low = 0,
    n_low > 0 AND n_medium = 0,
    n_medium > 0 AND n_low = 0,
    n_low > 0,
    n_high > 0
], true) - 1)"""


def class_counts_sql(key: str, labelled_sql: str) -> str:
    """Build a query for the class counts and ``score`` of labelled listings per non-null key."""
    return f"""
    SELECT {key}, {CLASS_COUNTS}, avg(label) AS score
    FROM ({labelled_sql}) WHERE {key} IS NOT NULL GROUP BY {key}
    """


def manager_records_sql(labelled_sql: str) -> str:
    """Build a query for each manager's class counts, score and code."""
    return f"""
    SELECT * RENAME (score AS manager_score), {CLASS_MIX_CODE} AS manager_code
    FROM ({class_counts_sql("manager_id", labelled_sql)})
    """


def lookups_sql(labelled_sql: str) -> str:
    """Build a query that computes the three lookup tables from labelled listings."""
    return f"""
    SELECT 'building_score' AS lookup_name, building_id AS lookup_key, score AS lookup_value
    FROM ({class_counts_sql("building_id", labelled_sql)})
    UNION ALL
    SELECT unnest(['manager_score', 'manager_code']), manager_id,
        unnest([manager_score, manager_code])
    FROM ({manager_records_sql(labelled_sql)})
    """


def with_track_records(listings_query: str, lookups_query: str) -> str:
    """Build a query that joins lookup values onto listings, with fallbacks for unseen keys."""

    def lookup_mean_sql(name: str) -> str:
        return f"(SELECT avg(lookup_value) FROM lookups WHERE lookup_name = '{name}')"

    return f"""
    WITH lookups AS ({lookups_query})
    SELECT l.*,
        m.lookup_key IS NOT NULL AS manager_seen,
        b.lookup_key IS NOT NULL AS building_seen,
        if(manager_id IS NULL, NULL, coalesce(c.lookup_value, -1))::INT AS manager_code,
        if(manager_id IS NULL, NULL, coalesce(m.lookup_value, {lookup_mean_sql("manager_score")}))
            AS manager_score,
        if(building_id IS NULL, NULL, coalesce(b.lookup_value, {lookup_mean_sql("building_score")}))
            AS building_score
    FROM ({listings_query}) l
    LEFT JOIN lookups c ON c.lookup_name = 'manager_code' AND c.lookup_key = manager_id
    LEFT JOIN lookups m ON m.lookup_name = 'manager_score' AND m.lookup_key = manager_id
    LEFT JOIN lookups b ON b.lookup_name = 'building_score' AND b.lookup_key = building_id
    """


LEARNED_LOOKUPS = lookups_sql(LABELLED_LISTINGS)

BUILDING_SCORES = f"""
SELECT * RENAME (score AS building_score), avg(score) OVER () AS fallback_score
FROM ({class_counts_sql("building_id", LABELLED_LISTINGS)})
"""

MANAGER_SCORES_AND_CODES = manager_records_sql(LABELLED_LISTINGS)

ENCODE_NEW_LISTINGS = f"""
SELECT row_id, manager_seen, building_seen, manager_code, manager_score, building_score
FROM ({with_track_records("FROM test_listings", LEARNED_LOOKUPS)})
"""


def _leave_one_out_sql(key: str) -> str:
    return f"""
    SELECT row_id, coalesce({CLASS_MIX_CODE}, -1) AS code,
        coalesce((n_medium + 2 * n_high) / nullif(n_low + n_medium + n_high, 0), others) AS score
    FROM (
        SELECT row_id, others, n_low - (label = 0)::INT AS n_low,
            n_medium - (label = 1)::INT AS n_medium, n_high - (label = 2)::INT AS n_high
        FROM ({LABELLED_LISTINGS}) JOIN (
            SELECT *, avg(score) OVER (
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
            ) AS others
            FROM ({class_counts_sql(key, LABELLED_LISTINGS)})
        ) USING ({key})
    )
    """


LEAVE_ONE_OUT_SCORES = f"""
SELECT row_id, label, m.code AS manager_code, m.score AS manager_score, b.score AS building_score
FROM ({LABELLED_LISTINGS})
LEFT JOIN ({_leave_one_out_sql("manager_id")}) m USING (row_id)
LEFT JOIN ({_leave_one_out_sql("building_id")}) b USING (row_id)
"""

_LISTINGS_WITH_FOLD = f"""
SELECT *, floor({uniform_draw(11, "'fold'", "row_id")} * 5)::INT AS fold FROM ({LABELLED_LISTINGS})
"""


def _out_of_fold_sql(fold: int) -> str:
    holdout, train = (
        f"FROM ({_LISTINGS_WITH_FOLD}) WHERE fold {op} {fold}" for op in ("=", "<>")
    )
    return f"""
    SELECT row_id, label, fold, manager_score, building_score
    FROM ({with_track_records(holdout, lookups_sql(train))})
    """


OUT_OF_FOLD_SCORES = "UNION ALL".join(map(_out_of_fold_sql, range(5)))

_PRECEDING_WINDOW = (
    "ORDER BY created RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP"
)

POINT_IN_TIME_SCORES = f"""
SELECT row_id,
    count(manager_id) OVER m AS manager_listings,
    if(manager_id IS NULL, NULL, avg(label) OVER m) AS manager_score,
    count(building_id) OVER b AS building_listings,
    if(building_id IS NULL, NULL, avg(label) OVER b) AS building_score
FROM ({LABELLED_LISTINGS})
WHERE {HAS_TIMESTAMP_FORM}
WINDOW m AS (PARTITION BY manager_id {_PRECEDING_WINDOW}), b AS (PARTITION BY building_id {_PRECEDING_WINDOW})
"""

READ_SAVED_LOOKUPS = rf"""
SELECT lookup_name, entry.key AS lookup_key, arg_max(entry.number::DOUBLE, line_id) AS lookup_value
FROM (
    SELECT *, regexp_extract(line_text, '(?s)^\((.*),({DECIMAL})\)$', ['key', 'number']) AS entry
    FROM saved_lookups
)
WHERE isfinite(try_cast(entry.number AS DOUBLE)) AND (
    lookup_name <> 'manager_code'
    OR regexp_full_match(entry.number, '[+-]?\d+') AND try_cast(entry.number AS INT) IS NOT NULL
)
GROUP BY ALL
"""

LOOKUP_COVERAGE = f"""
WITH lookups AS ({READ_SAVED_LOOKUPS}), wanted AS (
    SELECT unnest(['building_score', 'manager_score', 'manager_code']) AS lookup_name,
        unnest([building_id, manager_id, manager_id]) AS lookup_key
    FROM test_listings
),
unseen AS (FROM wanted ANTI JOIN lookups USING (lookup_name, lookup_key)),
idle AS (FROM lookups ANTI JOIN wanted USING (lookup_name, lookup_key))
SELECT name AS lookup_name,
    (SELECT count(*) FROM lookups t WHERE t.lookup_name = name) AS saved_keys,
    (SELECT count(lookup_key) FROM wanted t WHERE t.lookup_name = name) AS listings,
    (SELECT count(lookup_key) FROM unseen t WHERE t.lookup_name = name) AS unseen_listings,
    (SELECT count(DISTINCT lookup_key) FROM unseen t WHERE t.lookup_name = name) AS unseen_keys,
    (SELECT count(*) FROM idle t WHERE t.lookup_name = name) AS idle_keys,
    if(name = 'manager_code', -1,
        (SELECT avg(lookup_value) FROM lookups t WHERE t.lookup_name = name)) AS fallback
FROM (VALUES ('building_score'), ('manager_score'), ('manager_code')) names(name)
"""

REFRESH_SAVED_LOOKUPS = f"""
SELECT lookup_name, lookup_key, saved.lookup_value AS old_value,
    coalesce(learned.lookup_value, saved.lookup_value) AS lookup_value,
    CASE WHEN saved.lookup_value IS NULL THEN 'added'
        WHEN learned.lookup_value IS NULL THEN 'kept' ELSE 'replaced' END AS status
FROM ({READ_SAVED_LOOKUPS}) saved
FULL JOIN ({LEARNED_LOOKUPS}) learned USING (lookup_name, lookup_key)
"""

ALL_LABELLED_LISTINGS = (
    f"({LABELLED_LISTINGS}) UNION ALL BY NAME ({LATE_LABELLED_LISTINGS})"
)

UPDATE_SCORES_WITH_LABELS = f"""
SELECT 'manager' AS entity, * RENAME (manager_id AS entity_id)
FROM ({class_counts_sql("manager_id", ALL_LABELLED_LISTINGS)})
UNION ALL
SELECT 'building', * FROM ({class_counts_sql("building_id", ALL_LABELLED_LISTINGS)})
"""
