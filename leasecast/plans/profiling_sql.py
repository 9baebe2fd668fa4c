"""DuckDB SQL equivalents of the profiling jobs."""

from leasecast.plans.common_sql import CLASS_COUNTS
from leasecast.plans.examples_sql import LABELLED_EXAMPLES, READ_EXAMPLE_LINES
from leasecast.plans.features_sql import NEW_LISTING_SLOTS


def _explode_slots_sql(examples_sql: str) -> str:
    return f"SELECT *, unnest(range(35))::INT AS slot, unnest(slots) AS x FROM ({examples_sql})"


CATEGORY_RANGE_CHECK = f"""
SELECT dataset, slot, declared_arity,
    count(*) FILTER (x < 0) AS negative,
    count(*) FILTER (x >= declared_arity) AS too_large,
    count(*) FILTER (x <> floor(x)) AS fractional,
    max(x) AS max_value,
    negative + too_large + fractional = 0 AS fits
FROM (
    SELECT *, if(slot < 7, [21, NULL, 12, 32, 24, 15, 9][slot + 1], 2) AS declared_arity
    FROM ({_explode_slots_sql(READ_EXAMPLE_LINES)})
)
WHERE slot <= 25 AND slot <> 1
GROUP BY dataset, slot, declared_arity
"""

FEATURE_STATISTICS = f"""
SELECT dataset, slot, count(*) AS n, count(*) FILTER (x <> 0) AS nonzero, min(x) AS min_value,
    max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value
FROM ({_explode_slots_sql(READ_EXAMPLE_LINES)})
GROUP BY dataset, slot
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT slot, x, x AS earlier, NULL AS recent FROM ({_explode_slots_sql(LABELLED_EXAMPLES)})
    UNION ALL
    SELECT slot, x, NULL, x FROM ({_explode_slots_sql(NEW_LISTING_SLOTS)})
), gaps AS (
    SELECT *, abs(
        count(earlier) OVER up_to / nullif(count(earlier) OVER every_value, 0)
        - count(recent) OVER up_to / nullif(count(recent) OVER every_value, 0)
    ) AS gap
    FROM sides
    WINDOW every_value AS (PARTITION BY slot), up_to AS (PARTITION BY slot ORDER BY x)
)
SELECT slot::INT AS slot, avg(earlier) AS old_mean, avg(recent) AS new_mean, max(gap) AS ks_distance
FROM range(35) slots(slot) LEFT JOIN gaps USING (slot)
GROUP BY slot
"""

INTEREST_BY_FEATURE_VALUE = f"""
SELECT slot, x AS slot_value, {CLASS_COUNTS}, avg(label) AS mean_label
FROM ({_explode_slots_sql(LABELLED_EXAMPLES)})
WHERE slot <= 26
GROUP BY slot, x
"""
