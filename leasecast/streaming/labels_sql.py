"""DuckDB reference queries for the final output of the label streaming jobs."""

from leasecast.plans.common_sql import LABEL, LATE_LABELLED_LISTINGS
from leasecast.plans.scoring_sql import SCORE_LISTINGS
from leasecast.plans.track_records_sql import manager_records_sql

_EVENTS = (
    f"SELECT DISTINCT event_id, row_id, labelled_at, {LABEL} AS label FROM label_events"
)

STREAM_MANAGER_SCORES = manager_records_sql(LATE_LABELLED_LISTINGS)

STREAM_ACCURACY_MONITOR = f"""
SELECT *, sum(if(label = prediction, n, 0)) OVER one_day / sum(n) OVER one_day AS day_accuracy
FROM (
    SELECT labelled_at::DATE AS label_date, label, prediction, count(*) AS n
    FROM ({_EVENTS}) JOIN ({SCORE_LISTINGS}) USING (row_id)
    GROUP BY ALL
)
WINDOW one_day AS (PARTITION BY label_date)
"""

STREAM_ATTACH_LABELS = f"""
SELECT event_id, row_id, update_id, listing_id, manager_id, building_id, price, label
FROM ({_EVENTS}) JOIN listing_updates USING (row_id)
WHERE updated_at <= labelled_at
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC, update_id DESC) = 1
"""
