"""DuckDB SQL equivalents of the evaluation jobs."""

from leasecast.plans.common_sql import LABELLED_LISTINGS
from leasecast.plans.examples_sql import LABELLED_EXAMPLES
from leasecast.plans.scoring_sql import (
    VOTES,
    MAJORITY_CLASS,
    scored_listings_sql,
    tree_votes_sql,
    with_prediction,
)

_PREDICTED_EXAMPLES = with_prediction(LABELLED_EXAMPLES, "line_id")

FOREST_CONFUSION_MATRIX = f"""
WITH predicted AS MATERIALIZED ({_PREDICTED_EXAMPLES})
SELECT label, prediction, count(line_id) AS n,
    (SELECT avg((p.label = p.prediction)::INT) FROM predicted p) AS accuracy
FROM (SELECT (i // 3)::INT AS label, (i % 3)::INT AS prediction FROM range(9) cells(i))
LEFT JOIN predicted USING (label, prediction)
GROUP BY label, prediction
"""

_CLASS_METRICS = f"""
    c AS interest_class,
    count(*) FILTER (label = c) AS actual,
    count(*) FILTER (prediction = c) AS predicted,
    count(*) FILTER (label = c AND prediction = c) AS correct,
    correct / nullif(predicted, 0) AS class_precision,
    correct / nullif(actual, 0) AS class_recall,
    2 * correct / nullif(actual + predicted, 0) AS f1
FROM (SELECT *, unnest([0, 1, 2]) AS c FROM ({scored_listings_sql(LABELLED_LISTINGS)}))
"""

MONTHLY_CLASS_METRICS = f"""
SELECT created[1:7] AS posted_month, {_CLASS_METRICS} GROUP BY posted_month, c
"""

COLD_START_METRICS = f"""
SELECT manager_seen, building_seen, {_CLASS_METRICS} GROUP BY manager_seen, building_seen, c
"""

ACCURACY_BY_TREE_COUNT = f"""
WITH sizes AS (SELECT unnest([1, 5, 10, 25, 50, 100, 250, 500]) AS trees),
ballots AS MATERIALIZED ({tree_votes_sql(LABELLED_EXAMPLES, "line_id")}),
outcomes AS (
    SELECT trees, label, part.winner AS prediction, whole.winner AS whole_prediction
    FROM (
        SELECT trees, line_id, {VOTES} AS votes, {MAJORITY_CLASS} AS winner
        FROM ballots JOIN sizes ON tree_no < trees GROUP BY trees, line_id
    ) part
    JOIN (
        SELECT line_id, {VOTES} AS votes, {MAJORITY_CLASS} AS winner FROM ballots GROUP BY line_id
    ) whole USING (line_id)
    JOIN ({LABELLED_EXAMPLES}) USING (line_id)
)
SELECT trees, count(*) FILTER (prediction = label) AS correct,
    count(*) FILTER (prediction = whole_prediction) AS agreeing,
    correct / nullif(count(label), 0) AS accuracy
FROM sizes LEFT JOIN outcomes USING (trees)
GROUP BY trees
"""

VOTE_CALIBRATION = f"""
SELECT c AS interest_class, least(10 * votes[c + 1] // list_sum(votes), 9)::INT AS share_bin,
    count(*) AS n, avg(votes[c + 1] / list_sum(votes)) AS mean_share,
    avg((label = c)::INT) AS observed_share
FROM (SELECT *, unnest([0, 1, 2]) AS c FROM ({_PREDICTED_EXAMPLES}))
GROUP BY ALL
"""
