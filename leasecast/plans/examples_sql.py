"""DuckDB SQL equivalents of the LIBSVM example jobs."""

from leasecast.plans.common_sql import ALL_CLASSES, DECIMAL, uniform_draw

READ_EXAMPLE_LINES = rf"""
WITH words AS (
    SELECT line_id, dataset, regexp_split_to_array(trim(line_text, ' '), ' +') AS words
    FROM example_lines
    WHERE regexp_full_match(trim(line_text, ' '), '{DECIMAL}( +\d+:{DECIMAL})*')
), pairs AS (
    SELECT line_id, dataset, try_cast(words[1] AS DOUBLE) AS label,
        [try_cast(split_part(w, ':', 1) AS DOUBLE) FOR w IN words[2:]] AS indexes,
        [try_cast(split_part(w, ':', 2) AS DOUBLE) FOR w IN words[2:]] AS numbers
    FROM words
)
SELECT line_id, dataset, label::INT AS label,
    [coalesce(numbers[list_position(indexes, i)], 0) FOR i IN range(1, 36)] AS slots
FROM pairs
WHERE label IN (0, 1, 2)
    AND indexes = [i FOR i IN range(1, 36) IF list_contains(indexes, i)]
    AND len([x FOR x IN numbers IF isfinite(x)]) = len(numbers)
"""

LABELLED_EXAMPLES = f"""
SELECT line_id, label, slots FROM ({READ_EXAMPLE_LINES}) WHERE dataset = 'train'
"""

SELECT_INTEREST_CLASS = f"FROM ({LABELLED_EXAMPLES}) WHERE label = 2"

REBALANCE_CLASSES = f"""
SELECT line_id, copy_no::INT AS copy_no, label, slots
FROM (
    SELECT *, unnest(generate_series(1, [1, 2, 6][label + 1])) AS copy_no FROM ({LABELLED_EXAMPLES})
)
WHERE label > 0 OR {uniform_draw(123456, "line_id", 1)} < 0.55
"""

UNDERSAMPLE_CLASSES = f"""
SELECT * FROM ({LABELLED_EXAMPLES})
WHERE label = 2
    OR label = 1 AND {uniform_draw(111111, "line_id", 1)} < 0.35
    OR label = 0 AND {uniform_draw(123456, "line_id", 1)} < 0.55
"""

COLLAPSE_LABELS = f"""
SELECT line_id, label AS original_label, least(label, 1) AS label, slots FROM ({LABELLED_EXAMPLES})
"""

HOLDOUT_SPLIT = f"""
SELECT *, if({uniform_draw(11, "line_id")} < 0.7, 'training', 'validation') AS subset
FROM ({LABELLED_EXAMPLES})
"""

SPLIT_LEAKAGE_AUDIT = f"""
WITH copies AS (
    SELECT line_id, label, {uniform_draw(11, "line_id", "copy_no")} < 0.7 AS is_training
    FROM ({REBALANCE_CLASSES})
)
SELECT c AS label,
    (SELECT count(*) FROM ({LABELLED_EXAMPLES}) e WHERE e.label = c) AS examples,
    (SELECT count(*) FROM copies WHERE copies.label = c AND NOT is_training) AS validation_copies,
    (SELECT count(*) FROM copies WHERE copies.label = c AND NOT is_training
        AND line_id IN (SELECT line_id FROM copies WHERE is_training)) AS leaked_copies
FROM {ALL_CLASSES} classes(c)
"""
