"""DuckDB SQL equivalents of the ingestion and validation jobs."""

from leasecast.plans.common_sql import (
    ALL_LISTINGS,
    HAS_TIMESTAMP_FORM,
    IN_CITY,
    LABEL,
    LATEST_UPDATES,
    ROOMS,
    ROW_FEATURES,
)
from leasecast.schema import LISTING_TYPES, REQUIRED_COLUMNS

_IS_OBJECT = "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"

_ENTRIES = f"""
SELECT dataset, column_name, key AS row_id, file_id, id AS entry_no, type = 'NULL' AS is_null,
    CASE WHEN holds = 'number' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN value::VARCHAR END AS number_text,
    CASE WHEN holds = 'text' AND type = 'VARCHAR' THEN value ->> '$' END AS text_value,
    CASE WHEN holds = 'list' AND type = 'ARRAY'
        AND list_has_all(['VARCHAR', 'NULL'], json_type(value, '$[*]'))
        THEN value ->> '$[*]' END AS list_value
FROM (
    SELECT *, CASE
        WHEN column_name IN ('features', 'photos') THEN 'list'
        WHEN column_name IN ('bathrooms', 'bedrooms', 'price', 'latitude', 'longitude')
            OR column_name = 'listing_id' THEN 'number'
        ELSE 'text' END AS holds
    FROM column_files
), json_each(CASE WHEN {_IS_OBJECT} THEN body ELSE '{{}}' END)
"""

_CELLS = f"""
SELECT * FROM ({_ENTRIES})
QUALIFY row_number() OVER (
    PARTITION BY dataset, column_name, row_id ORDER BY file_id DESC, entry_no DESC
) = 1
"""

READ_COLUMN_FILES = f"""
SELECT dataset, column_name, row_id, file_id,
    number_text::DOUBLE AS number_value, text_value, list_value
FROM ({_CELLS})
"""

_DECIMAL_VALUE = "try_cast(number_text AS DECIMAL(38, 18))"
_VALUE_BY_TYPE = {
    "bigint": f"CASE WHEN {_DECIMAL_VALUE} % 1 = 0 THEN try_cast({_DECIMAL_VALUE} AS BIGINT) END",
    "double": "number_text::DOUBLE",
    "string": "text_value",
    "array<string>": "list_value",
}
_PIVOT_COLUMNS = ", ".join(
    f"any_value({_VALUE_BY_TYPE[dtype]}) FILTER (column_name = '{name}') AS {name}"
    for name, dtype in LISTING_TYPES.items()
)

LOAD_LISTINGS_TABLE = f"""
SELECT dataset, row_id, {_PIVOT_COLUMNS},
    any_value(text_value) FILTER (column_name = 'interest_level') AS interest_level,
    bool_or(column_name = 'interest_level') AS has_label
FROM ({_CELLS})
GROUP BY dataset, row_id
"""

LOAD_SELECTED_COLUMNS = f"""
SELECT dataset, row_id, bedrooms, bathrooms, price, description_length, num_photos
FROM (SELECT *, {ROW_FEATURES} FROM ({LOAD_LISTINGS_TABLE})) SEMI JOIN (
    SELECT dataset, row_id FROM ({_CELLS})
    WHERE column_name IN ('bedrooms', 'bathrooms', 'price', 'description', 'photos')
    GROUP BY ALL HAVING count(*) = 5
) USING (dataset, row_id)
"""

AUDIT_COLUMN_FILES = f"""
WITH keys AS (
    SELECT file_id, is_null,
        NOT is_null AND coalesce(number_text, text_value, list_value::VARCHAR) IS NULL AS mistyped,
        count(*) OVER (PARTITION BY file_id, row_id) - 1 AS repeats,
        max(file_id) OVER (PARTITION BY dataset, column_name, row_id) > file_id AS superseded
    FROM ({_ENTRIES})
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY file_id, row_id)
)
SELECT file_id, dataset, column_name, is_valid,
    if(is_valid, count(repeats), NULL) AS num_keys,
    if(is_valid, coalesce(sum(repeats), 0)::BIGINT, NULL) AS repeated_entries,
    if(is_valid, count(*) FILTER (is_null), NULL) AS null_values,
    if(is_valid, count(*) FILTER (mistyped), NULL) AS mistyped_values,
    if(is_valid, count(*) FILTER (superseded), NULL) AS superseded_keys
FROM (SELECT *, {_IS_OBJECT} AS is_valid FROM column_files) LEFT JOIN keys USING (file_id)
GROUP BY file_id, dataset, column_name, is_valid
"""

_IS_NULL = " ".join(f"WHEN '{name}' THEN {name} IS NULL" for name in LISTING_TYPES)

INCOMPLETE_LISTINGS = f"""
SELECT dataset, row_id, column_name, if(file_id IS NULL, 'absent', 'unusable') AS reason
FROM (
    SELECT *, unnest({[*REQUIRED_COLUMNS, "interest_level"]}) AS column_name
    FROM ({LOAD_LISTINGS_TABLE})
) LEFT JOIN ({_CELLS}) USING (dataset, row_id, column_name)
WHERE CASE column_name
    WHEN 'interest_level' THEN dataset = 'train' AND NOT has_label
    WHEN 'created' THEN created IS NULL OR NOT {HAS_TIMESTAMP_FORM}
    WHEN 'bathrooms' THEN bathrooms IS NULL OR {ROOMS} = 0
    {_IS_NULL} END
"""

_NULL_RULES = ", ".join(f"('null_{name}', {name} IS NULL)" for name in LISTING_TYPES)

VALIDATE_LISTINGS = f"""
SELECT dataset, rule_name, count(row_id) AS checked, count(row_id) FILTER (is_broken) AS failed
FROM (
    SELECT *, count(listing_id) OVER (PARTITION BY dataset, listing_id) AS n
    FROM (VALUES ('train'), ('test')) datasets(dataset) LEFT JOIN ({ALL_LISTINGS}) USING (dataset)
), (VALUES
    {_NULL_RULES},
    ('null_interest_level', interest_level IS NULL),
    ('odd_label', interest_level NOT IN ('low', 'medium', 'high')),
    ('bad_created', NOT {HAS_TIMESTAMP_FORM}),
    ('outside_box', longitude + latitude IS NOT NULL AND NOT {IN_CITY}),
    ('shared_listing_id', n > 1)
) rules(rule_name, is_broken)
WHERE dataset = 'train' OR rule_name NOT IN ('null_interest_level', 'odd_label')
GROUP BY dataset, rule_name
"""

LABEL_SPELLINGS = f"""
SELECT interest_level, {LABEL} AS label, count(*) AS n FROM train_listings GROUP BY ALL
"""

UPSERT_LISTING_UPDATES = f"""
SELECT row_id, update_id, {", ".join(LISTING_TYPES)} FROM ({LATEST_UPDATES})
UNION ALL BY NAME
SELECT * FROM test_listings ANTI JOIN listing_updates USING (row_id)
"""
