"""DuckDB SQL equivalents of the corpus jobs that can be expressed in SQL."""

from leasecast.llm.jobs import URL_RULES

_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _LOWER_TEMPLATE.format("coalesce(text, '')")
_URL_PART_TEMPLATE = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"

URL_VERDICTS = f"""
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(given, 'allow') AS verdict
FROM (
    SELECT page_id, {_LOWER_TEMPLATE.format(_URL_PART_TEMPLATE.format(1))} AS host, {_URL_PART_TEMPLATE.format(2)} AS path
    FROM pages
) LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules(rule_host, rule_path, given)
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 10) AS n,
        unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS word_no
    FROM (
        SELECT doc_id, n, unnest(range(1, len(words) + 1)) AS i,
            unnest([words[k:k + n - 1] FOR k IN range(1, len(words) + 1)]) AS passage
        FROM texts, (SELECT DISTINCT n FROM windows)
    ) JOIN windows USING (n, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word_no) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents) WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n + b.n - common)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id,
    component_id = doc_id AS is_representative,
    (SELECT count(*) FROM links WHERE one = doc_id AND other != doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""
