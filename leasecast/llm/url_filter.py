"""Allow or block URLs by matching hashed URL expressions against host and path rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
)

from leasecast.llm.expressions import ascii_lower
from leasecast.llm.joins import MAX_BROADCAST_HASHES, attach
from leasecast.llm.tables import materialize, scratch_workspace

ALLOW, BLOCK = "allow", "block"

# A domain name has at most 127 labels. Together, these limits bound the number of rule shapes.
MAX_RULE_LABELS = 127
MAX_RULE_PATH_CHARS = 2048

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on the ``url`` column.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when the URL's path starts with the rule's path. The longest matching rule takes
    precedence; ties go to block rules, then to the longer host. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. Rules with a null host or verdict are ignored, and a null path matches every path.
    """
    url = coalesce(col("url"), lit(""))
    parsed_pages = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    with scratch_workspace(pages.sparkSession) as materialize_temp:
        hashed_rules = materialize_temp(_hash_rules(rules))
        expressions = _expand_url_expressions(
            parsed_pages, _distinct_rule_shapes(hashed_rules)
        )
        best_rules = materialize(_select_best_rules(expressions, hashed_rules))
    # Force a sort-merge join: URLs compress so well that Spark would underestimate the size of
    # best_rules and broadcast it.
    return attach(
        parsed_pages,
        {"host": col("host"), "path": col("path")},
        best_rules.hint("merge"),
        lambda matched: {
            "rule": matched.rule,
            "verdict": coalesce(matched.verdict, lit(default)),
        },
    )


def _host_label_count(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _hash_prefix(digest: Column) -> Column:
    """Return the first four bytes of a hex digest as an integer."""
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's digest, shape and precedence struct (greater takes priority)."""
    host = ascii_lower(col("host"))
    path = coalesce(col("path"), lit(""))
    rule = concat(host, path)
    shape = struct(
        _host_label_count(host).alias("labels"),
        length(path).alias("path_chars"),
        path.endswith("/").alias("is_folder"),
    )
    precedence = struct(
        length(rule).alias("rule_chars"),
        (col("verdict") == BLOCK).alias("blocks"),
        length(host).alias("host_chars"),
        rule.alias("rule"),
        "verdict",
    )
    valid_rules = rules.filter(col("host").isNotNull() & col("verdict").isNotNull())
    return valid_rules.select(
        sha2(rule, 256).alias("digest"),
        shape.alias("shape"),
        precedence.alias("precedence"),
    ).distinct()


def _distinct_rule_shapes(hashed_rules: DataFrame) -> Column:
    """Validate the rules and return an array of their distinct shapes.

    Only URL expressions with one of these shapes can match a rule.
    """
    shape = col("shape")
    is_too_long = (shape.labels > MAX_RULE_LABELS) | (
        shape.path_chars > MAX_RULE_PATH_CHARS
    )
    has_unknown_verdict = ~col("precedence.verdict").isin(ALLOW, BLOCK)
    if (
        invalid := hashed_rules.filter(is_too_long | has_unknown_verdict)
        .select("precedence.rule")
        .first()
    ):
        raise ValueError(
            f"the rule {invalid.rule[:100]!r} is too long or has an unknown verdict"
        )
    return hashed_rules.agg(collect_set(shape)).scalar()


def _expand_url_expressions(parsed_pages: DataFrame, shapes: Column) -> DataFrame:
    """Hash each host suffix and path prefix combination of a URL that matches a rule shape."""
    host, path = col("host"), col("path")
    host_suffix = call_function("substring_index", host, lit("."), -col("labels"))
    path_prefix = left(path, "path_chars")
    return (
        parsed_pages.select(host, path, inline(shapes))
        .filter(
            (col("labels") <= _host_label_count(host))
            & (col("path_chars") <= length(path))
        )
        .filter(path_prefix.endswith("/") == col("is_folder"))
        .select(host, path, sha2(concat(host_suffix, path_prefix), 256).alias("digest"))
    )


def _select_best_rules(expressions: DataFrame, hashed_rules: DataFrame) -> DataFrame:
    """Return the highest-precedence matching rule for each host and path.

    A semi-join on a short hash prefix filters the expressions before the join on the full digest.
    """
    prefixes = hashed_rules.select(_hash_prefix(col("digest")).alias("prefix"))
    if hashed_rules.count() <= MAX_BROADCAST_HASHES:
        prefixes = broadcast(prefixes)
    with_prefix = expressions.withColumn("prefix", _hash_prefix(col("digest")))
    matches = with_prefix.join(prefixes, "prefix", "left_semi").join(
        hashed_rules, "digest"
    )
    best_rules = matches.groupBy("host", "path").agg(
        F.max("precedence").alias("winner")
    )
    return best_rules.select("host", "path", "winner.rule", "winner.verdict")
