"""Tokenization of listing descriptions. Case and HTML are preserved; separators are ASCII only."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_extract_all

from leasecast.recipe import TERM_SEPARATORS

TERM_PATTERN = f"[^{TERM_SEPARATORS}]+"


def terms(text: Column) -> Column:
    """Extract the terms of a text in order, including duplicates."""
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)


def description_length(text: Column) -> Column:
    """Count the tokens produced by splitting a text on runs of separators.

    A leading empty token is counted but trailing ones are not: "" has one token, "..." none and
    " a b." three.
    """
    has_leading_empty_token = text.rlike(rf"\A(?:\z|[{TERM_SEPARATORS}]++(?!\z))")
    return regexp_count(text, lit(TERM_PATTERN)) + has_leading_empty_token.cast("int")
