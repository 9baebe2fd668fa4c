"""Data quality checks that count listings violating the feature jobs' input assumptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from leasecast.functions.geo import has_location, is_in_city
from leasecast.functions.listing import matches_timestamp_format
from leasecast.schema import CLASS_NAMES


def _build_row_rules(columns: list[str]) -> dict[str, Column]:
    """Map each row-level rule name to a condition that is true when a row violates it."""
    rules = {f"null_{name}": col(name).isNull() for name in columns if name != "row_id"}
    rules["bad_created"] = ~matches_timestamp_format(col("created"))
    rules["outside_box"] = has_location() & ~is_in_city()
    if "interest_level" in columns:
        rules["odd_label"] = ~col("interest_level").isin(*CLASS_NAMES)
    return rules


def count_rule_violations(listings: DataFrame) -> DataFrame:
    """Return ``(rule_name, checked, failed)`` for every rule, including those with no failures."""
    rules = _build_row_rules(listings.columns)
    row_checks_df = listings.agg(
        count("*").alias("checked"),
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    ).unpivot("checked", list(rules), "rule_name", "failed")

    row_count = col("count")
    is_duplicate = col("listing_id").isNotNull() & (row_count > 1)
    duplicate_check_df = (
        listings.groupBy("listing_id")
        .count()
        .agg(
            lit("shared_listing_id").alias("rule_name"),
            coalesce(F.sum(row_count), lit(0)).alias("checked"),
            coalesce(F.sum(when(is_duplicate, row_count)), lit(0)).alias("failed"),
        )
    )
    return duplicate_check_df.unionByName(row_checks_df)
