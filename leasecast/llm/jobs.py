"""Corpus jobs. Each applies one operator to a full table and returns a result for every row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from leasecast.llm.bpe import encode_texts
from leasecast.llm.decontamination import mark_contamination
from leasecast.llm.expressions import text_or_empty
from leasecast.llm.jaccard import group_near_duplicates
from leasecast.llm.language import fit_languages, identify_languages
from leasecast.llm.line_dedup import remove_repeated_lines
from leasecast.llm.quality import (
    METRIC_COLUMNS,
    add_quality_metrics,
    remove_frequent_lines,
)
from leasecast.llm.secret_ledger import BASE_RULES, find_secrets
from leasecast.llm.substring_dedup import remove_repeated_substrings
from leasecast.llm.tables import read_corpus_table, read_documents
from leasecast.llm.toxicity import fit_toxicity, score_toxicity
from leasecast.llm.url_filter import ALLOW, BLOCK, filter_urls
from leasecast.runtime import create_local_df

__all__ = [
    "toxicity_scores",
    "secret_spans",
    "document_languages",
    "deduplicated_lines",
    "repeated_substrings",
    "token_digests",
    "url_verdicts",
    "quality_verdicts",
    "benchmark_overlap",
    "near_duplicate_groups",
]

TOXIC_FROM = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"

# Default URL rules as (host, path, verdict), used when no rules table is provided.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer file under the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_in_folds(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_folds(2, 4)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List the secrets in every document, scanning only texts not yet recorded in the ledger.

    Spans are formatted as ``kind:start:end``. The counts and the digest cover only the base rules.
    """
    secrets_df = find_secrets(read_documents(spark, data_dir), ledger_dir)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return secrets_df.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_folds(0, 5)
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text with exact and near duplicates of earlier lines removed."""
    deduped_df = remove_repeated_lines(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_exact_lines", "n_near_lines", "kept_text"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and report per-document statistics."""
    deduped_df = remove_repeated_substrings(read_documents(spark, data_dir))
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return every document's token count and the digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    encoded_df = encode_texts(
        docs, tokenizer or default_tokenizer_path(), with_decoded=True
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Allow or block every page by the longest matching URL rule. Unmatched pages are allowed.

    ``rules_table`` is a Parquet table with ``host``, ``path`` and ``verdict`` columns.
    """
    if rules_table:
        rules_df = spark.read.parquet(rules_table)
    else:
        rules_df = create_local_df(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    verdicts_df = filter_urls(read_corpus_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as ``kept`` if they pass the length, repetition and boilerplate checks."""
    quality_df = remove_frequent_lines(
        add_quality_metrics(read_documents(spark, data_dir))
    )
    passed = ~col("base_failed") & ~col("depleted")
    return quality_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        passed.alias("kept"),
        "n_frequent_lines",
        "depleted",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in every document that are covered by a 10-gram from a benchmark item."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = mark_contamination(read_documents(spark, data_dir), benchmark_df)
    joined_item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return flagged_df.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 75% on five-word shingles."""
    grouped_df = group_near_duplicates(read_documents(spark, data_dir))
    return grouped_df.select(
        "doc_id", "n_shingles", "component_id", "is_representative", "n_links"
    )
