"""Corpus pipeline: filter documents by language, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct, when

from leasecast.functions.common import with_pushdown_barrier
from leasecast.llm.bpe import encode_texts
from leasecast.llm.decontamination import mark_contamination
from leasecast.llm.jaccard import group_near_duplicates
from leasecast.llm.jobs import default_tokenizer_path
from leasecast.llm.language import fit_languages, identify_languages
from leasecast.llm.line_dedup import remove_repeated_lines
from leasecast.llm.tables import read_corpus_table, read_documents, materialize
from leasecast.sources.folders import create_run

MIN_LANGUAGE_SCORE = 0.5


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in ``row`` to avoid name clashes."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unpack_row(docs: DataFrame, row: Column | None = None) -> DataFrame:
    return docs.select((col("row") if row is None else row).alias("row")).select(
        "row.*"
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in ``lang``.

    Texts that are null or contain no letters are dropped. Documents with a null ``lang`` are
    excluded from training but still classified. If no language can be learned, all documents that
    contain a letter are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified = identify_languages(_pack_row(docs), model)
    return _unpack_row(identified.filter(col("lang_score") >= MIN_LANGUAGE_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars`` for modified texts.

    Documents whose text is null or left with only whitespace are dropped.
    """
    cleaned = remove_repeated_lines(_pack_row(docs))
    cleaned = cleaned.select(
        "row", with_pushdown_barrier(col("kept_text")).alias("kept_text")
    )
    row, kept_text = col("row"), col("kept_text")
    deduped_row = row.withField("text", kept_text)
    if "n_chars" in docs.columns:
        n_chars = length(kept_text).cast(docs.schema["n_chars"].dataType)
        deduped_row = deduped_row.withField("n_chars", n_chars)
    updated_row = when(kept_text == row.text, row).otherwise(deduped_row)
    return _unpack_row(cleaned.filter(kept_text.rlike(r"\S")), updated_row)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each near-duplicate group.

    Rows with the same id and text are deduplicated. Texts without words form singleton groups.
    """
    grouped = group_near_duplicates(_pack_row(docs), with_links=False)
    representatives = _unpack_row(grouped.filter("is_representative"))
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.count() == 0:
        return representatives
    return representatives.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Texts without words are kept."""
    flagged = mark_contamination(
        _pack_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_row(flagged.filter("NOT contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded_sha256``.

    The digest is computed over the decoded text. A null text has no tokens.
    """
    encoded = encode_texts(
        docs.select("doc_id", "text"), default_tokenizer_path(), with_decoded=True
    )
    n_tokens = size("token_ids").cast("bigint")
    digest = sha2("decoded_text", 256).alias("decoded_sha256")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "token_ids", digest)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to a new run directory."""
    docs = read_documents(spark, sf_dir)
    with create_run(spark, out_dir) as run_dir:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
