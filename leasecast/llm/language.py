"""Identify languages with multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, when

from leasecast.llm.batches import lengths_to_offsets, segment_sums, slice_by_bytes
from leasecast.llm.tables import scratch_workspace

UNDETERMINED = "und"

MAX_ORDER = 4
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.01

# Each language adds 1 MB to the broadcast matrix.
MAX_LANGUAGES = 256

# Longer texts are hashed in chunks, and the log-probabilities of the chunks are summed.
_PIECE_CHARS = 1 << 17
_PADDING = " " * (MAX_ORDER - 1)
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Sorted languages with their log priors and the log-probability of each n-gram bucket.

    ``is_familiar`` flags the buckets with a non-negligible frequency in at least one language.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    is_familiar: np.ndarray


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Fit a model on the n-gram counts of rows with a ``lang`` and a ``text`` containing a letter."""
    labelled_df = examples.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    partial_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, bucket int, n bigint"
    )
    with scratch_workspace(examples.sparkSession) as store:
        totals_df = store(
            partial_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        language_rows = totals_df.filter(col("bucket") == BUCKETS).take(
            MAX_LANGUAGES + 1
        )
        _check_language_count(len(language_rows))
        languages = sorted(row.lang for row in language_rows)
        lang_index = (
            array_position(lit(languages).cast("array<string>"), col("lang")) - 1
        )
        sparse_counts = totals_df.select(
            lang_index.cast("smallint"), "bucket", "n"
        ).toArrow()
    lang_indices, buckets, values = (
        column.to_numpy() for column in sparse_counts.columns
    )
    counts = np.zeros((len(languages), BUCKETS + 1), np.float32)
    counts[lang_indices, buckets] = values
    return _build_model(languages, counts[:, BUCKETS], counts[:, :BUCKETS])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` columns based on the ``text`` column.

    The score is the posterior of the most likely language times the fraction of the text's n-grams
    known to the model, so it is low for an unseen script. Ties are broken by language name. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _predict(LanguageModel(*broadcast_model.value), texts)

    prediction = predict(when(col("text").rlike(r"\p{L}"), col("text")))
    return docs.withColumns(
        {"lang_pred": prediction.language, "lang_score": prediction.score}
    )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )


def _build_model(
    languages: list[str], n_texts: np.ndarray, counts: np.ndarray
) -> LanguageModel:
    totals = counts.sum(axis=1, keepdims=True)
    n_used_buckets = np.count_nonzero(counts.any(axis=0))
    log_probabilities = np.log(
        (counts + SMOOTHING) / (totals + SMOOTHING * n_used_buckets)
    )
    is_familiar = (counts > totals / (4 * BUCKETS)).any(axis=0)
    log_priors = np.log(n_texts / max(n_texts.sum(), 1))
    return LanguageModel(
        languages, log_priors, log_probabilities.astype(np.float32), is_familiar
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra last bucket counts the texts."""
    counts = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts[language][BUCKETS] += len(texts)
            _check_language_count(len(counts))
            for _, buckets, _ in _iter_sparse_blocks(texts):
                np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": [language] * len(nonzero),
                "bucket": nonzero,
                "n": bucket_counts[nonzero],
            }
        )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    """Predict each text's language by multiplying its sparse n-gram counts by the model matrix."""
    log_likelihoods = np.zeros((len(model.languages), len(texts)))
    n_ngrams, n_familiar = np.zeros((2, len(texts)))
    for text_indices, buckets, offsets in _iter_sparse_blocks(texts):
        np.add.at(n_ngrams, text_indices, np.diff(offsets))
        np.add.at(
            n_familiar,
            text_indices,
            segment_sums(model.is_familiar.take(buckets), offsets),
        )
        for total, weights in zip(log_likelihoods, model.log_probabilities):
            np.add.at(
                total,
                text_indices,
                segment_sums(weights.take(buckets), offsets, np.float64),
            )

    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        has_ngrams = n_ngrams > 0
        # Each character ends one n-gram of every order, so it was counted MAX_ORDER times.
        log_joint = (
            log_likelihoods[:, has_ngrams] / MAX_ORDER + model.log_priors[:, None]
        )
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        labels[has_ngrams] = np.array(model.languages, object)[log_joint.argmax(axis=0)]
        scores[has_ngrams] = posteriors * n_familiar[has_ngrams] / n_ngrams[has_ngrams]
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores], ["language", "score"]
    )


def _iter_sparse_blocks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of a sparse count matrix as (text index per row, n-gram buckets, row offsets)."""
    for batch_slice in slice_by_bytes(texts, _PIECE_CHARS):
        raw_texts = texts[batch_slice].fill_null("").cast(pa.large_binary()).to_pylist()
        decoded_texts = [text.decode(errors="replace") for text in raw_texts]
        text_indices = np.arange(batch_slice.start, batch_slice.stop)
        for start in range(0, max(map(len, decoded_texts)), _PIECE_CHARS):
            chunks = [text[start : start + _PIECE_CHARS] for text in decoded_texts]
            for buckets, offsets in _ngram_buckets(chunks):
                yield text_indices, buckets, offsets


def _ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield (buckets, offsets) of n-grams ending at a letter or just after a word."""
    padded = [f"{_PADDING}{text} " for text in texts]
    letters = _normalize_code_points(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    is_ngram_end = letters != 0
    is_ngram_end[1:] |= letters[:-1] != 0
    ends = np.flatnonzero(is_ngram_end)
    offsets = np.searchsorted(ends, lengths_to_offsets([len(text) for text in padded]))
    hashes = np.ones(len(ends), np.uint32)
    for lag in range(MAX_ORDER):
        hashes = (
            hashes ^ (hashes >> np.uint32(15)) ^ letters[ends - lag]
        ) * _FIBONACCI_MULTIPLIER
        yield (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp), offsets


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and combining marks, and map every other character to 0."""
    lookup = np.zeros(int(code_points.max()) + 1, np.uint32)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup):
        character = chr(code_point)
        is_letter = unicodedata.category(character)[0] in "LM"
        lookup[code_point] = ord(character.lower()[0]) if is_letter else 0
    return lookup[code_points]
