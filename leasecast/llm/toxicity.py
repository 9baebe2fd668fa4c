"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent factor vector, and each pair of terms in a text adds the
dot product of their vectors. This captures interactions: for example, an insult and the mention of
a group can score higher together than the sum of their individual effects.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from leasecast.llm.batches import (
    to_list_array,
    flatten_lists,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    slice_by_bytes,
    split_words,
    starts_run,
)
from leasecast.llm.tables import scratch_workspace

BUCKET_BITS = 22

# Word prefixes of these lengths are also used as terms, so that inflected forms share features.
STEM_CHARS = range(4, 9)

# Critical value of the G-test for independence between a term and the label at p = 0.001.
MIN_TEST_STATISTIC = 10.83

# Pairs are screened in square blocks with this many terms per side. Affects only partitioning.
PAIR_BLOCK_TERMS = 1024

TRAINING_STEPS = 600
BATCH_SIZE = 512
LEARNING_RATE = 0.1

# Adaptive lasso: for a term at the significance threshold, a weight of 1 costs this much loss on a
# single example, and the cost falls as the term's test statistic grows. The model therefore prefers
# strongly predictive terms to overfitting on spurious ones.
WEIGHT_PENALTY = 3.0
FACTOR_PENALTY = 3.0


class ToxicityModel(NamedTuple):
    """Sorted hash buckets with their weights and factors, plus the bias. Other buckets are 0."""

    buckets: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    rank: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Training uses at most ``max_examples`` distinct texts, sampled by a hash of each text's minimum
    id, with no limit on the number of terms. Regularization keeps most terms at 0, so the active
    set starts with the terms that are individually associated with the label. After each fit,
    Spark tasks sum the gradient of every bucket and screen all term pairs. Terms whose gradient
    exceeds their penalty, or with an interaction that explains the residuals, are added for the
    next fit, until the active set stops growing. ``rank`` is the latent factor dimension; 0 gives
    a linear model.

    Null ids and labels are ignored, and a document with both labels is treated as toxic. Duplicate
    texts count once, as toxic if at least half of them are. With no labels, every text scores 0.
    """
    with scratch_workspace(docs.sparkSession) as materialize_temp:
        examples = materialize_temp(_sample_examples(docs, labels, max_examples, seed))
        term_stats = _term_g_statistics(examples)
        is_active = term_stats >= MIN_TEST_STATISTIC
        while True:
            buckets = np.flatnonzero(is_active)
            features, targets = _collect_training_data(examples, buckets)
            model = _fit_adam(
                buckets, term_stats[buckets], features, targets, rank, seed
            )
            scores, _ = _forward(model, *flatten_lists(features))
            residual_sums, upper_bounds = _sum_residuals(examples, model)
            pair_stats = _interaction_statistics(examples, upper_bounds, scores)
            term_stats = np.where(
                pair_stats >= MIN_TEST_STATISTIC,
                np.maximum(term_stats, pair_stats),
                term_stats,
            )
            exceeds_penalty = (
                np.abs(residual_sums) * term_stats > WEIGHT_PENALTY * MIN_TEST_STATISTIC
            )
            is_active |= exceeds_penalty | (term_stats >= MIN_TEST_STATISTIC)
            if np.count_nonzero(is_active) == len(buckets):
                return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, computed from the ``text`` column.

    Each distinct term in the full text counts once. Null or empty text is scored by the bias alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(*broadcast_model.value)
        for texts in batches:
            for row_slice in slice_by_bytes(texts, 4 << 20):
                terms, offsets = _term_buckets(
                    texts[row_slice], only=local_model.buckets
                )
                scores, _ = _forward(
                    local_model, np.searchsorted(local_model.buckets, terms), offsets
                )
                yield pa.array(scores)

    return docs.withColumn("toxicity", score(make_valid_utf8("text")))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return the terms and labels of a sample of texts, deduplicated before sampling."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", xxhash64("text").alias("digest"), "text")
    by_digest = (
        texts.drop("text").join(valid_labels, "doc_id").distinct().groupBy("digest")
    )
    majority_label = (avg("toxic") >= 0.5).cast("int")
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("doc_id"), majority_label.alias("toxic")
    )
    with_sort_key = deduplicated.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    sampled_keys = broadcast(
        with_sort_key.orderBy("draw", "digest").limit(max_examples)
    )
    sample = texts.join(sampled_keys, ["doc_id", "digest"])
    terms = _hashed_terms(col("text"))
    return sample.select("draw", "digest", "toxic", terms.alias("terms")).distinct()


def _hashed_terms(text: Column) -> Column:
    @arrow_udf("array<int>")
    def hash_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield to_list_array(*_term_buckets(texts[row_slice]))

    return hash_terms(make_valid_utf8(text))


def _term_buckets(
    texts: pa.Array, only: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of each text's words and stems, with per-text offsets.

    If ``only`` is given, all other buckets are dropped.
    """
    raw_tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    words = split_words(normalized)
    hashes = [~hash_strings(words.vocabulary)]
    for stem_length in STEM_CHARS:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        hashes.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    buckets = (np.column_stack(hashes) % np.uint64(1 << BUCKET_BITS)).astype(np.int32)
    keep_mask = np.ones(buckets.shape, bool) if only is None else np.isin(buckets, only)
    word_buckets = to_list_array(
        buckets[keep_mask], lengths_to_offsets(keep_mask.sum(axis=1))
    )

    terms, offsets = flatten_lists(raw_tokens.expand(words.expand(word_buckets)))
    row_term_keys = np.sort(offsets_to_segment_ids(offsets) << 32 | terms)
    row_term_keys = row_term_keys[starts_run(row_term_keys)]
    return row_term_keys.astype(np.int32), np.searchsorted(
        row_term_keys >> 32, np.arange(len(texts) + 1)
    )


def _remap_to_indices(buckets: np.ndarray, rows: pa.ListArray) -> pa.ListArray:
    """Map each row's values to their indices in ``buckets``, dropping values that are not found."""
    values, offsets = flatten_lists(rows)
    indices = (
        pc.index_in(values, pa.array(buckets, pa.int32())).fill_null(-1).to_numpy()
    )
    is_found = indices >= 0
    return to_list_array(
        indices[is_found], lengths_to_offsets(segment_sums(is_found, offsets, np.int32))
    )


def _collect_training_data(
    examples: DataFrame, buckets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Collect the terms (as indices into ``buckets``) and labels in a deterministic order."""

    @arrow_udf("array<int>")
    def index_terms(terms: pa.Array) -> pa.Array:
        return _remap_to_indices(buckets, terms)

    sample = examples.withColumn("terms", index_terms("terms")).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("digest", "ascending")])
    return sample["terms"].combine_chunks(), sample["toxic"].to_numpy()


def _to_bucket_arrays(per_term: DataFrame) -> np.ndarray:
    """Collect each column after ``term`` into a dense array by bucket, with 0 for missing ones."""
    terms, *columns = (column.to_numpy() for column in per_term.toArrow().columns)
    values = np.zeros((len(columns), 1 << BUCKET_BITS), np.float32)
    values[:, terms] = columns
    return values


def _term_g_statistics(examples: DataFrame) -> np.ndarray:
    """Return the G-test statistic for each bucket's association with the label."""
    counts = count("*").alias("n"), count_if(col("toxic") == 1).alias("n_toxic")
    total, total_toxic = map(lit, examples.agg(*counts).first())

    def log_likelihood(n: Column, n_toxic: Column) -> Column:
        summands = (
            when(k > 0, k * log(k / n)).otherwise(0.0) for k in (n_toxic, n - n_toxic)
        )
        return sum(summands)

    n, n_toxic = col("n"), col("n_toxic")
    alt_log_likelihood = log_likelihood(n, n_toxic) + log_likelihood(
        total - n, total_toxic - n_toxic
    )
    g_statistic = 2 * (alt_log_likelihood - log_likelihood(total, total_toxic))
    per_term = examples.select("toxic", explode("terms").alias("term")).groupBy("term")
    return _to_bucket_arrays(
        per_term.agg(*counts).select("term", g_statistic.alias("evidence"))
    )[0]


def _compute_residuals(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's residual and its variance."""
    residuals = labels - scores
    # Floor the variance at the squared residual so a few mislabeled examples are not significant.
    return residuals, np.maximum(residuals**2, scores * (1 - scores))


def _sum_residuals(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Return each bucket's sum of residuals and an upper bound on its pair statistics.

    By the Cauchy-Schwarz inequality, the statistic of any subset of the examples is at most the sum
    of residual^2 / variance over the positive or the negative residuals, whichever is larger.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 1 << BUCKET_BITS), np.float32)
        for batch in batches:
            for start in range(0, len(batch), BATCH_SIZE):
                minibatch = batch.slice(start, BATCH_SIZE)
                features = minibatch["terms"]
                scores, _ = _forward(
                    model, *flatten_lists(_remap_to_indices(model.buckets, features))
                )
                residuals, variances = _compute_residuals(
                    minibatch["toxic"].to_numpy(), scores
                )
                contributions = residuals**2 / np.where(variances > 0, variances, 1)
                terms, offsets = flatten_lists(features)
                summands = (
                    residuals,
                    contributions * (residuals > 0),
                    contributions * (residuals < 0),
                )
                for total, summand in zip(sums, summands):
                    np.add.at(
                        total,
                        terms,
                        np.repeat(summand.astype(np.float32), np.diff(offsets)),
                    )
        nonzero_buckets = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *(row[nonzero_buckets] for row in sums)],
            ["term", "pull", "up", "down"],
        )

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "term bigint, pull float, up float, down float"
    )
    upper_bound = greatest(F.sum("up"), F.sum("down"))
    return _to_bucket_arrays(
        partial_sums.groupBy("term").agg(F.sum("pull"), upper_bound)
    )


def _interaction_statistics(
    examples: DataFrame, upper_bounds: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the test statistic of each bucket's strongest pairwise interaction.

    This is a score test on the residuals, corrected for multiple comparisons by subtracting the
    maximum expected by chance. It is left at 0 where ``upper_bounds`` shows that it cannot reach
    ``MIN_TEST_STATISTIC``.
    """
    correction = 2 * np.log(
        max(np.count_nonzero(upper_bounds >= MIN_TEST_STATISTIC) ** 2 / 2, 1)
    )
    buckets = np.flatnonzero(upper_bounds >= MIN_TEST_STATISTIC + correction)
    pair_stats = np.zeros_like(upper_bounds)
    if len(buckets):
        features, labels = _collect_training_data(examples, buckets)
        max_stats = _max_pair_statistics(
            examples.sparkSession,
            features,
            len(buckets),
            *_compute_residuals(labels, scores),
        )
        pair_stats[buckets] = max_stats - correction
    return pair_stats


def _max_pair_statistics(
    spark: SparkSession,
    features: pa.ListArray,
    n_terms: int,
    residuals: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Return each term's maximum pair statistic. Each task screens one block against all blocks."""
    broadcast_data = spark.sparkContext.broadcast(
        (features, np.array([residuals, variances], np.float32))
    )
    block_size = PAIR_BLOCK_TERMS
    blocks = [
        range(start, min(start + block_size, n_terms))
        for start in range(0, n_terms, block_size)
    ]

    def screen_block(block: range) -> np.ndarray:
        return np.max(
            [
                _block_pair_statistics(*broadcast_data.value, block, other)
                for other in blocks
            ],
            axis=0,
        )

    return np.concatenate(
        spark.sparkContext.parallelize(blocks, len(blocks)).map(screen_block).collect()
    )


def _block_pair_statistics(
    features: pa.ListArray, moments: np.ndarray, left_block: range, right_block: range
) -> np.ndarray:
    """Return the maximum pair statistic over ``right_block`` for each term in ``left_block``."""

    def multi_hot_encode(batch: pa.ListArray, block: range) -> np.ndarray:
        terms, offsets = flatten_lists(batch)
        in_block = (terms >= block.start) & (terms < block.stop)
        indicators = np.zeros((len(batch), len(block)), np.float32)
        indicators[
            offsets_to_segment_ids(offsets)[in_block], terms[in_block] - block.start
        ] = 1
        return indicators

    residuals, variances = moments
    residual_sums, variance_sums = np.zeros(
        (2, len(left_block), len(right_block)), np.float32
    )
    for start in range(0, len(features), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        left = multi_hot_encode(features[batch], left_block).T
        right = multi_hot_encode(features[batch], right_block)
        residual_sums += (left * residuals[batch]) @ right
        variance_sums += (left * variances[batch]) @ right
    return (residual_sums**2 / np.maximum(variance_sums, 1e-6)).max(axis=1)


def _forward(
    model: ToxicityModel, terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's score and the sum of its factor vectors.

    Squaring the sum gives all pairwise interactions without enumerating the pairs.
    """
    factor_sums = segment_sums(model.factors[terms], offsets, np.float64)
    adjusted_weights = model.weights - (model.factors**2).sum(axis=1) / 2
    logits = (
        model.bias
        + segment_sums(adjusted_weights[terms], offsets, np.float64)
        + (factor_sums**2).sum(axis=1) / 2
    )
    return np.exp(-np.logaddexp(0, -logits)), factor_sums


def _gradients(
    model: ToxicityModel,
    penalty_scales: np.ndarray,
    features: pa.ListArray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Return the gradients of the regularized mean log loss for the bias, weights and factors."""
    terms, offsets = flatten_lists(features)
    scores, factor_sums = _forward(model, terms, offsets)
    logit_grads = (scores - labels) / len(labels)
    row_indices = offsets_to_segment_ids(offsets)
    weight_grads = np.bincount(terms, logit_grads[row_indices], len(model.weights))
    factor_grads = (FACTOR_PENALTY * penalty_scales - weight_grads)[
        :, None
    ] * model.factors
    for column, example_grads in zip(
        factor_grads.T, (logit_grads[:, None] * factor_sums).T
    ):
        column += np.bincount(terms, example_grads[row_indices], len(model.weights))
    return [
        logit_grads.sum(),
        weight_grads + WEIGHT_PENALTY * penalty_scales * np.sign(model.weights),
        factor_grads,
    ]


def _fit_adam(
    buckets: np.ndarray,
    term_stats: np.ndarray,
    features: pa.ListArray,
    labels: np.ndarray,
    rank: int,
    seed: int,
) -> ToxicityModel:
    """Fit the model with Adam on random minibatches, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    factors = rng.normal(0, 0.01, (len(buckets), rank))
    if not len(labels):
        return ToxicityModel(
            buckets, np.array(-np.inf), np.zeros(len(buckets)), factors
        )
    odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    model = ToxicityModel(
        buckets, np.array(np.log(odds)), np.zeros(len(buckets)), factors
    )
    penalty_scales = MIN_TEST_STATISTIC / term_stats / len(labels)
    parameters = model.bias, model.weights, model.factors
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.choice(len(labels), min(BATCH_SIZE, len(labels)), replace=False)
        gradients = _gradients(
            model, penalty_scales, features.take(batch), labels[batch]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
