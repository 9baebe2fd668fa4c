"""Baseline models to compare with the random forest. Each is a Spark ML ``PipelineModel``."""

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    RegexTokenizer,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from leasecast.functions.labels import label_with_metadata
from leasecast.functions.text import TERM_PATTERN
from leasecast.operators.regression import SparseLogisticRegression
from leasecast.recipe import FIT_SEED
from leasecast.runtime import repartition_for_fitting, cached
from leasecast.schema import CLASSES, SLOTS

# Small enough to keep optimiser steps cheap, large enough to limit collisions between common terms.
DESCRIPTION_BUCKETS = 1 << 15
DESCRIPTION_PENALTY = 1.0

ROWS_PER_TASK = 20_000

# Spark ML's optimiser makes hundreds of passes over descriptions. Up to this size, none shuffles.
FEW_DESCRIPTIONS = 2 * ROWS_PER_TASK

# Run regressions until the loss converges, with effectively no iteration limit.
UNTIL_CONVERGED = {"family": "multinomial", "maxIter": 2**31 - 1}


def _build_vectorizer_stages() -> list[Transformer]:
    """Build stages that map ``slots`` to ``features``, using asinh to damp price and room outliers."""
    scaled_columns = [f"scaled_{name}" for name in SLOTS]
    scaled_sql = ", ".join(
        f"asinh(slots[{slot}]) AS {name}" for slot, name in enumerate(scaled_columns)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {scaled_sql} FROM __THIS__"),
        VectorAssembler(inputCols=scaled_columns, outputCol="features"),
    ]


def _fit_pipeline(
    vectorizers: list[Transformer],
    estimators: list[Estimator],
    training: DataFrame,
    key: str,
    classes: int = len(CLASSES),
) -> PipelineModel:
    """Vectorize and cache the training data, fit ``estimators``, and return the full pipeline.

    If ``training`` is empty, the model predicts uniform class probabilities.
    """
    row_count = training.count()
    if not row_count:
        uniform_sql = f"SELECT *, array_repeat(1d / {classes}, {classes}) AS probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=uniform_sql)])
    partitioned = repartition_for_fitting(
        training, [key], tasks=row_count / ROWS_PER_TASK
    )
    vectors = PipelineModel(vectorizers).transform(partitioned)
    with cached(
        vectors.select(vectorizers[-1].getOutputCol(), label_with_metadata(classes))
    ) as examples:
        return PipelineModel(
            [*vectorizers, *Pipeline(stages=estimators).fit(examples).stages]
        )


def train_logistic(training: DataFrame, key: str) -> PipelineModel:
    """Train a three-class logistic regression on ``slots`` using L-BFGS."""
    regression = LogisticRegression(regParam=0.01, **UNTIL_CONVERGED)
    return _fit_pipeline(
        _build_vectorizer_stages(),
        [regression],
        training.select(key, "label", "slots"),
        key,
    )


def train_boosting(training: DataFrame, key: str) -> PipelineModel:
    """Train gradient-boosted trees on ``slots``. The ``label`` must be 0 or 1."""
    gbt = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=FIT_SEED)
    return _fit_pipeline(
        _build_vectorizer_stages(),
        [gbt],
        training.select(key, "label", "slots"),
        key,
        classes=2,
    )


def train_on_descriptions(training: DataFrame, key: str) -> PipelineModel:
    """Train a three-class logistic regression using only the TF-IDF weights of ``description``.

    The weights aren't standardised, as that would undo the IDF and overfit to rare terms.
    """
    vectorizers = [
        RegexTokenizer(
            inputCol="description",
            outputCol="terms",
            pattern=TERM_PATTERN,
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="terms", outputCol="term_counts", numFeatures=DESCRIPTION_BUCKETS
        ),
    ]
    if training.count() > FEW_DESCRIPTIONS:
        regression = SparseLogisticRegression(DESCRIPTION_PENALTY)
    else:
        regression = LogisticRegression(
            regParam=DESCRIPTION_PENALTY, standardization=False, **UNTIL_CONVERGED
        )
    estimators = [IDF(inputCol="term_counts", outputCol="features"), regression]
    return _fit_pipeline(
        vectorizers, estimators, training.select(key, "label", "description"), key
    )


def with_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's ``probabilities``, an array with one entry per class."""
    scored = model.transform(df)
    probability = col("probability")
    if not isinstance(scored.schema["probability"].dataType, ArrayType):
        probability = vector_to_array(probability)
    return scored.select(*df.columns, probability.alias("probabilities"))
