"""Logistic regression on sparse features, regularised without standardisation.

Spark ML optimises in standardised space even with standardisation disabled. The effective penalty
on a rare term grows with every row that lacks it, so larger tables need more passes. This module
preconditions each weight by both the penalty and the feature variance, which converges to the same
optimum in a few dozen passes.
"""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, unwrap_udt

from leasecast.functions.labels import label_with_metadata
from leasecast.schema import CLASSES

# Convergence threshold on the gradient norm. It leaves the loss about 1e-10 above its minimum.
GRADIENT_TOLERANCE = 1e-5
REMEMBERED_STEPS = 20

# Upper bound on the second derivative of one example's log loss with respect to a class margin.
LOSS_CURVATURE = 0.25


class SparseLogisticRegression(Estimator):
    """Three-class logistic regression of ``label`` on sparse ``features`` with an L2 penalty."""

    def __init__(self, penalty: float):
        super().__init__()
        self.penalty = penalty

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        moments = Summarizer.metrics("mean", "variance").summary(col("features"))
        mean, variance = (
            vector.toArray() for vector in dataset.select(moments).first()[0]
        )
        scales = (
            np.append(self.penalty + LOSS_CURVATURE * variance, LOSS_CURVATURE) ** -0.5
        )

        def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return weights and intercepts. The last input column is the margin at the mean."""
            scaled = params * scales
            return scaled[:, :-1], scaled[:, -1] - scaled[:, :-1] @ mean

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, intercepts = unpack_params(params)
            loss, gradient = mean_log_loss(dataset, weights, intercepts)
            gradient[:, :-1] += self.penalty * weights - gradient[:, -1:] * mean
            return (
                loss + self.penalty * np.vdot(weights, weights) / 2,
                gradient * scales,
            )

        best_params = _minimise_lbfgs(objective, np.zeros((len(CLASSES), len(scales))))
        return _build_spark_model(dataset.sparkSession, *unpack_params(best_params))


def mean_log_loss(
    examples: DataFrame, weights: np.ndarray, intercepts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the mean log loss and its per-class gradient (intercept last) in a single pass."""
    num_classes, num_features = weights.shape
    class_cols = [f"class_{label}" for label in range(num_classes)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum the feature gradients, intercept gradient, loss and example count per class."""
        sums = np.zeros((num_classes, num_features + 3))
        for batch in batches:
            labels, values = (
                batch["label"].to_numpy(),
                batch["values"].flatten().to_numpy(),
            )
            col_idx = batch["indices"].flatten().to_numpy().astype(np.intp)
            row_idx = np.repeat(
                np.arange(len(batch)), batch["values"].value_lengths().to_numpy()
            )
            products = [
                np.bincount(row_idx, row[col_idx] * values, len(batch))
                for row in weights
            ]
            margins = np.stack(products) + intercepts[:, None]
            for label, log_prob in enumerate(margins - np.logaddexp.reduce(margins)):
                in_class = labels == label
                errors = np.exp(log_prob) - in_class
                sums[label, :num_features] += np.bincount(
                    col_idx, errors[row_idx] * values, num_features
                )
                sums[label, num_features:] += (
                    errors.sum(),
                    -log_prob[in_class].sum(),
                    in_class.sum(),
                )
        nonzero = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero, *(row[nonzero] for row in sums)], ["place", *class_cols]
        )

    vector = unwrap_udt("features")
    partial_sums = examples.select(
        col("label").cast("int"),
        *(vector[field].alias(field) for field in ("indices", "values")),
    ).mapInArrow(
        aggregate_partition,
        ", ".join(["place bigint", *(f"{name} double" for name in class_cols)]),
    )
    indices, *class_sums = (
        partial_sums.groupBy("place").sum(*class_cols).toArrow().columns
    )
    totals = np.zeros((num_classes, num_features + 3))
    totals[:, indices.to_numpy()] = [column.to_numpy() for column in class_sums]
    loss, num_rows = totals[:, -2:].sum(axis=0)
    return loss / num_rows, totals[:, :-2] / num_rows


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex function using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=REMEMBERED_STEPS)
    while np.linalg.norm(gradient) > GRADIENT_TOLERANCE:
        step, alphas = -gradient, []
        for param_diff, grad_diff in reversed(history):
            alphas.append(np.vdot(param_diff, step) / np.vdot(param_diff, grad_diff))
            step -= alphas[-1] * grad_diff
        for (param_diff, grad_diff), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - np.vdot(grad_diff, step) / np.vdot(param_diff, grad_diff)
            ) * param_diff
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * np.vdot(gradient, step):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if new_loss >= loss:
            break
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _build_spark_model(
    spark: SparkSession, weights: np.ndarray, intercepts: np.ndarray
) -> LogisticRegressionModel:
    """Build a Spark ML model with the given weights and intercepts.

    Models can only be created by fitting, so this fits dummy data with equal lower and upper bounds.
    """
    matrix = DenseMatrix(*weights.shape, weights.ravel("F"))
    vector = DenseVector(intercepts)
    bounds = {
        "lowerBoundsOnCoefficients": matrix,
        "upperBoundsOnCoefficients": matrix,
        "lowerBoundsOnIntercepts": vector,
        "upperBoundsOnIntercepts": vector,
    }
    # Spark ML drops the weights of zero-variance features, so the dummy features must vary.
    features = array_to_vector(
        array_repeat(col("label").cast("double"), weights.shape[1])
    )
    labels_df = spark.range(len(CLASSES), numPartitions=1).toDF("label")
    dummy_df = labels_df.select(label_with_metadata(), features.alias("features"))
    model = LogisticRegression(family="multinomial", maxIter=0, **bounds).fit(dummy_df)
    for name in bounds:
        model.clear(model.getParam(name))
    return model
