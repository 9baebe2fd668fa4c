"""Train the random forest that predicts interest level.

A forest is a table with one row per node. The root of a tree is node 1, and the children of node n
are 2n (left) and 2n + 1. An example goes left if its value in feature ``slot`` is in ``categories``
or, when that list is empty, is at most ``threshold``. Splits are stored as raw feature values, so
scoring needs no additional metadata.
"""

import json
import math
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    col,
    desc,
    from_json,
    get,
    lit,
    pmod,
    reverse,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from leasecast import recipe
from leasecast.functions.labels import label_with_metadata
from leasecast.operators import binned_trees
from leasecast.operators.ordered import top_n_per_group
from leasecast.runtime import (
    repartition_for_fitting,
    cached,
    checkpoint,
    run_concurrently,
    new_scratch_path,
    create_local_df,
)
from leasecast.schema import CLASSES, LOW, SLOTS, TABLE_SCHEMAS

# A trained forest also records each node's class proportions and Gini impurity decrease.
NODES = (
    f"{TABLE_SCHEMAS['saved_forest']}, shares array<double>, impurity_decrease double"
)

# Trees are independent, so they are split across concurrent fits. This overlaps computation with
# planning the next tree level, which dominates the runtime of a single fit of all trees.
CONCURRENT_FITS = 8
MIN_TREES_PER_FIT = 25

# Each bulk (binned-tree) fit scans and prepares all examples at every level, so run only enough
# fits to reach this many tasks per core.
BULK_TASKS_PER_CORE = 2

# Each task sends statistics for every active node, regardless of its row count.
ROWS_PER_TASK = 50_000

# Spark ML processes each row separately for each tree. Above this row count, use the binned-tree
# trainer, which aggregates rows in bulk.
FEW_COPIES = 2 * ROWS_PER_TASK

# Below this cardinality, Spark evaluates every category subset on a slower code path. Declaring
# unused categories avoids that path for binary features without changing their only possible split.
MIN_DECLARED_CATEGORIES = 6

Categories = dict[int, list[float | None]]


class _LazyForestModel(RandomForestClassificationModel):
    """Spark ML forest model that wraps its trees lazily, saving seconds per fit."""

    @property
    def trees(self):
        return super().trees


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def learn_categories(
    examples: DataFrame, counts: DataFrame | None = None
) -> Categories:
    """Return each categorical slot's values by descending frequency, capped at the bin count.

    If a slot has more values than bins, the last category is None and covers all rarer values.
    Values such as month 12 or 25 bathrooms therefore neither fail training nor drop an example, and
    1.5 bathrooms is its own category. Pass the output of ``count_values`` as ``counts`` to avoid
    scanning ``examples``.
    """
    slots = list(recipe.CATEGORICAL_ARITIES)
    max_bins = recipe.FOREST_BINS
    if counts is None:
        counts = binned_trees.count_values(examples, slots)
    counts = counts.filter(col("slot").isin(slots))
    top_values = top_n_per_group(counts, ["slot"], [desc("n"), "value"], max_bins + 1)
    categories: Categories = {}
    for row in sorted(top_values.collect(), key=lambda row: (row.slot, row.place)):
        categories.setdefault(row.slot, []).append(row.value)
    return {
        s: [*v[: max_bins - 1], None] if len(v) > max_bins else v
        for s, v in categories.items()
    }


def _categories_literal(categories: Categories) -> Column:
    """Build an array literal of each slot's categories, with empty arrays for continuous slots."""
    categories_json = json.dumps(
        [categories.get(slot, []) for slot in range(len(SLOTS))]
    )
    return from_json(lit(categories_json), "array<array<double>>")


def to_indexed_vector(categories: Categories) -> Column:
    """Convert ``slots`` to a ``features`` vector with indexed categories and ML metadata."""

    def encode(value: Column, slot_categories: Column) -> Column:
        # An unknown value has position 0, which wraps around to the last category.
        index = pmod(array_position(slot_categories, value) - 1, size(slot_categories))
        return when(size(slot_categories) > 0, index).otherwise(value)

    # A slot's declared cardinality must not exceed the number of examples.
    min_arity = min(MIN_DECLARED_CATEGORIES, max(map(len, categories.values())))
    attributes = {
        "nominal": [
            {"idx": s, "num_vals": max(min_arity, len(v))}
            for s, v in categories.items()
        ],
        "numeric": [
            {"idx": slot} for slot in range(len(SLOTS)) if slot not in categories
        ],
    }
    metadata = {"ml_attr": {"num_attrs": len(SLOTS), "attrs": attributes}}
    vector = array_to_vector(zip_with("slots", _categories_literal(categories), encode))
    return vector.alias("features", metadata=metadata)


def fit_trees(
    train_df: DataFrame, trees: int, depth: int, seed: int
) -> RandomForestClassificationModel:
    """Fit a Spark ML random forest on the ``label`` and ``features`` columns."""
    return _LazyForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=recipe.FOREST_BINS,
        impurity=recipe.FOREST_IMPURITY,
        featureSubsetStrategy=str(recipe.FOREST_SLOTS_PER_SPLIT),
        cacheNodeIds=True,
        seed=seed,
    ).fit(train_df)


def export_trees(
    spark: SparkSession, model: RandomForestClassificationModel
) -> DataFrame:
    """Return a model's nodes in Spark ML's saved format, the only one accessible from Python."""
    model_path = new_scratch_path(spark)
    model.write().session(spark).save(model_path)
    saved_df = spark.read.parquet(f"{model_path}/data")
    return saved_df.select(col("treeID").alias("tree_no"), "nodeData.*")


def node_table(exported_df: DataFrame, categories: Categories) -> DataFrame:
    """Convert exported trees to a node table over raw values, routing unknown categories right."""
    slot = col("split.featureIndex")
    split_values = col("split.leftCategoriesOrThreshold")
    values = get(_categories_literal(categories), slot)
    is_leaf = col("leftChild") < 0
    is_categorical = col("split.numCategories") > 0
    swap_children = is_categorical & array_contains(split_values, size(values) - 1)
    left_values = array_compact(
        transform(split_values, lambda idx: get(values, idx.cast("int")))
    )
    right_values = array_except(array_compact(values), left_values)
    split_categories = when(swap_children, right_values).otherwise(left_values)
    children = array("leftChild", "rightChild")
    num_samples = sum(col("impurityStats")[label] for label in CLASSES)
    nodes = exported_df.select(
        "tree_no",
        "id",
        when(swap_children, reverse(children)).otherwise(children).alias("children"),
        is_leaf.alias("is_leaf"),
        slot.alias("slot"),
        when(is_leaf | is_categorical, 0.0)
        .otherwise(split_values[0])
        .alias("threshold"),
        when(is_categorical, split_categories).otherwise(array()).alias("categories"),
        "prediction",
        transform("impurityStats", lambda count: try_divide(count, num_samples)).alias(
            "shares"
        ),
        when(is_leaf, 0.0)
        .otherwise(col("gain") * num_samples)
        .alias("impurity_decrease"),
    )

    def assign_node_numbers(tree: pa.Table) -> pa.Table:
        """Add ``node_no``. Spark's IDs start at 0 with parents first; a leaf's child IDs are -1."""
        tree = tree.sort_by("id")
        numbers = [1] * len(tree)
        child_ids = (
            tree["children"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
        )
        for parent, (left, right) in enumerate(child_ids.tolist()):
            if left >= 0:
                numbers[left], numbers[right] = (
                    2 * numbers[parent],
                    2 * numbers[parent] + 1,
                )
        return tree.append_column("node_no", pa.array(numbers, pa.int32()))

    output_schema = StructType([*nodes.schema]).add("node_no", "integer")
    trees = nodes.groupBy("tree_no").applyInArrow(assign_node_numbers, output_schema)
    return trees.select(*StructType.fromDDL(NODES).names)


def train_forest(
    copies: DataFrame,
    key: str,
    trees: int = recipe.FOREST_TREES,
    depth: int = recipe.FOREST_DEPTH,
) -> DataFrame:
    """Train a random forest on ``label`` and ``slots`` and return its node table.

    ``key`` is the example ID column. The input is scanned twice, so it should be materialized or
    cheap to recompute. Empty input yields a single leaf with a uniform class distribution.
    """
    spark = copies.sparkSession
    counts = checkpoint(binned_trees.count_values(copies, range(len(SLOTS))))
    row_count_df = counts.filter(col("slot") == 0).agg(F.sum("n"))
    get_categories = partial(learn_categories, copies, counts)
    (rows,), categories = run_concurrently(spark, row_count_df.first, get_categories)
    if not rows:
        uniform = [1 / len(CLASSES)] * len(CLASSES)
        return create_local_df(
            spark, [(0, 1, True, -1, 0.0, [], float(LOW), uniform, 0.0)], NODES
        )

    fit = (
        partial(_fit_with_binned_trees, counts)
        if rows > FEW_COPIES
        else _fit_with_spark_ml
    )
    exported_dfs = fit(copies, key, rows, categories, trees, depth)
    return node_table(reduce(DataFrame.unionByName, exported_dfs), categories)


def _num_concurrent_fits(trees: int) -> int:
    return max(1, min(CONCURRENT_FITS, trees // MIN_TREES_PER_FIT))


def _bulk_fits(trees: int, rows: int, cores: int) -> int:
    """Choose the number of bulk fits for the cluster size; it does not affect the trained trees."""
    tasks_per_fit = math.ceil(rows / binned_trees.ROWS_PER_TASK)
    return min(
        _num_concurrent_fits(trees),
        BULK_TASKS_PER_CORE * math.ceil(cores / tasks_per_fit),
    )


def _fit_with_spark_ml(
    copies: DataFrame,
    key: str,
    rows: int,
    categories: Categories,
    trees: int,
    depth: int,
) -> list[DataFrame]:
    spark = copies.sparkSession
    num_fits = _num_concurrent_fits(trees)
    partitioned_df = repartition_for_fitting(copies, [key], tasks=rows / ROWS_PER_TASK)
    with cached(
        partitioned_df.select(label_with_metadata(), to_indexed_vector(categories))
    ) as train_df:

        def run_fit(fit_no: int) -> DataFrame:
            num_trees = len(range(fit_no, trees, num_fits))
            model = fit_trees(
                train_df, num_trees, depth, seed=recipe.FIT_SEED + (fit_no << 32)
            )
            tree_no = col("tree_no") * num_fits + fit_no
            return export_trees(spark, model).withColumn("tree_no", tree_no)

        return run_concurrently(
            spark, *(partial(run_fit, fit_no) for fit_no in range(num_fits))
        )


def _fit_with_binned_trees(
    counts: DataFrame,
    copies: DataFrame,
    key: str,
    rows: int,
    categories: Categories,
    trees: int,
    depth: int,
) -> list[DataFrame]:
    spark = copies.sparkSession
    num_fits = _bulk_fits(trees, rows, spark.sparkContext.defaultParallelism)
    continuous_slots = [slot for slot in range(len(SLOTS)) if slot not in categories]
    thresholds = binned_trees.learn_thresholds(copies, rows, continuous_slots, counts)
    binned = binned_trees.bin_examples(copies, key, rows, categories, thresholds)

    def run_fit(fit_no: int) -> binned_trees.Trees:
        return binned_trees.grow_trees(
            binned, range(fit_no, trees, num_fits), depth, categories
        )

    results = run_concurrently(
        spark, *(partial(run_fit, fit_no) for fit_no in range(num_fits))
    )
    return [
        binned_trees.to_spark_ml_nodes(
            spark, reduce(or_, results), categories, thresholds
        )
    ]


def prune_to_depth(nodes: DataFrame, depth: int) -> DataFrame:
    """Prune the forest to ``depth``, which is equivalent to training with that maximum depth.

    Trees grow greedily from the root, so their upper levels don't depend on the maximum depth.
    """
    node_no = col("node_no")
    upper_levels = nodes.filter(node_no < 2 ** (depth + 1))
    return upper_levels.withColumn("is_leaf", col("is_leaf") | (node_no >= 2**depth))


def slot_importances(nodes: DataFrame) -> list[float]:
    """Return each slot's normalized impurity decrease, averaged over the trees that have splits."""
    decrease = col("impurity_decrease")
    importance = try_divide(
        decrease, F.sum(decrease).over(Window.partitionBy("tree_no"))
    )
    splits = (
        nodes.filter(~col("is_leaf")).select("slot", importance.alias("share")).dropna()
    )
    importance_by_slot = dict(splits.groupBy("slot").sum("share").collect())
    total = sum(importance_by_slot.values()) or 1.0
    return [importance_by_slot.get(slot, 0.0) / total for slot in range(len(SLOTS))]
