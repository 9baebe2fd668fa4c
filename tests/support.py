"""Helpers for building input tables and comparing results."""

import math
import re
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from leasecast.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

# Force small test inputs onto the execution paths used for large datasets.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Append one Parquet file with the given rows to each named input table."""
    for name, rows in tables.items():
        fields = (field.split() for field in TABLE_SCHEMAS[name].split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        folder = Path(data_dir, f"{name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{uuid.uuid4()}.parquet"
        )
    return str(data_dir)


def write_plain_files(data_dir, files: list[dict]) -> str:
    """Write each ``column_files`` row as a plain file named after its file ID."""
    for file in files:
        folder = Path(
            data_dir, file["dataset"], f"{file['dataset']}_{file['column_name']}"
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{file['file_id']:05d}.json").write_bytes(file["body"].encode())
    return str(data_dir)


def read_table_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.7g}")
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of plain tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order and within floating-point tolerance."""
    actual, expected = (
        (
            rows_of(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)

    def get_fields(table: pa.Table) -> list:
        return [
            (f.name, getattr(f.type, "value_type", f.type), f.type.id)
            for f in table.schema
        ]

    assert get_fields(actual) == get_fields(
        expected
    ), f"{actual.schema} is not {expected.schema}"
    assert_same_rows(
        *([row.values() for row in t.to_pylist()] for t in (actual, expected))
    )


def read_text_lines(folder) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_executed_plans(spark):
    """Yield a list that is filled on exit with the physical plans of the block's queries."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    previous_id = get_last_execution_id()
    yield plans
    new_executions = (
        store.execution(i) for i in range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans.extend(
        run.get().physicalPlanDescription() for run in new_executions if run.isDefined()
    )


@contextmanager
def capture_record_counts(spark):
    """Yield a counter filled on exit with the block's "read", "shuffled" and "written" counts."""
    context, totals = spark._jsc.sc(), Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield totals
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            totals["read"] += stage.inputRecords()
            totals["shuffled"] += stage.shuffleWriteRecords()
            totals["written"] += stage.outputRecords()


def max_generated_method_size(df: DataFrame) -> int:
    """Return the size in bytes of the largest codegen method of an already executed DataFrame."""
    debug = df.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    report = debug.codegenString(df._jdf.queryExecution().executedPlan())
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", report)), default=0)


@contextmanager
def override_conf(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def lose_executor_data(spark) -> None:
    """Simulate the loss of all executors by dropping every cached block and shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def tree_votes(nodes: list[dict], slots: list[float]) -> list[float]:
    """Return each tree's prediction for one example by traversing it from the root."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}

    def traverse(tree_no, node_no):
        node = nodes_by_key[tree_no, node_no]
        if node["is_leaf"]:
            return node["prediction"]
        value = slots[node["slot"]]
        left = (
            value in node["categories"]
            if node["categories"]
            else value <= node["threshold"]
        )
        return traverse(tree_no, 2 * node_no + (not left))

    return [
        traverse(tree_no, node_no)
        for tree_no, node_no in sorted(nodes_by_key)
        if node_no == 1
    ]


def is_in_city(point) -> bool:
    return None not in point and -74.05 < point[0] < -73.75 and 40.55 < point[1] < 40.95


def nearest_center_index(point, centers) -> int:
    """Find the nearest cluster center by brute force, returning 20 if outside the city."""
    if not is_in_city(point):
        return 20
    return min(
        range(len(centers)), key=lambda center_no: math.dist(point, centers[center_no])
    )
