"""Check each job that has a DuckDB reference query against that query's result."""

import importlib
import importlib.util

import pytest

from leasecast.cli import JOBS
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    max_generated_method_size,
    physical_plan,
    override_conf,
)

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
HUGE_METHOD_LIMIT = 8000


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_data(spark, medium_dir, name):
    result = JOBS[name](spark, medium_dir)
    assert_matches_sql(result, get_reference_sql(name), medium_dir)
    plan = physical_plan(result)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in plan
    assert max_generated_method_size(result) <= HUGE_METHOD_LIMIT


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast_joins(spark, awkward_dir, name):
    with override_conf(spark, LARGE_DATA_CONF):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), get_reference_sql(name), empty_dir)
