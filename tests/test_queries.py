"""Tests comparing each query that has a SQL equivalent against its reference SQL run in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom.operators.sharding import HOT_KEY_ROWS_SETTING
from creditloom.queries import analytics, no_hit, reports, standard, workflows
from creditloom.queries.statements import StatementRegistry
from tests.builders import settings, write_tables
from tests.compare import assert_same_rows, run_sql

STATEMENTS = StatementRegistry()
QUERIES = {
    name: query
    for module in (standard, no_hit, reports, workflows, analytics)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in STATEMENTS
}
# Simulate large tables on small test data: disable automatic broadcast joins and force hot-key splitting.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    HOT_KEY_ROWS_SETTING: 200,
}


def check(spark, name, data_dir):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
    )


@pytest.fixture(scope="module")
def edge_checks(request, spark, edge_dir):
    """Run the selected edge-value comparisons concurrently, since each one leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.originalname == "test_on_edge_values"
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = [test.callspec.params["name"] for test in tests]
        return {name: pool.submit(check, spark, name, edge_dir) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_on_edge_values(edge_checks, name):
    edge_checks[name].result()


@pytest.mark.parametrize(
    "name",
    ["underwrite", "underwrite_no_hit", "triage", "final_approvals", "sync_appraisal"],
)
def test_on_realistic_data(spark, larger_sample_dir, name):
    check(spark, name, larger_sample_dir)


@pytest.mark.parametrize(
    "name",
    ["clean_tradelines", "no_hit_loanwise", "income_reassessment", "repull_changes"],
)
def test_with_hot_keys_split(spark, edge_dir, name):
    with settings(spark, LARGE_SCALE_CONF):
        check(spark, name, edge_dir)


@pytest.mark.parametrize(
    "name",
    [
        "check_failures",
        "run_metrics",
        "policy_sensitivity",
        "obligation_report",
        "history_replay",
    ],
)
def test_on_empty_tables(spark, tmp_path, name):
    check(spark, name, write_tables(tmp_path, policy_sheet=[], policy_lists=[]))
