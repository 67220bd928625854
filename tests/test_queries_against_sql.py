"""Tests that each catalog query with reference SQL returns the same rows, columns and types."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from ledgerflow.queries.catalog import discover_queries
from tests.helpers import LARGE_DATA_SETTINGS, assert_tables_equal, run_sql

QUERIES = discover_queries()


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


CASES = [
    pytest.param(name, tables, plans, id=f"{name}-{tables}-{plans}")
    for tables, plans in (
        ("sample_folder", "default"),
        ("awkward_folder", "as_if_large"),
        ("empty_folder", "default"),
    )
    for name in QUERIES
    if get_reference_sql(name)
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries in a thread pool, since wait time dominates on tiny tables."""
    sessions = {"default": spark, "as_if_large": spark.newSession()}
    for setting, value in LARGE_DATA_SETTINGS.items():
        sessions["as_if_large"].conf.set(setting, value)

    def submit_query(name, tables, plans):
        folder = request.getfixturevalue(tables)
        return pool.submit(lambda: QUERIES[name](sessions[plans], folder).toArrow())

    pool = ThreadPoolExecutor(max_workers=6)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    yield {item.name: submit_query(**item.callspec.params) for item in selected_tests}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables", "plans"), CASES)
def test_query_matches_reference_sql(request, results, name, tables, plans):
    expected = run_sql(request.getfixturevalue(tables), get_reference_sql(name))
    assert_tables_equal(results[request.node.name].result(), expected)
