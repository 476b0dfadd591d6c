"""Compare every exact-result query with its reference SQL on sample, messy and empty sources."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from offermart.queries import QUERIES
from tests.support import LARGE_INPUT_SETTINGS, assert_matches_sql, get_physical_plan

# A query's reference SQL is the uppercase constant of the same name in its package's `sql` module.
STATEMENTS = {
    name.lower(): statement
    for package in ("plans", "jobs", "audits", "analytics", "graphs", "streaming")
    for name, statement in vars(import_module(f"offermart.{package}.sql")).items()
    if name.isupper() and name.lower() in QUERIES
}

SETTINGS = {"sample_dir": {}, "messy_dir": LARGE_INPUT_SETTINGS, "empty_dir": {}}
FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def compare(spark, name, source_dir, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, source_dir)
    assert not [
        node for node in FORBIDDEN_PLAN_NODES if node in get_physical_plan(result_df)
    ]
    return assert_matches_sql(result_df, STATEMENTS[name], source_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    source_dirs = {folder: request.getfixturevalue(folder) for _, folder in cases}
    pool = ThreadPoolExecutor(5)
    yield {
        (name, folder): pool.submit(
            compare, spark, name, source_dirs[folder], SETTINGS[folder]
        )
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SETTINGS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, folder):
    row_count = comparisons[name, folder].result()
    assert row_count > 0 or folder == "empty_dir"


def test_only_sketches_and_models_lack_reference_sql():
    for name in QUERIES.keys() - STATEMENTS.keys():
        assert QUERIES[name].__module__.startswith(
            ("offermart.models", "offermart.analytics.sketches")
        )
