"""Test that each job with a reference SQL definition returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from martsmith.catalog import discover_batch_jobs
from martsmith.definitions import load_definition, has_definition
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_results_equal,
    run_sql,
    sample_data,
)

# Surrogate key values are implementation-defined. Other tests check their invariants.
SURROGATE_KEY_COLUMNS = {"regis_key", "child_key", "old_key"}

JOBS = {
    name: job for name, job in discover_batch_jobs().items() if has_definition(name)
}

# The edge-case dataset has no customers or orders.
CASES = [(name, "sample_data") for name in JOBS]
CASES += [
    (name, "odd_rows_with_heavy_keys_split")
    for name in JOBS
    if name != "configured_sql_target"
]


def check(spark, name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, load_definition(name))
    assert_results_equal(
        JOBS[name](spark, data_dir).drop(
            *SURROGATE_KEY_COLUMNS - set(expected.column_names)
        ),
        expected,
    )


@pytest.fixture(scope="module")
def running_checks(request, spark, odd_data) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since jobs on small inputs spend most of their time waiting."""
    large_data_session = spark.newSession()
    for setting, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(setting, value)
    inputs = {
        "sample_data": (spark, sample_data("sf0.001")),
        "odd_rows_with_heavy_keys_split": (large_data_session, odd_data),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)

    def submit_check(name: str, data: str) -> Future:
        session, data_dir = inputs[data]
        return pool.submit(check, session, name, data_dir)

    yield {
        (case["name"], case["data"]): submit_check(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(running_checks, name, data):
    running_checks[name, data].result()
