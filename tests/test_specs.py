"""Tests that every job with an exact result matches its SQL specification."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest

from duetide.catalog import JOBS
from duetide.specs import has_spec
from tests.support import CLUSTER_LIKE_CONF, assert_matches_spec

# Maps each source fixture name to the Spark session configuration used with it.
SPARK_CONF_BY_SOURCE = {
    "sample": {},
    "awkward_source": CLUSTER_LIKE_CONF
    | {"spark.sql.session.timeZone": "America/St_Johns"},
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[Callable[[str, str], dict[str, Future]]]:
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare_to_spec(name: str, source: str, spark_conf: dict[str, str]) -> None:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        assert_matches_spec(JOBS[name](session, source), name, source)

    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:

        @cache
        def submit_comparisons(fixture_name: str, source: str) -> dict[str, Future]:
            job_names = [
                case["name"] for case in cases if case["tables"] == fixture_name
            ]
            return {
                name: pool.submit(
                    compare_to_spec, name, source, SPARK_CONF_BY_SOURCE[fixture_name]
                )
                for name in job_names
            }

        yield submit_comparisons
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_spec(name)])
@pytest.mark.parametrize("tables", SPARK_CONF_BY_SOURCE)
def test_job_matches_sql_spec(request, comparisons, name, tables):
    comparisons(tables, request.getfixturevalue(tables))[name].result()
