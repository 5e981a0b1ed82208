"""Run every job on sample, edge-case and empty tables and compare it to its SQL, if any."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from remitlake.jobs import get_all_jobs, load_equivalent_sql
from remitlake.session import session_defaults
from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS

JOBS = get_all_jobs()
SNAPSHOTS = {"small_dir": {}, "tangled_dir": LARGE_DATA_SETTINGS, "empty_dir": {}}


def check_job(spark: SparkSession, name: str, folder: str, settings: dict) -> None:
    session = spark.newSession()
    with session_defaults(session, settings):
        result = JOBS[name](session, folder)
        sql = load_equivalent_sql(JOBS[name])
        if sql is None:
            result.collect()
        else:
            assert_matches_sql(result, sql, folder)


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since query planning dominates on small inputs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["snapshot"]): pool.submit(
            check_job,
            spark,
            case["name"],
            request.getfixturevalue(case["snapshot"]),
            SNAPSHOTS[case["snapshot"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name, snapshot):
    checks[name, snapshot].result()
