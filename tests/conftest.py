from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from remitlake.operators.skew import HOT_KEY_ROWS_SETTING
from remitlake.session import build_session, session_defaults
from remitlake.sources.filesystem import Location
from remitlake.sources.warehouse import Warehouse
from tests.builders import write_snapshot, write_edge_case_snapshot

# Exercise large-table code paths on small inputs: a low hot-key threshold and no auto-broadcast.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Share generated code across the many sessions these tests create.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("tangled"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(folder: Location) -> Warehouse:
    return Warehouse(folder / "warehouse")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_defaults(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
