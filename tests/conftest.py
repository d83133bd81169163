"""Shared fixtures for Spark sessions, datasets and query results."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from acquaint import settings
from acquaint.session import build_session
from tests.cases import Case, Outcome
from tests.comparison import connect_duckdb
from tests.losses import ExecutorLossSimulator
from tests.odd_tables import generate_edge_case_tables, write_tables

# Thresholds low enough that small test tables exercise the large-table code paths.
CLUSTER_SETTINGS = {
    settings.BROADCAST_BYTES.key: "0",
    settings.TILE_ROWS.key: "8",
    settings.HOT_VERTEX_ARCS.key: "8",
    settings.HUB_DEGREE.key: "3",
    settings.RESIDUAL_EDGES.key: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with minimal codegen and JIT, as the tests run thousands of tiny stages."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.codegen.wholeStage": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """A session with broadcast joins disabled and very low hot-key thresholds."""
    session = spark.newSession()
    for key, value in CLUSTER_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "cluster"])
def either_strategy(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrise a test over the ``spark`` and ``cluster`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each dataset name to its directory of standard tables."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sf0.001": str(data_root / "sf0.001"),
        "sf0.01": str(data_root / "sf0.01"),
        "sf0.1": str(data_root / "sf0.1"),
        "dirty": str(data_root / "odd"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def running_cases(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    cluster: SparkSession,
    data_dirs: dict[str, str],
) -> Iterator[dict[Case, Future]]:
    """Run all selected tests' cases concurrently, as one small query cannot saturate a machine."""

    def run_case(case: Case) -> pa.Table:
        return case.query(
            cluster if case.as_cluster else spark, data_dirs[case.data]
        ).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(
        params["outcome"] for params in test_params if "outcome" in params
    )
    pool = ThreadPoolExecutor(min(os.cpu_count(), 7))
    yield {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(
    request: pytest.FixtureRequest,
    running_cases: dict[Case, Future],
    data_dirs: dict[str, str],
) -> Outcome:
    """The result of the case that the test is parametrised with."""
    case = request.param
    return Outcome(
        case, running_cases[case].result(), connect_duckdb(data_dirs[case.data])
    )


@pytest.fixture
def losses(
    spark: SparkSession,
    running_cases: dict[Case, Future],
    monkeypatch: pytest.MonkeyPatch,
) -> ExecutorLossSimulator:
    """Simulate executor loss after each materialised table.

    This affects all queries, so wait for the background cases to finish first.
    """
    wait(running_cases.values())
    return ExecutorLossSimulator(spark, monkeypatch)


@pytest.fixture(autouse=True)
def _start_cases_early(running_cases: dict[Case, Future]) -> None:
    """Start the cases in the background so that they overlap with earlier tests."""


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that wait for one case late, and tests that wait for all cases last."""
    for fixture in ("outcome", "losses"):
        items.sort(
            key=lambda item, name=fixture: name in getattr(item, "fixturenames", ())
        )
