"""Shared fixtures for Spark sessions and test data directories."""

import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from crankwatch.session import CHECKPOINT_DIR, build_session
from crankwatch.settings import BROADCAST_BYTES, ROWS_PER_TASK, TABLE_SHARDS
from tests import fleet
from tests.compare import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST and a half-hour offset, to catch time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Create a session that forces large-data code paths: nearly every group is split and no lookup is broadcast."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "25")
    session.conf.set(BROADCAST_BYTES, "0")
    return session


@pytest.fixture(scope="session")
def sharding_spark(spark) -> SparkSession:
    """Create a session that shards new tables, as on a large cluster."""
    session = spark.newSession()
    session.conf.set(TABLE_SHARDS, "3")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return fleet.write_tables(
        tmp_path_factory.mktemp("awkward"), fleet.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return fleet.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def shuffles_per_write(monkeypatch) -> list[int]:
    """Record the number of shuffles in the plan of each ``DataFrameWriter.save`` call during the test."""
    counts, original_save = [], DataFrameWriter.save

    def save_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        counts.append(
            len(
                re.findall(
                    r"^\(\d+\) Exchange", get_physical_plan(writer._df), re.MULTILINE
                )
            )
        )
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return counts


@pytest.fixture(scope="session")
def case_pool() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def alongside(request, case_pool) -> Callable[[Callable[..., None]], None]:
    """Run all selected cases of a parametrised test concurrently and report the current case's result.

    Small Spark jobs spend most of their time in query planning, so this is several times faster than running serially.
    """
    pool, futures = case_pool

    def run(test_body: Callable[..., None]) -> None:
        if request.node.nodeid not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item.nodeid] = pool.submit(
                        test_body, **item.callspec.params
                    )
        futures[request.node.nodeid].result()

    return run
