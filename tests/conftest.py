"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from salesmart.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a daylight saving time zone to expose unintended time zone conversions."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-Duser.timezone=America/Havana",
        f"-Dderby.system.home={tmp_dir}",
        # Tune GC for thousands of tiny jobs, which run fastest in a small, reused heap.
        "-XX:+UseParallelGC",
        "-XX:+IgnoreUnrecognizedVMOptions",
        "-XX:+UseTransparentHugePages",
        "-Xmn700m",
    ]
    session = build_session(
        "local[*]",
        settings={
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.driver.memory": "3g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/Havana",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast threshold to force the query plans used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def _get_sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
