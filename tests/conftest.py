from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import replace

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tallyhouse import Warehouse, build_session, load_config, run
from tallyhouse.queries.replay import land_archive_as_csv
from tests import archives

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # Tests run many short jobs, for which the optimising JIT costs more than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """An empty warehouse with the default banking configuration."""
    paths = {
        "landing_path": str(tmp_path / "landing"),
        "warehouse_path": str(tmp_path / "tables"),
    }
    return Warehouse(spark, replace(load_config(), **paths))


@pytest.fixture(scope="session")
def sample_archive() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return archives.write_archive(
        tmp_path_factory.mktemp("awkward"), **archives.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def awkward_warehouse(spark: SparkSession, awkward_archive: str) -> Warehouse:
    """A warehouse with the edge-case archive landed as CSV and loaded into all three layers."""
    csv_warehouse = land_archive_as_csv(spark, awkward_archive)
    run(csv_warehouse, ["bronze", "silver", "gold"])
    return csv_warehouse


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return archives.write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=["sample_archive", "awkward_archive", "empty_archive"], scope="module"
)
def archive(request) -> str:
    """An archive path, parametrized over the sample, edge-case and empty archives."""
    return request.getfixturevalue(request.param)
