"""Shared fixtures: a local Spark session and the test archives."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyferry.catalogs import Catalogs
from skyferry.session import build_session
from skyferry.sources.archive import Archive
from skyferry.sources.store import FactStore, Reports
from tests.odd_rows import write_archive_with_edge_cases

pytest.register_assert_rewrite("tests.comparison")


def get_test_data_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "skyferry-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # With many short tests, the JVM's optimizing compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "Europe/Oslo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to the smallest archive, with edge-case rows added."""
    folder = tmp_path_factory.mktemp("archive")
    write_archive_with_edge_cases(get_test_data_dir("sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return the path to an archive large enough to evaluate estimates and models."""
    return str(get_test_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(spark, data_dir)


@pytest.fixture(scope="session")
def catalogs(archive: Archive) -> Catalogs:
    return archive.catalogs


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> FactStore:
    return FactStore(spark, str(tmp_path / "store"))


@pytest.fixture
def filled_store(store: FactStore, archive: Archive) -> FactStore:
    store.adopt(archive.path("stored_facts"))
    return store


@pytest.fixture
def reports(tmp_path: Path) -> Reports:
    return Reports(str(tmp_path / "reports"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
