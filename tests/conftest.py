from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgerloom import build_session
from ledgerloom.scaling import joins
from ledgerloom.sources import arrow_folder
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=512m",
        # Use multiple partitions even for tiny data, to exercise slicing, salting and chunking.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a time zone with daylight saving to catch results that depend on the session zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tables, tmp_path_factory) -> str:
    """Return the path to the sample tables extended with ties, hot keys, cycles and odd values."""
    return write_edge_case_tables(tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture(params=["arrow", "hadoop"])
def client(request, monkeypatch) -> str:
    """Run the test with each filesystem client: Arrow in Python tasks, then Spark's Hadoop client."""
    if request.param == "hadoop":
        monkeypatch.setattr(arrow_folder, "SCHEMES", {})
    return request.param


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-data code paths: lower the hot key threshold and disable broadcast joins."""
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    configure("spark.sql.shuffle.partitions", "12")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
