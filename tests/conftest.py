"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from sightmill.common import joins
from sightmill.queries import inputs
from sightmill.session import build_session
from tests import handmade


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        # Disable checksum files: they double the local file count, and each file spawns a process.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn384m -XX:MetaspaceSize=512m",
    }
    # Allow two attempts per task so tests can inject a failure into the first.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def handmade_dir(tmp_path_factory, data_root) -> str:
    folder = tmp_path_factory.mktemp("handmade")
    handmade.write_tables(folder, models_from=data_root / "sf0.001")
    return str(folder)


@pytest.fixture(scope="session", params=["handmade_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def network(spark, sample_dir):
    return inputs.network(spark, sample_dir)


@pytest.fixture(scope="session")
def forest(spark, sample_dir):
    return inputs.read_forest(spark, sample_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force small tables through the large-table code paths: many partitions, salting and tiling."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    monkeypatch.setattr(joins.LookupTable, "is_small", False)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(joins, "BYTES_PER_PART", 10_000)
    monkeypatch.setattr(joins, "CLASSES_PER_TILE", 3)
