import os
from pathlib import Path

import pytest

from orderlens import build_session, read_shop
from orderlens.session import session_settings
from tests.shops import edge_case_shop, patterned_shop, worked_example, write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        # The default checkpoint file manager spawns a process for every rename on the local filesystem.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def static_plans(spark):
    """Disable adaptive query execution and automatic broadcast joins so that they cannot mask data skew."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("awkward"), **edge_case_shop(seed=1))


@pytest.fixture(scope="session")
def patterned_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("patterned"), **patterned_shop(seed=1))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("example"), **worked_example())


@pytest.fixture
def example(spark, example_data):
    return read_shop(spark, example_data)
