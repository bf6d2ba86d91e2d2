"""Shared fixtures: a local Spark session and input data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from lintel.layouts import TABLES
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset with daylight saving to expose any time zone dependence.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.build().items():
        odd_tables.write(input_dir, name, rows)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        odd_tables.write(input_dir, name, [])
    return str(input_dir)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")
