"""Shared fixtures: a session-scoped local SparkSession and the warehouses used by query tests."""

import os

import pytest

from sightline import build_session
from tests.odd_warehouse import generate_edge_case_tables
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "sightline tests",
        master="local[*]",
        settings={
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC",
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_warehouse():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample warehouse sf0.001"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_warehouse(spark, tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_warehouse", "odd_warehouse"])
def warehouse(request):
    return request.getfixturevalue(request.param)
