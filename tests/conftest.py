import os
from pathlib import Path

import pytest

from edgeloom.plans.workspace import scratch_scope
from edgeloom.session import build_session
from tests import datasets
from tests.support import large_input_plans


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # The tests run thousands of tiny stages, so these settings reduce per-stage overhead.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("edgeloom tests", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with scratch_scope():
        yield session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def tables(sample_tables, tmp_path_factory):
    """Return the path to a copy of the sample tables with edge-case rows appended."""
    return datasets.write_edge_case_tables(
        sample_tables, tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def empty_tables(sample_tables, tmp_path_factory):
    return datasets.write_empty_tables(sample_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with large_input_plans(spark):
        yield
