import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from samplelake.session import RECOMMENDED_SETTINGS, session_settings
from samplelake.sources.archive import Archive
from tests import odd_rows
from tests.helpers import CLUSTER_LIKE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow two attempts per task so that tests can exercise task retries.
        SparkSession.builder.master("local[4,2]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture
def make_archive(spark, tmp_path):
    """Return a factory that builds an archive from lists of rows. Omitted tables are empty."""
    return lambda **tables: Archive(spark, write_tables(tmp_path / "archive", **tables))


@pytest.fixture
def odd_archive(spark, tmp_path, odd_data):
    return Archive(spark, tmp_path / "output", base=odd_data)
