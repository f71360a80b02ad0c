"""Shared fixtures for the Spark session and input table directories."""

import os
from contextlib import ExitStack
from uuid import uuid4

import pytest

from tallybook import get_session
from tests import crowded
from tests.settings import CLUSTER_LIKE_SETTINGS, changed


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # Query planning dominates test time, so the JVM's optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed(spark, overrides))


@pytest.fixture
def like_a_cluster(settings):
    settings(CLUSTER_LIKE_SETTINGS)


@pytest.fixture
def remote_path(spark, tmp_path) -> str:
    """Return a path accessible only through the Hadoop FileSystem API, as on a cluster."""
    mount_table = f"mounts{uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def crowded_tables(tmp_path_factory) -> str:
    return crowded.write_tables(tmp_path_factory.mktemp("crowded"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return crowded.write_tables(tmp_path_factory.mktemp("empty"), size=0)
