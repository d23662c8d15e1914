from functools import partial

import pytest

from tabrisk.runtime import build_session, local_frame
from tabrisk.sources.codebook import read_codebook
from tests.support import build_data_folder, get_data_folder


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def codebook(spark, small):
    return read_codebook(spark, small)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def data_with(tmp_path_factory):
    """Return a factory that builds a data folder with the given rows for each named table."""
    return lambda **tables: build_data_folder(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
