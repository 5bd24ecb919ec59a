"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from matchmart.runtime import build_session
from matchmart.sources.versions import VersionedFolder
from tests.support.messy import generate_messy_tables
from tests.support.rows import write_tables
from tests.support.sessions import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "matchmart tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs finish sooner without the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Lets all sessions share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session configs for the duration of the test."""
    original_values = {}

    def set_configs(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_configs
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_DATA_SETTINGS)


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "stored"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request):
    """Parametrize over the input datasets. The messy dataset runs with the large-data settings."""
    if request.param == "messy":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
