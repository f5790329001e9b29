"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from feedwarden.session import local_settings, start_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = local_settings(cores=min(8, os.cpu_count()), memory="4g", brief=True) | {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session(settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and shuffle partition coalescing to get large-table query plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual_folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
