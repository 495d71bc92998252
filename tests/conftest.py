"""Fixtures shared by all tests."""

import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from msgledger.operators import partitioning
from msgledger.queries.inputs import Inputs
from msgledger.session import LOW_OVERHEAD_SETTINGS, SHARED_FOLDER_SETTING, setting
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A zone far from UTC with daylight saving exposes results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "200",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        **LOW_OVERHEAD_SETTINGS,
    }
    # Allow two attempts per task, so that tests can fail the first and exercise the retry.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    with ExitStack() as stack:

        def override_settings(settings: dict[str, str]) -> None:
            for key, value in settings.items():
                stack.enter_context(setting(spark, key, value))

        yield override_settings


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Force the large-input code paths by disabling size thresholds and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES_PER_CORE", 0)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", -1)


def get_generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates and boundary values."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Inputs:
    return Inputs(spark, odd_dir)
