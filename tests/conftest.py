from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from feedwright.session import get_session
from tests import odd_tables
from tests.support import data_dir, session_settings

# This zone has a half-hour UTC offset and a DST transition on 10 March 2024, within the test data's range.
NON_UTC_TIME_ZONE = "America/St_Johns"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": NON_UTC_TIME_ZONE,
        "spark.driver.memory": "4g",
    }
    session = get_session("feedwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths by disabling partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(directory)
    return str(directory)


@pytest.fixture(params=["given", "odd"])
def tables_dir(request: pytest.FixtureRequest) -> str:
    """Return the directory of the provided tables, or of the edge-case tables with large-data settings applied."""
    if request.param == "given":
        return data_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")
