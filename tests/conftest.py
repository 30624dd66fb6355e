from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.support import LARGE_DATA_SETTINGS, settings, start_spark, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_spark(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())
