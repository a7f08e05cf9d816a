import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_datasets, write_empty_datasets
from tests.fake_api import FakeApi
from tests.support import day, make_df
from vidlake.plans.fetch import fetch
from vidlake.session import build_session
from vidlake.sources.api import ApiClient
from vidlake.sources.folder import TRACKED_CHANNELS_SCHEMA, DataFolder
from vidlake.sources.warehouse import Warehouse
from vidlake.storage import unique_name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> Path:
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> Path:
    return write_empty_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def fetched(spark, tmp_path_factory) -> DataFolder:
    """Return a data folder with tracked channels and their fake API responses for 11 January."""
    data = DataFolder(spark, str(tmp_path_factory.mktemp("fetched")))
    channels = [(channel_id, None) for channel_id in ("big", "big", "small", "BIG")]
    make_df(spark, TRACKED_CHANNELS_SCHEMA, channels).write.parquet(
        data.path("tracked_channels")
    )
    client = ApiClient(FakeApi(), concurrency=2, backoff_seconds=0)
    assert fetch(data.tracked_channels(), day(11), client, data.responses(), quota=1000)
    return data


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    return DataFolder(spark, str(tmp_path / "data"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{unique_name()}", str(tmp_path / "the warehouse"))
