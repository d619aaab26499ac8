import os

import pytest

from snapwatch import session
from tests import messy_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        session.CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    spark = session.build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def tight_limits(spark):
    """Force small inputs through the code paths for large tables, hot keys and large archives."""
    settings = {
        session.BROADCAST_BYTES_KEY: "0",
        session.HOT_GROUP_ROWS_KEY: "3",
        session.ARCHIVE_SLICE_BYTES_KEY: "300",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session.default_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return messy_data.write_tables(
        tmp_path_factory.mktemp("messy"), messy_data.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return messy_data.write_tables(tmp_path_factory.mktemp("empty"), {})
