import os

import pytest

from tests import samples
from tillhouse.operators.joins import BROADCAST_LIMIT_KEY
from tillhouse.session import build_session, settings
from tillhouse.sources.drop_folder import WHOLE_FILE_LIMIT_KEY
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and non-UTC time zones to expose time zone bugs."""
    log_dir = tmp_path_factory.mktemp("derby")
    java_options = f"-Duser.timezone=America/New_York -Dderby.stream.error.file={log_dir}/derby.log"
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dataset():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dataset():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory):
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return samples.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "awkward", "empty"])
def dataset(request):
    return request.getfixturevalue(f"{request.param}_dataset")


@pytest.fixture
def as_if_huge(spark):
    """Force the large-input code paths: no broadcasts, whole-file reads or partition coalescing."""
    overrides = {
        BROADCAST_LIMIT_KEY: 0,
        WHOLE_FILE_LIMIT_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small_paths", "huge_paths"])
def at_both_sizes(request):
    if request.param == "huge_paths":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "drop [new] 100%"
    path.mkdir()
    return path


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house+1")).create_tables()
