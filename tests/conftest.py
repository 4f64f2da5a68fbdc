import os
from pathlib import Path

import pytest

from claimsieve.session import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from tests.support import configured, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def nothing_is_small(spark):
    """Lower the size thresholds so that small test inputs take the large-data code paths."""
    thresholds = {
        MAX_TASK_ROWS: 20,
        MAX_BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(
        spark, {**thresholds, "spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
