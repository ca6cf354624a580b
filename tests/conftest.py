import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("logrefinery-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = str(tmp_path_factory.mktemp("checkpoint"))
        session.sparkContext.setCheckpointDir(ckpt)
        session.conf.set("spark.checkpoint.dir", ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path
