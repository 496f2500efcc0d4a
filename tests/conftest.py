import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_dirs():
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}


@pytest.fixture(scope="session")
def spark():
    from shelfplan.session import build_session

    scratch = tempfile.mkdtemp(prefix="shelfplan-tests-")
    session = build_session(
        "shelfplan-tests", master="local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir(spark):
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="shelfplan-case-")
