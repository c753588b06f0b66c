"""Shared fixtures: one local Spark session for the test run and the folder of
scale-factor test tables, named by the TEST_DATA_DIR environment variable."""

import os
import tempfile

import pytest

from coldchain.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="coldchain-tests-")
    session = build_session("local[8]", "coldchain-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def store(tmp_path):
    """A fresh table store for one test."""
    return str(tmp_path / "store")
