from __future__ import annotations

import os
import tempfile

import pytest

from lapselens.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="lapselens-tests-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="lapselens-tests", extra={"spark.checkpoint.dir": folder})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the shared working folder for one test."""
    from lapselens.session import workspace

    base = workspace(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="test-", dir=base)
