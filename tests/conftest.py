"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder that holds the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from jobledger.session import build_session

    scratch = tempfile.mkdtemp(prefix="jobledger-tests-")
    session = build_session(master="local[8]", app_name="jobledger-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
