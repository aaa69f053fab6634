"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

DATA = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tickflow.session import local_session

    s = local_session(4, 8, app="tickflow-tests", extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    yield s
    s.stop()
