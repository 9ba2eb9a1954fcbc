"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from vitae.session import checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="vitae-tests", shuffle_partitions=8)
    checkpoint_dir(session)
    yield session
    session.stop()


def data_folder(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")
