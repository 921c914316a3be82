"""Fixtures for all tests: one local Spark session and the smaller table folders."""

from __future__ import annotations

import os

import pytest

from comparing import data_root
from lendflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="lendflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")
