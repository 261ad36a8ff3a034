"""The folder of table folders for the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
