"""Python workers of the test session import the library from this checkout."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(autouse=True, scope="session")
def importable_workers():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))
