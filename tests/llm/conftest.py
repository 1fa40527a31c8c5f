"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(data_root: Path) -> Path:
    """Return the path of a dataset with 1,000 documents and corresponding pages and conversations."""
    return data_root / "sf0.01"
