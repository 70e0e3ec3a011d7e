"""Fixtures that exercise large-table code paths with small inputs."""

import pytest

from stockcast.llm import rows
from stockcast.operators.skew import broadcast_if_small


@pytest.fixture
def as_if_huge(as_if_large, monkeypatch):
    """Lower the broadcast thresholds so tables that scale with the input are not broadcast."""
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (0,))
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 2)
