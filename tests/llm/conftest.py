"""Fixtures for the text operator tests."""

import pytest

from hourcast.llm import buckets
from hourcast.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Lower the thresholds so that small buckets count as oversized and span multiple tiles."""
    monkeypatch.setattr(buckets, "TILE_SIDE", 4)
    monkeypatch.setattr(buckets, "CROWDED", 5)
