"""Fixtures for the corpus operators."""

from __future__ import annotations

import random

import pytest

from castmill.llm import tables


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    monkeypatch.setattr(tables, "BROADCAST_VALUES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
