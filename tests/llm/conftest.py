"""Fixtures that make small test datasets exercise the code paths used for large data."""

import pytest


@pytest.fixture
def small_batches(configure):
    """Reduce the Arrow batch size so that groups and conversations span multiple batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    monkeypatch.setattr("feedwarden.operators.skew.BROADCAST_BYTES", -1)
    monkeypatch.setattr("feedwarden.operators.ordering.ONE_RANGE_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
