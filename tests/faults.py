"""Fault injection helpers for crash recovery tests."""

from unittest import mock

from feedwarden.sources.storage import Storage


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


def crash_before_commit():
    """Return a patch that simulates a crash after a version's tables are written but before it is committed."""
    return mock.patch.object(Storage, "write_text", side_effect=SimulatedCrash)
