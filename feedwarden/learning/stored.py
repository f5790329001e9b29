"""Persist fitted models for use on later releases."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Self

from feedwarden.sources.versions import VersionedFolder


@dataclass(frozen=True)
class StoredModel:
    """Base class for models with a fixed set of coefficients, stored as JSON and applied with column expressions."""

    def save(self, store: VersionedFolder, **metadata: object) -> None:
        """Save this model as the store's latest version, along with `metadata` such as its accuracy."""
        with store.new_version(**metadata) as version:
            version.note["model"] = asdict(self)

    @classmethod
    def load(cls, store: VersionedFolder) -> Self:
        return cls(**store.current().note["model"])
