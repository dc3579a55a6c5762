"""Lineage tracking for stored tables and models, so that jobs can detect stale outputs.

Versions propagate downstream. Landed files are versioned by name, size and modification time, and
their raw copy inherits that version. All other outputs derive their version from the input
versions and settings used to build them.
"""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from tollgauge.sources.storage import read_json, write_json

LINEAGE_FILE = "_LINEAGE"


@dataclass(frozen=True)
class Lineage:
    """The input versions and settings used to build an output, keyed by name."""

    sources: Mapping[str, str]

    @classmethod
    def of(cls, **sources: object) -> Self:
        """Create a lineage from named sources, converting each value to a string."""
        return cls({name: str(value) for name, value in sources.items()})

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self | None:
        """Read a directory's lineage, or return None if it is missing or partially written."""
        sources = read_json(spark, f"{folder}/{LINEAGE_FILE}")
        return None if sources is None else cls(sources)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the lineage in a fully written directory. Overwriting the directory deletes it."""
        write_json(spark, f"{folder}/{LINEAGE_FILE}", self.sources)

    @property
    def version(self) -> str:
        """A short, deterministic hash that identifies this lineage."""
        return hashlib.sha256(
            json.dumps(self.sources, sort_keys=True).encode()
        ).hexdigest()[:16]

    def plus(self, **sources: object) -> Self:
        """Return a copy of this lineage with additional sources."""
        return self.of(**self.sources, **sources)

    def includes(self, other: Self) -> bool:
        """Return whether this lineage contains every source of `other` at the same version."""
        return other.sources.items() <= self.sources.items()
