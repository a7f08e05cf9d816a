"""Small metadata records that persist job state between runs."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from vidlake import storage


@dataclass(frozen=True)
class MetadataLog:
    """A folder of sequentially numbered JSON files, each immutable and written atomically."""

    spark: SparkSession
    path: str

    def add(self, entry: Any) -> None:
        name = f"{len(self._names()):08d}.json"
        storage.write_bytes(
            self.spark, f"{self.path}/{name}", json.dumps(entry).encode()
        )

    def latest(self) -> Any:
        """Return the latest entry, or None if the log is empty."""
        names = self._names()
        return self._read(names[-1]) if names else None

    def all(self) -> list[Any]:
        return [self._read(name) for name in self._names()]

    def _names(self) -> list[str]:
        return storage.list_matching_names(self.spark, self.path, "[0-9]*.json")

    def _read(self, name: str) -> Any:
        return json.loads(storage.read_bytes(self.spark, f"{self.path}/{name}"))
