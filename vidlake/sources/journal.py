"""An append-only Parquet dataset whose rows get sequence numbers in append order."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from vidlake import storage

_ENTRY_PATTERN = re.compile(r"(?P<place>\d{8})-(?P<label>.+)")


@dataclass(frozen=True)
class Journal:
    """An append-only log that writes each append atomically to a labelled subfolder.

    ``sequence`` names the sequence number column, whose values are unique and increasing but not
    consecutive. For reads, ``path`` may also be any Parquet file or folder with a matching schema.
    """

    spark: SparkSession
    path: str
    schema: str
    sequence: str

    def create(self) -> None:
        """Create the folder if it is missing, so that it can be read before the first append."""
        storage.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_labelled(self, prefixes: tuple[str, ...]) -> DataFrame:
        """Read entries whose label starts with one of ``prefixes``, plus any unlabelled files.

        Other entries are pruned without listing their files.
        """
        entries = self._entries()
        if not entries:
            return self.read()
        names = [
            entry.string for entry in entries if entry["label"].startswith(prefixes)
        ]
        unlabelled = storage.list_matching_names(self.spark, self.path, "*.parquet")
        return self._read_parts(*names, *unlabelled)

    def stream(self, **options: str) -> DataFrame:
        # The file stream source rejects a single file path, but accepts a glob matching only it.
        is_file = storage.file_size(self.spark, self.path) > 0
        pattern = f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path
        # Effectively disable maxFileAge so that files with old modification times are not skipped.
        reader = self.spark.readStream.schema(self.schema).options(
            maxFileAge="36500d", **options
        )
        return reader.parquet(pattern, recursiveFileLookup=True)

    def under(self, label: str) -> DataFrame | None:
        """Return the rows appended under ``label``, or None if there is no such entry."""
        names = [entry.string for entry in self._entries() if entry["label"] == label]
        return self._read_parts(*names) if names else None

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` unless ``label`` already exists, and return the rows stored under it."""
        entries = self._entries()
        name = next(
            (entry.string for entry in entries if entry["label"] == label), None
        )
        if name is None:
            entry_index = int(entries[-1]["place"]) + 1 if entries else 0
            name = f"{entry_index:08d}-{label}"
            sequence_number = monotonically_increasing_id() + self.next_number()
            numbered_df = df.select(sequence_number.alias(self.sequence), "*")
            storage.write_once(numbered_df, f"{self.path}/{name}")
        return self._read_parts(name)

    def next_number(self) -> int:
        """Return a sequence number greater than that of every existing row."""
        if not storage.exists(self.spark, self.path):
            return 0
        for entry in reversed(self._entries()):
            max_sequence = (
                self._read_parts(entry.string).agg(F.max(self.sequence)).first()[0]
            )
            if max_sequence is not None:
                return max_sequence + 1
        return self.read().agg(coalesce(F.max(self.sequence) + 1, lit(0))).first()[0]

    def _entries(self) -> list[re.Match]:
        names = storage.list_matching_names(self.spark, self.path, "[0-9]*")
        return [entry for name in names if (entry := _ENTRY_PATTERN.fullmatch(name))]

    def _read_parts(self, *names: str) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names]
        return self.spark.read.schema(self.schema).parquet(*paths)
