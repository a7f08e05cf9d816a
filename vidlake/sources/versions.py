"""Versioned tables with atomic commits, which can be registered in any catalog from their files.

Data files are immutable, and each write goes to a new folder. A metadata log entry listing the
version's folders then commits it, and the table is exposed as a view over the latest commit.
Readers therefore never see a partial write, and an interrupted job leaves the previous version in
place. Files from previous versions are retained.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from vidlake import storage
from vidlake.session import get_shuffle_partitions
from vidlake.sources.notes import MetadataLog

# Changed rows are compacted into the base data once they exceed this fraction of its size.
FOLD_SHARE = 0.25


def quoted(*identifiers: str) -> str:
    return ".".join(
        "`" + identifier.replace("`", "``") + "`" for identifier in identifiers
    )


def ensure_database(spark: SparkSession, database: str, root: str) -> None:
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :root"
    spark.sql(statement, {"root": storage.qualify_path(spark, root)})


def describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


@dataclass(frozen=True)
class Version:
    """Metadata for a table version: its data locations and the writing job's input progress.

    Data is stored in ``folder``, with two exceptions. Rows in the ``changes`` folder override base
    rows with the same ``bucket_by`` key. If set, ``dates`` maps each date partition to its folder.
    """

    folder: str
    columns: dict[str, str]
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int | None = None
    changes: str | None = None
    dates: dict[str, str] | None = None
    progress: Any = None

    @property
    def parts(self) -> list[str]:
        return [self.folder, self.changes] if self.changes else [self.folder]


@dataclass(frozen=True)
class VersionedTable:
    spark: SparkSession
    database: str
    root: str
    name: str

    @property
    def path(self) -> str:
        return storage.qualify_path(self.spark, f"{self.root}/{self.name}")

    def current(self) -> Version | None:
        entry = self._notes.latest()
        return Version(**entry) if entry else None

    def read(self) -> DataFrame:
        """Read the latest version, registering it in the catalog if needed."""
        if version := self.current():
            self._attach(version)
        return self.spark.table(self._view)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table and return it. ``rows`` may be derived from the table itself."""
        num_buckets = get_shuffle_partitions(self.spark) if bucket_by else None
        version = Version(
            _new_version_folder_name(),
            dict(rows.dtypes),
            partition_by,
            bucket_by,
            num_buckets,
        )
        self._write(rows, version, version.folder)
        return self._commit(version)

    def replace_dates(
        self, rows: DataFrame, dates: Collection[dt.date], progress: Any
    ) -> DataFrame:
        """Overwrite the given ``date`` partitions, dropping those with no data in ``rows``.

        All other partitions keep their existing files.
        """
        previous = self.current()
        folder = _new_version_folder_name()
        folders_by_date = dict(previous.dates) if previous else {}
        if dates:
            filtered_df = rows.filter(col("date").isin(*dates)).hint(
                "rebalance", "date"
            )
            filtered_df.write.parquet(f"{self.path}/{folder}", partitionBy="date")
        written_partitions = set(
            storage.list_subfolders(self.spark, f"{self.path}/{folder}")
        )
        for date in map(dt.date.isoformat, dates):
            folders_by_date.pop(date, None)
            if f"date={date}" in written_partitions:
                folders_by_date[date] = folder
        version = Version(
            folder,
            dict(rows.dtypes),
            ["date"],
            dates=folders_by_date,
            progress=progress,
        )
        return self._commit(version)

    def merge(
        self,
        rows: DataFrame,
        key: str,
        value_columns: Sequence[str],
        resolve_conflict: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Upsert ``rows``, which must have one row per key, and return the table.

        ``resolve_conflict`` receives a key's existing and incoming ``value_columns`` as structs,
        either of which may be null. Only changed rows are shuffled, and only they are written until
        the accumulated changes are large enough to trigger compaction.
        """
        previous = self.current()
        if previous is None:
            return self.replace(rows, bucket_by=key)
        self._attach(previous)

        def pack_values(df: DataFrame, alias: str) -> DataFrame:
            return df.select(key, struct(*value_columns).alias(alias))

        merged_df = pack_values(rows, "new")
        existing = col("base")
        should_compact = False
        if previous.changes:
            changes_df = pack_values(
                self.spark.table(self._part(previous.changes)), "changed"
            )
            merged_df = merged_df.join(changes_df, key, "full")
            existing = coalesce("changed", "base")
            should_compact = self._size(previous.changes) > FOLD_SHARE * self._size(
                previous.folder
            )
        base_df = pack_values(self.spark.table(self._part(previous.folder)), "base")
        merged_df = merged_df.join(base_df, key, "full" if should_compact else "left")
        resolved_df = merged_df.select(
            key, resolve_conflict(existing, col("new")).alias("winner")
        )

        folder = _new_version_folder_name()
        self._write(
            resolved_df.select(key, "winner.*").select(*previous.columns),
            previous,
            folder,
        )
        location_fields = (
            {"folder": folder, "changes": None}
            if should_compact
            else {"changes": folder}
        )
        return self._commit(replace(previous, **location_fields))

    @property
    def _notes(self) -> MetadataLog:
        return MetadataLog(self.spark, f"{self.root}/{self.name}/_versions")

    @property
    def _view(self) -> str:
        return quoted(self.database, self.name)

    def _part(self, folder: str) -> str:
        return quoted(self.database, f"{self.name}_{folder}")

    def _size(self, folder: str) -> int:
        return storage.folder_size(self.spark, f"{self.path}/{folder}")

    def _write(self, rows: DataFrame, layout: Version, folder: str) -> None:
        ensure_database(self.spark, self.database, self.root)
        if layout.bucket_by:
            # Repartition by the bucket key, or every task would write a file to every bucket.
            rows = rows.repartition(layout.buckets, layout.bucket_by)
        elif layout.partition_by:
            rows = rows.hint("rebalance", *layout.partition_by)
        writer = rows.write.format("parquet").option("path", f"{self.path}/{folder}")
        if layout.bucket_by:
            writer = writer.bucketBy(layout.buckets, layout.bucket_by).sortBy(
                layout.bucket_by
            )
        writer.partitionBy(*layout.partition_by).saveAsTable(self._part(folder))

    def _commit(self, version: Version) -> DataFrame:
        self._notes.add(asdict(version))
        self._attach(version)
        return self.spark.table(self._view)

    def _attach(self, version: Version) -> None:
        """Point the view at ``version`` and drop stale catalog entries from previous versions."""
        attached_folders = []
        if self.spark.catalog.tableExists(self._view):
            properties = describe_table(self.spark, self._view).get(
                "table_properties", {}
            )
            attached_folders = properties.get("parts", "").split()
        if attached_folders == version.parts:
            return
        for folder in version.parts:
            if not self.spark.catalog.tableExists(self._part(folder)):
                self._register(version, folder)

        select = f"SELECT {', '.join(map(quoted, version.columns))} FROM"
        query = f"{select} {self._part(version.folder)}"
        if version.changes:
            changes_table = self._part(version.changes)
            key = quoted(version.bucket_by)
            query += f" ANTI JOIN {changes_table} USING ({key}) UNION ALL {select} {changes_table}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._view} TBLPROPERTIES ('parts' = :parts) AS {query}",
            {"parts": " ".join(version.parts)},
        )
        for folder in set(attached_folders) - set(version.parts):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._part(folder)}")

    def _register(self, version: Version, folder: str) -> None:
        """Register existing files as an external table."""
        ensure_database(self.spark, self.database, self.root)
        columns_ddl = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in version.columns.items()
        )
        layout_ddl, location = "", f"{self.path}/{folder}"
        if version.partition_by:
            layout_ddl += (
                f" PARTITIONED BY ({', '.join(map(quoted, version.partition_by))})"
            )
        if version.bucket_by:
            key = quoted(version.bucket_by)
            layout_ddl += f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {version.buckets} BUCKETS"
        # Use a staging name so that the table gets its final name only once it has all partitions.
        staging_table = self._part(f"draft_{storage.unique_name()}")
        statement = f"CREATE TABLE {staging_table} ({columns_ddl}) USING parquet{layout_ddl} LOCATION :location"
        self.spark.sql(statement, {"location": location})
        if version.dates:
            location_params, clauses = {}, []
            for index, (date, date_folder) in enumerate(version.dates.items()):
                location_params[f"place_{index}"] = (
                    f"{self.path}/{date_folder}/date={date}"
                )
                clauses.append(f"PARTITION (date = '{date}') LOCATION :place_{index}")
            self.spark.sql(
                f"ALTER TABLE {staging_table} ADD {' '.join(clauses)}", location_params
            )
        elif version.partition_by and version.dates is None:
            self.spark.catalog.recoverPartitions(staging_table)
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self._part(folder)}")


def _new_version_folder_name() -> str:
    return (
        f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}_{storage.unique_name()[:6]}"
    )
