"""External Parquet tables in the Spark catalog, with idempotent writes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vidlake import storage
from vidlake.entities import Entity
from vidlake.functions.partitions import (
    PARTITION_COLUMNS,
    Day,
    LoadDay,
    list_load_days,
    loaded_on,
)
from vidlake.sources.versions import (
    VersionedTable,
    describe_table,
    ensure_database,
    quoted,
)


def _partition_clause(day: LoadDay) -> str:
    return f"PARTITION (year = {day.year}, month = {day.month}, day = {day.day})"


@dataclass(frozen=True)
class Warehouse:
    """A database with table data under ``root``. The database and tables are created on first use."""

    spark: SparkSession
    database: str
    root: str
    entity_tables: str = "{entity}s"

    def table_for(self, entity: Entity) -> str:
        return self.entity_tables.format(entity=entity.name)

    def qualified(self, table: str) -> str:
        return quoted(self.database, table)

    def versioned(self, table: str) -> VersionedTable:
        """Return a versioned table. Not for the three entity tables, which are updated by load day."""
        return VersionedTable(self.spark, self.database, self.root, table)

    def versioned_tables(self) -> list[str]:
        folders = storage.list_subfolders(self.spark, self.root)
        return [table for table in folders if self.versioned(table).current()]

    def has(self, table: str) -> bool:
        in_catalog = self.spark.catalog.tableExists(self.qualified(table))
        return in_catalog or self.versioned(table).current() is not None

    def read(self, table: str) -> DataFrame:
        return self.versioned(table).read()

    def read_entity(self, entity: Entity) -> DataFrame:
        self._ensure_entity_table(entity)
        return self.spark.table(self.qualified(self.table_for(entity)))

    def overwrite_days(
        self, entity: Entity, df: DataFrame, days: Collection[Day], by_day: bool = False
    ) -> None:
        """Overwrite the partitions in ``days`` that have rows in ``df``, leaving the rest unchanged.

        A single job writes all partitions and commits them only on success, so ``df`` may read
        from the target table. Set ``by_day`` to skip the shuffle when ``df`` is read directly from
        daily folders, where each task reads only a few days.
        """
        table = self.table_for(entity)
        table_dtypes = self.read_entity(entity).dtypes
        df = df.filter(loaded_on(days)).select(*entity.columns, *PARTITION_COLUMNS)
        if df.dtypes != table_dtypes:
            raise ValueError(
                f"{self.qualified(table)} has {table_dtypes}, not {df.dtypes}"
            )

        if len(days) > 1 and not by_day:
            # Rebalance so that each task does not write a small file to every partition.
            df = df.hint("rebalance", *PARTITION_COLUMNS)
        # Only path-based writes honor this option. An insert would use the session config, which
        # by default deletes all other partitions.
        writer = df.write.partitionBy(*PARTITION_COLUMNS).option(
            "partitionOverwriteMode", "dynamic"
        )
        location = self._folder_of(table)
        writer.parquet(location, mode="overwrite")

        if stored_days := self._stored_days(location, days):
            partition_specs = " ".join(map(_partition_clause, stored_days))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.qualified(table))

    def replace_days(
        self, entity: Entity, df: DataFrame, days: Collection[Day], by_day: bool = False
    ) -> None:
        """Like :meth:`overwrite_days`, but also truncate partitions in ``days`` with no rows in ``df``."""
        self._ensure_entity_table(entity)
        table = self.table_for(entity)
        days_to_truncate = self._stored_days(self._folder_of(table), days)
        if days_to_truncate:
            days_to_truncate -= set(
                list_load_days(df.filter(loaded_on(days_to_truncate)))
            )
        self.overwrite_days(entity, df, days, by_day)
        empty_query = f"SELECT {', '.join(['NULL'] * len(entity.columns))} WHERE false"
        for day in days_to_truncate:
            self.spark.sql(
                f"INSERT OVERWRITE {self.qualified(table)} {_partition_clause(day)} {empty_query}"
            )

    def replace_table(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Atomically replace a table and return its new contents."""
        return self.versioned(table).replace(df, partition_by, bucket_by)

    def _location(self, *parts: str) -> str:
        return storage.qualify_path(self.spark, "/".join([self.root, *parts]))

    def _ensure_entity_table(self, entity: Entity) -> None:
        table = self.table_for(entity)
        if self.spark.catalog.tableExists(self.qualified(table)):
            return
        ensure_database(self.spark, self.database, self.root)
        location = self._location(table)
        storage.make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({entity.lake_schema}) "
            "USING parquet OPTIONS (partitionOverwriteMode 'static') "
            f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION :location",
            {"location": location},
        )
        # Recover partitions from earlier runs, since an in-memory catalog does not persist them.
        if storage.list_subfolders(self.spark, location):
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def _folder_of(self, table: str) -> str:
        return describe_table(self.spark, self.qualified(table))["location"]

    def _stored_days(self, location: str, days: Collection[Day]) -> set[LoadDay]:
        requested_days = map(LoadDay.of, days)
        return {
            day
            for day in requested_days
            if storage.exists(self.spark, f"{location}/{day.folder}")
        }


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared folder, for runs that must not modify a real one."""
    return Warehouse(
        spark, f"vidlake_{storage.unique_name()}", storage.scratch_folder(spark)
    )
