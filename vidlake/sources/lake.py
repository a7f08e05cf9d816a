"""The raw Parquet lake: all loaded messages, uncleaned and partitioned by load day."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from vidlake import storage
from vidlake.entities import Entity
from vidlake.functions.partitions import (
    PARTITION_COLUMNS,
    Day,
    LoadDay,
    load_day_columns,
    loaded_on,
)
from vidlake.functions.times import utc_day


@dataclass(frozen=True)
class Lake:
    """The lake for one entity. For reads, ``path`` may also be a file with the load-day columns.

    The lake is a plain partitioned folder. New files are staged and then renamed into place.
    """

    spark: SparkSession
    entity: Entity
    path: str

    def create(self) -> None:
        """Create the folder if it is missing, so that it can be read before the first load."""
        storage.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows. The schema is explicit, so a lake with no files reads as empty."""
        return self.spark.read.schema(self.entity.lake_schema).parquet(self.path)

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the given load days, pruning all other partitions."""
        return self.read().filter(loaded_on(days))

    def writer(self, records: DataFrame, load_day: Column) -> DataStreamWriter:
        """Build a stream writer that appends typed records exactly once, by ``load_day`` partition.

        The checkpoint is stored inside the lake because neither is valid without the other.
        """
        output_df = records.withColumns(load_day_columns(load_day)).select(
            *self.entity.columns, *PARTITION_COLUMNS
        )
        writer = output_df.writeStream.option(
            "checkpointLocation", f"{self.path}/_progress"
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.land(batch_df, f"load-{batch_id}")
        )

    def land(self, df: DataFrame, batch_name: str) -> None:
        """Append rows to their load-day partitions, unless ``batch_name`` was already loaded.

        If a previous call was interrupted after staging, its rows are loaded instead of ``df``.
        """
        self._check_plain()
        staging_path = f"{self.path}/_landed/{batch_name}"
        storage.write_once(
            df.select(*self.entity.columns, *PARTITION_COLUMNS),
            staging_path,
            PARTITION_COLUMNS,
        )
        for partition in self._day_folders(staging_path):
            storage.move_files(
                self.spark, f"{staging_path}/{partition}", f"{self.path}/{partition}"
            )

    def begin_rewrite(self) -> Lake:
        """Return a new staging lake in which to prepare partitions for :meth:`exchange_days`.

        If a previous swap was interrupted after moving a partition's old files out, it is recovered
        first: the replacement files are moved in alongside any data loaded there since.
        """
        self._check_plain()
        staging_root = f"{self.path}/_rewriting"
        for run_id in storage.list_subfolders(self.spark, staging_root):
            for partition in self._day_folders(f"{staging_root}/{run_id}"):
                if storage.exists(
                    self.spark, f"{self.path}/_replaced/{run_id}/{partition}"
                ):
                    storage.move_files(
                        self.spark,
                        f"{staging_root}/{run_id}/{partition}",
                        f"{self.path}/{partition}",
                    )
        return replace(self, path=f"{staging_root}/{storage.unique_name()}")

    def exchange_days(self, staging_lake: Lake, days: Collection[Day]) -> None:
        """Swap in rewritten partitions, even empty ones, moving the old ones to ``_replaced``."""
        backup_path = f"{self.path}/_replaced/{staging_lake.path.rpartition('/')[2]}"
        for partition in sorted(LoadDay.of(day).folder for day in days):
            storage.make_folder(self.spark, f"{staging_lake.path}/{partition}")
            if storage.exists(self.spark, f"{self.path}/{partition}"):
                storage.move(
                    self.spark, f"{self.path}/{partition}", f"{backup_path}/{partition}"
                )
            storage.move(
                self.spark,
                f"{staging_lake.path}/{partition}",
                f"{self.path}/{partition}",
            )

    def _day_folders(self, path: str) -> list[str]:
        return storage.list_subfolders(self.spark, path, depth=len(PARTITION_COLUMNS))

    def _check_plain(self) -> None:
        if storage.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"Spark reads only the files that a file stream logged in {self.path}; "
                "compact it into another folder and go on there"
            )


def read_int32_lake(spark: SparkSession, entity: Entity, path: str) -> DataFrame:
    """Read a lake with 32-bit counters and UTC-midnight ``date`` timestamps as standard types."""
    storage_types = {"bigint": "int", "date": "timestamp"}
    fields = tuple(
        (name, storage_types.get(dtype, dtype)) for name, dtype in entity.fields
    )
    df = Lake(spark, replace(entity, fields=fields), path).read()
    df = df.withColumns({name: col(name).cast("bigint") for name in entity.counters})
    return df.withColumn("date", utc_day("date")) if entity.is_snapshot else df
