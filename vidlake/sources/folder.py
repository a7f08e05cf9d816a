"""The standard layout of a data folder. Each dataset is ``<name>.parquet``, a file or a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vidlake import storage
from vidlake.entities import Entity
from vidlake.sources.lake import Lake
from vidlake.sources.responses import ResponseArchive
from vidlake.sources.topics import FolderTopic

TRACKED_CHANNELS_SCHEMA = "channel_id string, added_on date"
LABELLED_POSTS_SCHEMA = (
    "target int, id bigint, date string, query string, author string, text string"
)


@dataclass(frozen=True)
class DataFolder:
    """The datasets under ``root``, written by collection jobs and read by reports."""

    spark: SparkSession
    root: str

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}.parquet"

    def tracked_channels(self) -> DataFrame:
        """Read the manually maintained list of channels to collect. It may contain duplicates."""
        reader = self.spark.read.schema(TRACKED_CHANNELS_SCHEMA)
        return reader.parquet(self.path("tracked_channels"))

    def labelled_posts(self) -> DataFrame:
        """Read short posts with a sentiment label in ``target``."""
        return self.spark.read.schema(LABELLED_POSTS_SCHEMA).parquet(
            self.path("labelled_posts")
        )

    def responses(self) -> ResponseArchive:
        return ResponseArchive(self.spark, self.root)

    def topic(self, entity: Entity) -> FolderTopic:
        return FolderTopic(self.spark, self.path(f"{entity.name}_messages"))

    def lake(self, entity: Entity) -> Lake:
        return Lake(self.spark, entity, self.path(f"{entity.name}_lake"))

    def quarantine(self, entity: Entity) -> str:
        """Return the path for messages that fail validation during a load."""
        return self.path(f"{entity.name}_quarantine")

    def failure_reports(self, entity: Entity) -> str:
        """Return the path where extraction reports the failed requests it skipped."""
        return self.path(f"{entity.name}_failures")


def read_lake(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return DataFolder(spark, data_dir).lake(entity).read()


def create_scratch_data_folder(spark: SparkSession) -> DataFolder:
    """Create an empty data folder in the shared folder, for runs that must not touch real data."""
    return DataFolder(spark, storage.scratch_folder(spark))
