"""The API response archive: one row per request attempt, including failed attempts.

The fetch step writes to the archive and extraction reads from it, so Spark task retries and
re-extracting a whole day consume no API quota.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vidlake.sources.endpoints import Endpoint
from vidlake.sources.journal import Journal
from vidlake.sources.notes import MetadataLog
from vidlake.storage import list_subfolders, unique_name

BATCH_SCHEMA = "batch_id bigint, run_date date, channel_id string, batch_tag string, video_ids array<string>"


class UnfinishedFetch(RuntimeError):
    """A day's fetch was interrupted or ran out of quota before all its requests were sent."""


@dataclass(frozen=True)
class ResponseArchive:
    """Request attempts archived under ``root``, optionally limited to the run dates in ``days``."""

    spark: SparkSession
    root: str
    days: tuple[dt.date, ...] | None = None

    def on(self, *days: dt.date) -> ResponseArchive:
        return replace(self, days=days)

    def journal(self, endpoint: Endpoint) -> Journal:
        path = f"{self.root}/{endpoint.name}_pages.parquet"
        return Journal(self.spark, path, endpoint.attempt_schema, sequence="request_id")

    @property
    def batch_journal(self) -> Journal:
        path = f"{self.root}/video_batches.parquet"
        return Journal(self.spark, path, BATCH_SCHEMA, sequence="batch_id")

    def attempts(self, endpoint: Endpoint) -> DataFrame:
        return self._read(self.journal(endpoint))

    def add(
        self, endpoint: Endpoint, run_date: dt.date, attempts: DataFrame
    ) -> DataFrame:
        """Assign request IDs to a run's new attempts, archive them and return the stored rows."""
        return self.journal(endpoint).append(attempts, _new_label(run_date))

    def batches(self) -> DataFrame:
        """Return the batch of ``video_ids`` for each video details request."""
        return self._read(self.batch_journal)

    def add_batches(self, run_date: dt.date, batches: DataFrame) -> None:
        self.batch_journal.append(batches, _new_label(run_date))

    def mark_fetch(self, run_date: dt.date, finished: bool) -> None:
        self._fetches(run_date.isoformat()).add({"finished": finished})

    def require_finished(self) -> None:
        """Raise if any day's latest fetch is incomplete. Days with no fetch marker are accepted."""
        days_to_check = (
            list_subfolders(self.spark, f"{self.root}/_fetches")
            if self.days is None
            else self.days
        )
        for day in map(str, days_to_check):
            if self._fetches(day).latest() == {"finished": False}:
                raise UnfinishedFetch(
                    f"the fetch of {day} is unfinished; run it again first"
                )

    def run_dates(self, endpoint: Endpoint) -> list[dt.date]:
        """Return the run dates on which the endpoint was called, oldest first."""
        dates_df = self.attempts(endpoint).select("run_date").distinct()
        return sorted(row.run_date for row in dates_df.collect())

    def _fetches(self, day: str) -> MetadataLog:
        return MetadataLog(self.spark, f"{self.root}/_fetches/{day}")

    def _read(self, journal: Journal) -> DataFrame:
        if self.days is None:
            return journal.read()
        df = journal.read_labelled(tuple(day.isoformat() for day in self.days))
        return df.filter(col("run_date").isin(*self.days))


def _new_label(run_date: dt.date) -> str:
    return f"{run_date.isoformat()}-{unique_name()}"
