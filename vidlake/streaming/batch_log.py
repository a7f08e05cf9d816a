"""Append-only Parquet logs with exactly-once writes per micro-batch."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_micros, unix_micros

from vidlake import storage
from vidlake.functions.aggregates import any_of
from vidlake.functions.times import MICROS_PER_DAY

BATCHES_PER_VOLUME = 100
MAX_PERIODS = 32


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of micro-batch output. Every batch must append, even if it is empty.

    Each batch writes to its own small folder. Every ``BATCHES_PER_VOLUME`` batches are compacted
    into a volume of a few large files that readers use instead, keeping reads cheap as the log grows.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently and return its rows, read back from storage."""
        volume, index_in_volume = divmod(batch_id, BATCHES_PER_VOLUME)
        if volume > 0 and index_in_volume == 0:
            previous_volume_df = self._read(f"batches/{volume - 1}").hint("rebalance")
            storage.write_once(previous_volume_df, f"{self.path}/volumes/{volume - 1}")

        folder = f"{self.path}/batches/{volume}/batch={batch_id}"
        if not storage.write_once(rows, folder):
            # The batch is being replayed after a restart. Evaluate it so Spark rebuilds its state.
            rows.write.format("noop").mode("append").save()
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self) -> DataFrame:
        """Return the rows of all batches, with their ``batch`` id."""
        num_volumes = len(storage.list_subfolders(self.spark, f"{self.path}/volumes"))
        storage.make_folder(self.spark, f"{self.path}/batches/{num_volumes}")
        uncompacted_df = self._read(f"batches/{num_volumes}")
        if not num_volumes:
            return uncompacted_df
        return uncompacted_df.unionByName(
            self._read("volumes", recursiveFileLookup=True)
        )

    def before(self, batch_id: int) -> DataFrame:
        return self.read().filter(col("batch") < batch_id).drop("batch")

    def _read(self, folder: str, **options: bool) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        return reader.parquet(f"{self.path}/{folder}", **options)


@dataclass(frozen=True)
class DateRanges:
    """Half-open ``[start, end)`` ranges of UTC dates, in days since the epoch.

    Filters use literal bounds, so predicate pushdown lets log scans skip files outside the ranges.
    """

    ranges: list[tuple[int, int]]

    @classmethod
    def covering(
        cls, rows: DataFrame, first: str, last: str | None = None
    ) -> DateRanges:
        """Build at most ``MAX_PERIODS`` ranges covering each row's ``first`` to ``last`` interval."""
        epoch_days = (
            floor(unix_micros(ts_col) / MICROS_PER_DAY)
            for ts_col in (first, last or first)
        )
        intervals = (
            rows.select(*epoch_days)
            .toDF("first", "last")
            .groupBy("first")
            .agg(F.max("last") + 1)
        )
        intervals = sorted(intervals.collect())
        if not intervals:
            return cls([])
        running_max_ends = list(accumulate((end for _, end in intervals), max))
        gaps = [
            (end, start)
            for end, (start, _) in zip(running_max_ends, intervals[1:])
            if start > end
        ]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PERIODS - 1]
        bounds = [intervals[0][0], *chain(*sorted(largest_gaps)), running_max_ends[-1]]
        return cls(list(zip(bounds[::2], bounds[1::2])))

    def overlap(self, first: str, last: str | None = None) -> Column:
        """Return a predicate for whether ``first``, or ``[first, last]``, overlaps any range."""

        def start_of_day(epoch_day: int) -> Column:
            return timestamp_micros(lit(epoch_day * MICROS_PER_DAY))

        overlap_conditions = (
            (col(last or first) >= start_of_day(start))
            & (col(first) < start_of_day(end))
            for start, end in self.ranges
        )
        return any_of([lit(False), *overlap_conditions])
