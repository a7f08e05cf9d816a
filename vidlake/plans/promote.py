"""Promote: fill load days of the warehouse tables. Days are replaced, so reruns are safe."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Collection

from vidlake import storage
from vidlake.entities import COMMENT, Entity
from vidlake.functions.partitions import (
    PARTITION_COLUMNS,
    Day,
    LoadDay,
    list_load_days,
    loaded_between,
    loaded_on,
    rows_per_day,
)
from vidlake.operators.frames import filter_not_null
from vidlake.operators.records import extract_previous_day_comments
from vidlake.operators.repeats import deduplicate_by_precedence
from vidlake.sources.endpoints import COMMENTS
from vidlake.sources.lake import Lake, read_int32_lake
from vidlake.sources.notes import MetadataLog
from vidlake.sources.responses import ResponseArchive
from vidlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def promote(
    lake: Lake, warehouse: Warehouse, run_date: Day, only_if_changed: bool = False
) -> int:
    """Copy one daily partition as is, without a shuffle, and return its warehouse row count.

    Empty lake partitions are skipped. With ``only_if_changed``, partitions with no new rows since
    their last promotion are also skipped, which preserves any later rebuild or backfill.
    """
    entity, days = lake.entity, [run_date]
    df = lake.read_days(days)
    promotion_log = get_promotion_log(warehouse, entity, run_date)
    count = df.count()
    if not count or (only_if_changed and promotion_log.latest() == count):
        return warehouse.read_entity(entity).filter(loaded_on(days)).count()
    warehouse.overwrite_days(entity, df, days)
    promotion_log.add(count)
    logger.info("promoted %d %s rows of %s", count, entity.name, run_date)
    return count


def get_promotion_log(warehouse: Warehouse, entity: Entity, day: Day) -> MetadataLog:
    """Return the log that records a partition's lake row count at each promotion."""
    table = warehouse.table_for(entity)
    folder = LoadDay.of(day).folder
    return MetadataLog(warehouse.spark, f"{warehouse.root}/_promoted/{table}/{folder}")


def find_unpromoted_days(
    lake: Lake, warehouse: Warehouse, among: Collection[Day]
) -> dict[LoadDay, int]:
    """Return row counts for load days that changed since their last promotion, oldest first."""
    return {
        day: count
        for day, count in rows_per_day(lake.read_days(among)).items()
        if get_promotion_log(warehouse, lake.entity, day).latest() != count
    }


def rebuild(lake: Lake, warehouse: Warehouse, first_day: Day, last_day: Day) -> None:
    """Rebuild a range of warehouse partitions from the lake, removing duplicates left by reruns.

    Keeps the entire row with the highest counters per key and load day. Rows with a null in any
    key column are dropped.
    """
    entity = lake.entity
    combined_df = lake.read().unionByName(warehouse.read_entity(entity))
    days = list_load_days(combined_df.filter(loaded_between(first_day, last_day)))
    valid_df = filter_not_null(lake.read_days(days), *entity.key)
    deduplicated_df = deduplicate_by_precedence(
        valid_df, [*entity.key, *PARTITION_COLUMNS], precedence=entity.counters
    )
    warehouse.replace_days(entity, deduplicated_df, days)
    logger.info("rebuilt the %s table from %s to %s", entity.name, first_day, last_day)


def import_int32_lake(path: str, lake: Lake, warehouse: Warehouse) -> None:
    """Bring the history in another collector's lake into this lake and the warehouse.

    Rows keep their load days, and join any that are there already. Each day of ``path`` is taken
    over once, however often the import runs, so import only days that are complete.
    """
    spark = lake.spark
    source_df = read_int32_lake(lake.spark, lake.entity, path)
    source_id = hashlib.sha256(storage.qualify_path(spark, path).encode()).hexdigest()[
        :16
    ]
    # Log each batch's days before writing, so an interrupted import resumes without duplicates.
    batch_log = MetadataLog(spark, f"{lake.path}/_imports/{source_id}")
    days = list_load_days(source_df)
    if new_days := set(days) - {
        LoadDay(*day) for batch in batch_log.all() for day in batch
    }:
        batch_log.add(sorted(new_days))
    lake.create()
    for batch_id, batch in enumerate(batch_log.all()):
        batch_df = source_df.filter(loaded_on(LoadDay(*day) for day in batch))
        lake.land(batch_df, f"import-{source_id}-{batch_id}")

    if unpromoted_days := find_unpromoted_days(lake, warehouse, among=days):
        warehouse.overwrite_days(lake.entity, lake.read(), unpromoted_days, by_day=True)
        _record_promotions(lake, warehouse, unpromoted_days)


def backfill_comments(
    responses: ResponseArchive, lake: Lake, warehouse: Warehouse
) -> None:
    """Overwrite the partition for the day before each run with all comments published that day.

    A daily run sees only comments posted before it; the next run's ``responses`` contain the rest.
    Missing comments are also added to the lake, so reports and later promotions include them.
    """
    days = [
        run_date - dt.timedelta(days=1) for run_date in responses.run_dates(COMMENTS)
    ]
    responses.require_finished()
    comments = storage.checkpoint(
        extract_previous_day_comments(responses.attempts(COMMENTS))
    )
    lake.create()
    missing_comments = comments.join(
        lake.read_days(days), ["comment_id", *PARTITION_COLUMNS], "anti"
    )
    lake.land(missing_comments, f"backfill-{storage.unique_name()}")
    warehouse.replace_days(COMMENT, comments, days)
    _record_promotions(
        lake, warehouse, find_unpromoted_days(lake, warehouse, among=days)
    )


def _record_promotions(
    lake: Lake, warehouse: Warehouse, row_counts: dict[LoadDay, int]
) -> None:
    for day, count in row_counts.items():
        get_promotion_log(warehouse, lake.entity, day).add(count)
