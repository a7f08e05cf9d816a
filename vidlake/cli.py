"""The command line: one subcommand per job, for a scheduler or a person to call.

Every job works on one data folder. A job that fails ends with its error and can be run again.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vidlake.catalogue import QUERIES
from vidlake.concurrency import run_concurrently
from vidlake.entities import CHANNEL, COMMENT, ENTITIES, VIDEO, Entity
from vidlake.marts.questions import run_query, register_warehouse
from vidlake.plans import upsert
from vidlake.plans.compact import compact
from vidlake.plans.daily import Route, catch_up, collect_day, run_daily_jobs
from vidlake.plans.extract import extract, build_extraction
from vidlake.plans.fetch import fetch
from vidlake.plans.load import load, replay
from vidlake.plans.promote import backfill_comments, import_int32_lake, promote, rebuild
from vidlake.plans.purge import purge_untracked
from vidlake.session import build_session
from vidlake.sources.api import ApiClient, HttpTransport
from vidlake.sources.folder import DataFolder
from vidlake.sources.responses import UnfinishedFetch
from vidlake.sources.topics import FolderTopic, KafkaTopic, Topic
from vidlake.sources.warehouse import Warehouse
from vidlake.streaming.comments import HourlyComments, MostDiscussed, UniqueComments
from vidlake.streaming.pairs import CommentsWithVideo
from vidlake.streaming.sessions import CommenterSessions
from vidlake.streaming.snapshots import ChannelChanges, ViewGains

# Each live result with the topics that it reads, in the order it takes them.
STREAMING_JOBS = {
    "unique_comments": (UniqueComments, [COMMENT]),
    "hourly_comments": (HourlyComments, [COMMENT]),
    "most_discussed": (MostDiscussed, [COMMENT]),
    "commenter_sessions": (CommenterSessions, [COMMENT]),
    "view_gains": (ViewGains, [VIDEO]),
    "comments_with_video": (CommentsWithVideo, [COMMENT, VIDEO]),
    "channel_changes": (ChannelChanges, [CHANNEL]),
}

# How to read a query's setting from the command line, by the type of its default.
_PARSERS_BY_TYPE = {dt.date: dt.date.fromisoformat, int: int, str: str}


class Commands:
    """The subcommands. Each method's docstring is its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.data = DataFolder(spark, options.data)
        root = options.warehouse or f"{options.data}/warehouse"
        self.warehouse = Warehouse(spark, options.database, root, options.tables)

    def collect(self) -> None:
        """Fetch a day and, once that has finished, take it through to the warehouse."""
        channels = self.data.tracked_channels()
        routes = [self._route(each) for each in ENTITIES]
        day, quota = self.options.date, self.options.quota
        for run in collect_day(channels, day, self._client(), quota, self.data, routes):
            print(run)

    def fetch(self) -> None:
        """Request a day's data from the live API and archive every attempt."""
        channels = self.data.tracked_channels()
        archive = self.data.responses()
        if not fetch(
            channels, self.options.date, self._client(), archive, self.options.quota
        ):
            raise SystemExit(
                "the quota ran out; run again with a higher one to fetch the rest"
            )

    def daily(self) -> None:
        """Extract, load and promote the archived responses of a day, or of each in a range."""
        first, last = self.options.days or [self.options.date] * 2
        days = [
            first + dt.timedelta(days=number)
            for number in range((last - first).days + 1)
        ]
        job = partial(
            run_daily_jobs, self.data.tracked_channels(), days, self.data.responses()
        )
        jobs = [
            partial(job, self._route(entity), self.data.failure_reports(entity))
            for entity in self.options.entities
        ]
        for runs in run_concurrently(self.spark, *jobs):
            print(*runs, sep="\n")

    def extract(self) -> None:
        """Publish the records in a day's archived responses."""
        entity = self.options.entity
        day = self.options.date
        found = build_extraction(
            entity, self.data.responses().on(day), self.data.tracked_channels()
        )
        reports = self.data.failure_reports(entity)
        extract(entity, found, self._topic(entity), reports, day.isoformat())

    def load(self) -> None:
        """Append a topic's new messages to the lake."""
        entity = self.options.entity
        quarantine = self.data.quarantine(entity) if self.options.quarantine else None
        load(self._topic(entity), self.data.lake(entity), self.options.date, quarantine)

    def promote(self) -> None:
        """Copy one load day from the lake to the warehouse."""
        promote(self.data.lake(self.options.entity), self.warehouse, self.options.date)

    def catch_up(self) -> None:
        """Load and promote the topics' backlog under the days on which it arrived."""
        self._show(catch_up([self._route(entity) for entity in self.options.entities]))

    def rebuild(self) -> None:
        """Replace a range of warehouse days with their lake rows, freed of repeats."""
        rebuild(self.data.lake(self.options.entity), self.warehouse, *self.options.days)

    def backfill_comments(self) -> None:
        """Complete the comments of the day before a run from that run's responses."""
        responses = self.data.responses().on(self.options.date)
        backfill_comments(responses, self.data.lake(COMMENT), self.warehouse)

    def import_lake(self) -> None:
        """Take over a lake with 32-bit counters and dates stored as timestamps."""
        import_int32_lake(
            self.options.path, self.data.lake(self.options.entity), self.warehouse
        )

    def purge(self) -> None:
        """Take the channels that are off the tracked list out of the lakes and entity tables."""
        lakes = {entity: self.data.lake(entity) for entity in ENTITIES}
        self._show(purge_untracked(self.data.tracked_channels(), lakes, self.warehouse))

    def upsert(self) -> None:
        """Merge messages into the tables of current videos and comments."""
        for entity, refresh in (
            (VIDEO, upsert.refresh_videos),
            (COMMENT, upsert.refresh_comments),
        ):
            refresh(
                self.data.lake(entity),
                self._topic(entity),
                self.warehouse,
                self.options.since,
            )

    def replay(self) -> None:
        """Publish a whole lake to another topic."""
        target = self._named_topic(self.options.to)
        replay(self.data.lake(self.options.entity), target, self.options.delivery)

    def compact(self) -> None:
        """Rewrite a lake's days into few files."""
        lake = self.data.lake(self.options.entity)
        self._show(compact(lake, self.options.into, self.options.days))

    def live(self) -> None:
        """Bring a live result up to date, or keep it so."""
        kind, entities = STREAMING_JOBS[self.options.name]
        result = kind(self.spark, f"{self.data.root}/live/{self.options.name}")
        if isinstance(result, ChannelChanges):
            result.set_baseline(self.data.lake(CHANNEL).read())
        streams = [self._topic(entity).stream() for entity in entities]
        result.start(*streams, every=self.options.every).awaitTermination()
        self._show(result.read())

    def sql(self) -> None:
        """Run a query over the warehouse's tables."""
        register_warehouse(self.warehouse)
        self._show(run_query(self.spark, self.options.text, self.options.parameters))

    def query(self) -> None:
        """Run a ready-made report, audit or model. Those that store a table use the warehouse."""
        query = QUERIES[self.options.name]
        accepted = inspect.signature(query).parameters
        keywords = {"warehouse": self.warehouse} if "warehouse" in accepted else {}
        for name, text in self.options.set:
            read = (
                _PARSERS_BY_TYPE.get(type(accepted[name].default))
                if name in accepted
                else None
            )
            if read is None:
                raise SystemExit(f"{self.options.name} has no setting called {name}")
            keywords[name] = read(text)
        self._show(query(self.spark, self.data.root, **keywords))

    def _client(self) -> ApiClient:
        return ApiClient(HttpTransport(self.options.api_url), self.options.concurrency)

    def _named_topic(self, name: str) -> Topic:
        servers = self.options.kafka
        settings = dict(self.options.topic_option)
        if not servers:
            return FolderTopic(self.spark, self.data.path(name), settings)
        return KafkaTopic(
            self.spark, servers, name, f"{self.data.root}/receipts/{name}", settings
        )

    def _topic(self, entity: Entity) -> Topic:
        return self._named_topic(self.options.topics.format(entity=entity.name))

    def _route(self, entity: Entity) -> Route:
        return Route(self._topic(entity), self.data.lake(entity), self.warehouse)

    def _show(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=False)


def _entity(name: str) -> Entity:
    for entity in ENTITIES:
        if entity.name == name:
            return entity
    raise argparse.ArgumentTypeError("choose channel, video or comment")


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("write NAME=VALUE")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vidlake", description=__doc__)
    option = parser.add_argument
    option(
        "--data",
        required=True,
        help="data folder, on any file system that Spark can reach",
    )
    option("--warehouse", help="folder for the tables' files (default: DATA/warehouse)")
    option(
        "--database", default="vidlake", help="catalog database (default: %(default)s)"
    )
    option("--tables", default="{entity}s", help="table names (default: %(default)s)")
    option(
        "--topics",
        default="{entity}_messages",
        help="topic names (default: %(default)s)",
    )
    option(
        "--kafka",
        metavar="SERVERS",
        help="keep topics in Kafka instead of the data folder",
    )
    pairs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    }
    option(
        "--topic-option",
        help="a Spark source option, such as maxBytesPerTrigger",
        **pairs,
    )
    option("--hive", action="store_true", help="use the Hive metastore as the catalog")
    option("--master", help="Spark master, unless spark-submit sets it")
    settings = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    option("--conf", help="a Spark setting, such as spark.jars.packages", **settings)
    option(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    option("--rows", type=int, default=20, help="rows to show (default: %(default)s)")
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    day = dt.date.fromisoformat
    today = dt.datetime.now(dt.timezone.utc).date()
    shared = {
        "entity": {"type": _entity, "help": "channel, video or comment"},
        "entities": {
            "type": _entity,
            "nargs": "*",
            "default": ENTITIES,
            "help": "default: all",
        },
        "--date": {
            "type": day,
            "default": today,
            "help": "run date (default: today in UTC)",
        },
    }
    day_range = {"type": day, "nargs": 2, "metavar": ("FIRST", "LAST")}

    def command(
        method: Callable[[Commands], None], *arguments: str
    ) -> Callable[..., object]:
        name = method.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(run=method)
        for argument in arguments:
            subparser.add_argument(argument, **shared[argument])
        return subparser.add_argument

    for fetching in (Commands.collect, Commands.fetch):
        option = command(fetching, "--date")
        option("--api-url", required=True, help="base address of the API")
        option(
            "--quota", required=True, type=int, help="attempts allowed for the run date"
        )
        option("--concurrency", type=int, default=8, help="requests in flight at once")
    option = command(Commands.daily, "entities", "--date")
    option("--days", help="make up for a range of missed runs instead", **day_range)
    command(Commands.extract, "entity", "--date")
    option = command(Commands.load, "entity", "--date")
    option("--quarantine", action="store_true", help="set faulty messages aside")
    command(Commands.promote, "entity", "--date")
    command(Commands.catch_up, "entities")
    option = command(Commands.rebuild, "entity")
    option("--days", required=True, **day_range)
    command(Commands.backfill_comments, "--date")
    option = command(Commands.import_lake, "entity")
    option("path", help="the lake's folder")
    command(Commands.purge)
    option = command(Commands.upsert)
    option("--since", type=day, help="skip messages received before this day")
    option = command(Commands.replay, "entity")
    option("--to", required=True, help="name of the topic to fill")
    option(
        "--delivery", default="replay", help="a replay of this name is sent only once"
    )
    option = command(Commands.compact, "entity")
    option("--into", help="folder for the compacted days (default: in place)")
    option("--days", **day_range)
    option = command(Commands.live)
    option("name", choices=STREAMING_JOBS)
    option(
        "--every", help='keep running with a batch at this interval, such as "1 minute"'
    )
    option = command(Commands.sql)
    option("text", help="a query with :name parameters")
    option("--parameters", type=json.loads, help="their values, as a JSON object")
    option = command(Commands.query)
    option("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    option("--set", help="an argument of the query, such as cutoff", **pairs)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vidlake").setLevel(logging.INFO)
    spark = spark or build_session(options.master, dict(options.conf), options.hive)
    try:
        options.run(Commands(spark, options))
    except UnfinishedFetch as unfinished:
        raise SystemExit(str(unfinished)) from unfinished
