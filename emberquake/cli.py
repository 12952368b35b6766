"""Run a ready-made query, or one stage of the live system.

The stages (poll, publish, process, store, dashboard) meet in a home folder and, with --kafka, at
a broker. A stage works off what has arrived and ends, unless --every keeps it running.
"""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from emberquake.hazards import (
    ALERT_CONFIDENCE,
    ALERT_MAGNITUDE,
    FIRE,
    HAZARDS,
    AlertRules,
    Hazard,
)
from emberquake.jobs.dashboard import refresh_views, summarize
from emberquake.plans.catalog import QUERIES
from emberquake.session import create_session
from emberquake.sources import http
from emberquake.sources.batches import BatchLog
from emberquake.sources.database import Database
from emberquake.sources.tables import SCHEMAS
from emberquake.sources.topics import FolderTopic, KafkaTopic, Topic
from emberquake.streaming.pollers import poll_feed
from emberquake.streaming.processor import archive_and_alert, database_loader
from emberquake.streaming.publishers import fire_publisher, quake_publisher, read_report

FIRE_KEY_VARIABLE = "EMBERQUAKE_FIRE_KEY"

_HAZARDS = {hazard.name: hazard for hazard in HAZARDS}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except KeyboardInterrupt:
        raise SystemExit(
            "Stopped. A stage resumes from its checkpoints when run again."
        ) from None


def queries(_options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def run(options: Namespace) -> None:
    """Run a ready-made query over a folder of recorded tables."""
    query = QUERIES[options.query]
    extras = {
        name: value for name in ("output", "as_of") if (value := getattr(options, name))
    }
    if unknown := extras.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.query} takes no --{unknown.pop().replace('_', '-')}"
        )
    result = query(create_session(), options.data, **extras)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def poll(options: Namespace) -> None:
    """Fetch a feed and keep its responses."""
    hazard = _HAZARDS[options.hazard]
    key = os.environ.get(FIRE_KEY_VARIABLE, "")
    if hazard is FIRE and not key:
        raise SystemExit(f"Set {FIRE_KEY_VARIABLE} to your key for the fire feed")
    spark = create_session()
    if hazard is FIRE:
        pollers = [(options.product, area) for area in options.area or [http.FIRE_AREA]]
        table = spark.createDataFrame(pollers, "product STRING, area STRING")
    else:
        table = spark.createDataFrame([("main",)], "poller STRING")
    mirror = {f"{hazard.name}_url": options.url} if options.url else {}
    transport = http.HttpTransport(key, **mirror)
    poll_feed(
        table, f"{options.home}/{hazard.name}_poller", hazard, transport, options.every
    )


def publish(options: Namespace) -> None:
    """Turn a feed's responses into messages, each event once."""
    spark = create_session()
    hazard = _HAZARDS[options.hazard]
    log = BatchLog(spark, f"{options.home}/{hazard.name}_poller/polls")
    polls = log.read_stream(SCHEMAS[f"{hazard.name}_polls"])
    folder = f"{options.home}/{hazard.name}_publisher"
    topic = _create_topic(spark, options, hazard)
    if hazard is FIRE:
        fire_publisher(polls, folder, topic, options.cap or None).run(options.every)
    else:
        quake_publisher(polls, folder, topic).run(options.every)


def report(options: Namespace) -> None:
    """Show what a feed's latest polls fetched, published, skipped and held back."""
    polls = read_report(create_session(), f"{options.home}/{options.hazard}_publisher")
    polls.orderBy("polled_at", "poll_id", ascending=False).show(truncate=False)


def process(options: Namespace) -> None:
    """Archive both topics as CSV and raise their alerts."""
    topics = _read_hazard_streams(create_session(), options)
    rules = AlertRules(options.above, tuple(options.levels))
    archive_and_alert(topics, f"{options.home}/archive", options.console, rules).run(
        options.every
    )


def store(options: Namespace) -> None:
    """Copy both topics to the database named by spark.emberquake.jdbc.url."""
    spark = create_session()
    folder = f"{options.home}/database_loader"
    database = Database.from_settings(spark, folder)
    database_loader(_read_hazard_streams(spark, options), folder, database).run(
        options.every
    )


def dashboard(options: Namespace) -> None:
    """Publish the dashboard's eight views from the archives."""
    spark = create_session()
    archives = options.archives or f"{options.home}/archive"
    places = spark.read.parquet(options.places)
    as_of = options.as_of or datetime.now(timezone.utc)
    views = refresh_views(spark, archives, places, as_of, f"{options.home}/dashboard")
    summarize(views).groupBy("view_name").sum("event_count").show(truncate=False)


def _create_topic(spark: SparkSession, options: Namespace, hazard: Hazard) -> Topic:
    if options.kafka:
        return KafkaTopic(
            spark, hazard.topic, options.kafka, {"startingOffsets": "earliest"}
        )
    return FolderTopic(spark, hazard.topic, f"{options.home}/topics")


def _read_hazard_streams(
    spark: SparkSession, options: Namespace
) -> dict[Hazard, DataFrame]:
    return {
        hazard: _create_topic(spark, options, hazard).read_stream()
        for hazard in HAZARDS
    }


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="emberquake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    def shared(name: str, **details: object) -> ArgumentParser:
        parent = ArgumentParser(add_help=False)
        parent.add_argument(name, **details)
        return parent

    hazard = shared("hazard", choices=_HAZARDS)
    home = shared("--home", required=True, help="folder shared by the stages")
    every = shared("--every", help='keep running at an interval such as "20 seconds"')
    kafka = shared(
        "--kafka", metavar="SERVERS", help="use Kafka instead of folders as topics"
    )
    as_of = shared(
        "--as-of", type=_instant, help="the present, in ISO 8601; UTC if no offset"
    )

    add(queries)
    running = add(run, as_of)
    running.add_argument("query", choices=QUERIES, metavar="QUERY")
    running.add_argument("--data", required=True, help="folder of recorded tables")
    running.add_argument("--output", help="folder for the tables that the query writes")
    running.add_argument(
        "--save", help="write the result here as Parquet instead of showing it"
    )
    polling = add(poll, hazard, home, every)
    polling.add_argument("--url", help="base address of a mirror of the feed")
    polling.add_argument("--product", default=http.FIRE_PRODUCT)
    polling.add_argument(
        "--area", action="append", help='"world" or west,south,east,north'
    )
    publishing = add(publish, hazard, home, every, kafka)
    publishing.add_argument(
        "--cap", type=int, help="most fires per poll; by default all"
    )
    add(report, hazard, home)
    processing = add(process, home, every, kafka)
    processing.add_argument(
        "--console", action="store_true", help="also print the alerts"
    )
    processing.add_argument(
        "--above",
        type=float,
        default=ALERT_MAGNITUDE,
        help="magnitude above which a quake alerts",
    )
    processing.add_argument(
        "--levels",
        nargs="+",
        default=ALERT_CONFIDENCE,
        help="confidences at which a fire alerts",
    )
    add(store, home, every, kafka)
    viewing = add(dashboard, home, as_of)
    viewing.add_argument(
        "--places", required=True, help="Parquet with place_id, lat, lon and cc"
    )
    viewing.add_argument(
        "--archives", help="folder of existing CSV archives to use instead"
    )
    return parser
