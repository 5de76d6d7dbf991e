"""The command line: one subcommand for each job that a team runs or schedules."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.functions.lateness import ALLOWED_LATENESS
from eventlake.jobs import (
    compaction,
    ingestion,
    monitor,
    recovery,
    reprocessing,
    serving,
)
from eventlake.operators import checkpoints, lake_listing, metrics
from eventlake.plans.registry import all_queries
from eventlake.session import build_session
from eventlake.sources.catalog import register_table
from eventlake.sources.commits import UnsafeWriteError
from eventlake.sources.lake import SILVER_PREFIX, Lake
from eventlake.sources.listing import list_objects
from eventlake.sources.message_log import open_log
from eventlake.sources.tables import LakeTable
from eventlake.streaming import intake
from eventlake.streaming.applications import APPLICATIONS, MAIN_OUTPUTS
from eventlake.streaming.runner import STATE_STORES, StateOptions, run

_METRICS = {
    "active-users": metrics.active_windows,
    "events-by-type": metrics.events_by_type,
    "activity-windows": metrics.activity_histogram,
    "event-count": metrics.document_count,
}
_LOCATION_HELP = {
    "requests": "Parquet file or folder of posted requests",
    "log": "kafka://HOST:PORT/TOPIC, or a Parquet folder of messages",
    "lake": "root folder of the lake",
    "target": "folder to write, which must not exist yet",
    "data": "folder of extracts",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand, and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.handler(spark or build_session(f"eventlake {args.command}"), args)
    except (monitor.StaleOutputError, UnsafeWriteError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the requests that are new since the last run, and publish the valid ones."""
    requests = LakeTable(
        spark, args.requests, schemas.REQUEST_SCHEMA, partition_by=()
    ).read_stream()
    log = open_log(spark, args.log)
    lake = Lake(spark, args.lake)
    run(*intake.ingestion_outputs(requests, log, lake), every=args.every)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Feed the lake from the log, resuming from saved progress."""
    log = open_log(spark, args.log, args.batch_size)
    lake = Lake(spark, args.lake)
    outputs = (APPLICATIONS[name](log, lake, args.lateness) for name in args.outputs)
    state = StateOptions(
        args.store, args.partitions, args.window_store, args.window_partitions
    )
    run(*outputs, every=args.every, state=state)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """After lost progress, merge the log, recount, and let the stopped streams resume."""
    log = open_log(spark, args.log)
    lake = Lake(spark, args.lake)
    actions = recovery.recover(
        log, lake, args.before or datetime.now(UTC), args.lateness
    )
    _print_rows(actions.groupBy("action").count().orderBy("action"))


def _metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a served metric as JSON lines."""
    store = Lake(spark, args.lake).running_counts
    _print_rows(
        _METRICS[args.metric](
            store.revisions.read() if args.revisions else store.read()
        )
    )


def _check_freshness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Exit with status 1 unless something was written under a prefix lately."""
    objects = list_objects(spark, args.lake, args.prefix)
    if args.data_only:
        objects = lake_listing.data_files(objects)
    print(monitor.check_freshness(objects, args.prefix, args.max_age, args.as_of))


def _progress(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print how far and how steadily the outputs commit, as JSON lines."""
    objects = list_objects(spark, args.lake, "checkpoints/")
    _print_rows(
        checkpoints.stream_health(
            objects, "checkpoints", args.outputs, datetime.now(UTC)
        )
    )


def _inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table of every object in the lake, hidden and empty ones included."""
    monitor.write_inventory(spark, args.lake, args.target, args.prefix)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recount a range of silver's dates from bronze."""
    lake = Lake(spark, args.lake)
    reprocessing.backfill(lake.bronze.read(), lake.silver, args.first, args.last)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the log's events that bronze lacks."""
    actions = reprocessing.merge_messages(
        open_log(spark, args.log).read(), Lake(spark, args.lake)
    )
    _print_rows(actions.groupBy("action").count().orderBy("action"))


def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write bronze with one row per event id."""
    reprocessing.write_deduplicated_events(
        Lake(spark, args.lake).bronze.read(), args.target
    )


def _rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the hourly, daily and weekly totals from silver."""
    lake = Lake(spark, args.lake)
    reprocessing.write_rollups(lake.silver.read(), lake)


def _republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish bronze's events to a log again."""
    ingestion.republish(Lake(spark, args.lake).bronze.read(), open_log(spark, args.log))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table's small files, in place or into a copy, and check the row counts."""
    table = getattr(Lake(spark, args.lake), args.table)
    if args.target:
        compacted = compaction.compact(table, args.target, dates=args.dates)
    else:
        compacted = compaction.compact_in_place(table, dates=args.dates)
    _print_rows(compacted.files.orderBy("date"))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert silver's counts into the store that the metrics are served from."""
    lake = Lake(spark, args.lake)
    rows = serving.repair_from_silver(lake.silver.read(), lake.running_counts)
    _print_rows(rows.groupBy("action").count().orderBy("action"))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write silver as bulk payloads for a search index."""
    serving.export_payloads(Lake(spark, args.lake).silver.read(), args.target)


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enter bronze and silver in the catalog as user_events and user_metrics."""
    lake = Lake(spark, args.lake)
    register_table(lake.bronze, f"{args.database}.user_events")
    register_table(lake.silver, f"{args.database}.user_metrics")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of extracts."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _print_rows(report: DataFrame) -> None:
    for (line,) in report.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "eventlake", description="User-event analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(handler: Callable, *locations: str) -> Callable:
        name = handler.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        own.set_defaults(handler=handler)
        for location in locations:
            own.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return own.add_argument

    span = {"type": _seconds, "metavar": "SECONDS"}
    every = {**span, "help": "keep running, with a batch this often"}

    option = command(_ingest, "requests", "log", "lake")
    option("--every", **every)

    option = command(_stream, "log", "lake")
    option("--outputs", nargs="+", choices=APPLICATIONS, default=MAIN_OUTPUTS)
    option(
        "--lateness",
        **span,
        default=ALLOWED_LATENESS,
        help="how long windows stay open",
    )
    option("--batch-size", type=int, help="most Kafka messages, or files, in one batch")
    option("--every", **every)
    keyed = {"help": "of state per user or event"}
    windowed = {"help": "of state per window"}
    option("--store", choices=STATE_STORES, default=StateOptions.store, **keyed)
    option("--partitions", type=int, **keyed)
    option(
        "--window-store",
        choices=STATE_STORES,
        default=StateOptions.window_store,
        **windowed,
    )
    option(
        "--window-partitions",
        type=int,
        default=StateOptions.window_partitions,
        **windowed,
    )

    option = command(_recover, "log", "lake")
    option(
        "--before",
        type=datetime.fromisoformat,
        help="merge up to this time, instead of now",
    )
    option(
        "--lateness", **span, default=ALLOWED_LATENESS, help="as given to the streams"
    )

    option = command(_progress, "lake")
    option("--outputs", nargs="+", choices=APPLICATIONS, default=MAIN_OUTPUTS)

    option = command(_inventory, "lake", "target")
    option("--prefix", default="")

    option = command(_metrics, "lake")
    option("metric", choices=_METRICS)
    option(
        "--revisions",
        action="store_true",
        help="count all revisions, like an unkeyed index",
    )

    option = command(_check_freshness, "lake")
    option("--prefix", default=SILVER_PREFIX)
    option("--max-age", **span, default=lake_listing.MAX_AGE)
    option(
        "--as-of", type=datetime.fromisoformat, help="the check time, instead of now"
    )
    option("--data-only", action="store_true", help="ignore commit logs and leftovers")

    option = command(_backfill, "lake")
    option("--first", type=date.fromisoformat, required=True)
    option("--last", type=date.fromisoformat, required=True)

    command(_merge, "log", "lake")
    command(_dedup, "lake", "target")
    command(_rollup, "lake")
    command(_republish, "lake", "log")
    command(_repair, "lake")
    command(_export, "lake", "target")

    option = command(_compact, "lake")
    option("table", choices=("bronze", "silver"))
    option("--target", help="write a copy here and leave the table as it is")
    option("--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST"))

    option = command(_register, "lake")
    option("--database", default="default")

    option = command(_query, "data")
    option(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    option(
        "--output", help="write the whole result here instead of showing its first rows"
    )
    return parser
