"""The command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillflow.functions.time import shift_time
from tillflow.plans.catalog import all_queries
from tillflow.plans.ingest.publishing import SINKS, publish_events
from tillflow.plans.sales.report import (
    REPORT_SECTIONS,
    transaction_history,
    write_sales_report,
)
from tillflow.plans.state.metrics_upkeep import MetricsByDay
from tillflow.profiles import load_profile, parse_length
from tillflow.schema import CHANGE_TOPIC
from tillflow.session import build_session
from tillflow.sinks.tables import ResultTables, open_mutable_table
from tillflow.sinks.topic import TOPIC_PARTITIONS, send_to_kafka
from tillflow.sources.feed import ReceivedFeed, to_source_events
from tillflow.sources.tables import read_feed, read_table
from tillflow.storage.filesystem import Folder
from tillflow.storage.scratch import materialize, temporary_scratch
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming import activity, arrivals, frequent, metrics, outputs, voids
from tillflow.streaming.existing import ExistingTablesJob
from tillflow.streaming.sales import SalesJob, run_sales_job
from tillflow.streaming.state import validate_initial_state, current_sales
from tillflow.streaming.upkeep import find_expired_paths

# Each side job with the lists from the data folder that it needs.
AUXILIARY_JOBS = {
    "archive": (outputs.ArchiveJob, ()),
    "drop-redeliveries": (outputs.RedeliveryFilterJob, ()),
    "change-feed": (outputs.ChangeFeedJob, ()),
    "finalized-windows": (outputs.FinalizedWindowsJob, ()),
    "rolling-sales": (metrics.RollingSalesJob, ()),
    "running-totals": (metrics.RunningTotalsJob, ()),
    "leaderboard": (metrics.CategoryLeaderboardJob, ("products",)),
    "void-matches": (voids.VoidMatchJob, ()),
    "void-alerts": (voids.VoidAlertJob, ()),
    "sessions": (activity.ActivitySessionJob, ()),
    "freshness": (activity.FreshnessJob, ("stores",)),
    "frequent-pairs": (frequent.FrequentPairsJob, ()),
    "arrival-rates": (arrivals.ArrivalRateJob, ()),
}

# The sales job's tables as their readers see them.
VIEWS = {"sales": current_sales, "metrics": metrics.current_metrics}
AUXILIARY_VIEWS = {voids.VOID_MATCHES: voids.current_void_matches}


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run the sales job: keep the current state and the store metrics up to date."""
    run_sales_job(spark, args.profile, args.drain)


def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Build the sales job's tables from a whole archived feed."""
    history = to_source_events(read_feed(spark, args.data))
    SalesJob.for_profile(spark, args.profile).bootstrap(history)


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Start the sales job's tables from an existing table with one row per live sale."""
    sales = spark.read.load(args.state, format=args.format)
    validate_initial_state(sales)
    SalesJob.for_profile(spark, args.profile).adopt(sales)


def _take_over(spark: SparkSession, args: Namespace) -> None:
    """Keep another job's tables of live sales and of metrics current in place, for any reader."""
    profile = args.profile
    job = ExistingTablesJob(
        spark,
        profile.tables_path,
        sales=open_mutable_table(spark, args.state, args.format),
        metrics=open_mutable_table(spark, args.metrics, args.metrics_format),
        **profile.job_settings(),
    )
    interval = None if args.drain else profile.trigger_interval
    job.run(profile.source, profile.checkpoint_path, interval, profile.compact_every)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the many small writes in the sales job's tables, and drop superseded state rows."""
    SalesJob.for_profile(spark, args.profile).compact()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the live sales or the metrics to a new folder, for tools without this library."""
    tables = SalesJob.for_profile(spark, args.profile).tables.snapshot()
    VIEWS[args.view](tables).write.save(args.to, format=args.format)


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Check the sales job's metrics against a recompute from its state, and fail if they differ."""
    wrong = materialize(SalesJob.for_profile(spark, args.profile).discrepancies())
    if not wrong.isEmpty():
        wrong.show(truncate=False)
        raise SystemExit(
            f"{wrong.count()} windows differ from the state; 'recompute' repairs them"
        )
    print("the metrics agree with the state")


def _recompute(spark: SparkSession, args: Namespace) -> None:
    """Replace the sales job's metrics by a recompute from its state."""
    print(f"{SalesJob.for_profile(spark, args.profile).recompute()} metrics rows")


def _replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Merge the quarantined events that can be repaired."""
    SalesJob.for_profile(spark, args.profile).replay_quarantine()


def _expire_tombstones(spark: SparkSession, args: Namespace) -> None:
    """Drop the voids that the state has remembered for longer than the retention time."""
    limit = shift_time(F.current_timestamp(), -args.retention)
    print(
        f"{SalesJob.for_profile(spark, args.profile).drop_tombstones(limit)} tombstones dropped"
    )


def _side_job(spark: SparkSession, args: Namespace) -> None:
    """Run one of the other streaming jobs on a folder of received batches."""
    job_class, lists = AUXILIARY_JOBS[args.job]
    inputs = {name: read_table(spark, args.data, name) for name in lists}
    own_folder = f"{args.root}/{args.job}"
    job = job_class(spark, f"{own_folder}/tables", **inputs)
    interval = None if args.drain else args.trigger
    job.run(
        ReceivedFeed(args.feed),
        f"{own_folder}/checkpoint",
        interval,
        args.compact_every,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the batch report on a folder of JSON-lines files, and print it."""
    report = write_sales_report(spark, args.input, args.output, args.window)
    for section in REPORT_SECTIONS:
        print(section)
        report.read(section).orderBy(1).show(truncate=False)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Print the first events of one transaction, beside the quantity that the metrics use."""
    history = transaction_history(read_feed(spark, args.data), args.transaction_id)
    history.orderBy("history_no").show(args.rows, truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the archived feed to files, to an outbox table or to Kafka."""
    feed = read_feed(spark, args.data)
    if args.sink == "kafka":
        send_to_kafka(feed, args.to, args.topic)
    else:
        publish_events(feed, args.sink, args.to, args.topic, args.partitions)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of days in a metrics table that is divided by day."""
    days = MetricsByDay(spark, args.tables, args.window)
    days.backfill(read_feed(spark, args.data), args.first_day, args.last_day)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and print its first rows or write all of them as Parquet."""
    query = all_queries()[args.name]
    kept_in = {"output_dir": args.tables} if args.tables else {}
    if kept_in and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} writes no tables; use --output to keep its result"
        )
    result = query(spark, args.data, **kept_in)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a stored table, or with the name 'sales' of the live sales."""
    tables = Warehouse(spark, args.tables).snapshot()
    views = VIEWS | AUXILIARY_VIEWS
    if not tables.names():
        rows = ResultTables(spark, args.tables).read(args.table)
    else:
        rows = (
            views[args.table](tables)
            if args.table in views
            else tables.read(args.table)
        )
    rows.show(args.rows, truncate=False)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders and files that have been out of use for a while, and can be deleted."""
    for path in find_expired_paths(Folder(spark, args.tables), args.retention):
        print(path)


def _build_parent_parser(*flags: str, **options: object) -> ArgumentParser:
    parent = ArgumentParser(add_help=False)
    parent.add_argument(*flags, **options)
    return parent


def build_parser() -> ArgumentParser:
    """All commands with their options."""
    data = _build_parent_parser(
        "--data", required=True, help="folder of the archived input tables"
    )
    tables = _build_parent_parser(
        "--tables", required=True, help="folder of the stored tables"
    )
    drain = _build_parent_parser(
        "--drain", action="store_true", help="work off what has arrived, then end"
    )
    window = _build_parent_parser(
        "--window", type=parse_length, default="5 minutes", help="window length"
    )
    rows = _build_parent_parser(
        "--rows", type=int, default=20, help="number of rows to print"
    )
    file_format = _build_parent_parser(
        "--format", default="parquet", help="any format that Spark has"
    )
    profile = _build_parent_parser(
        "--profile", default="local-files", help="name of the profile"
    )
    profile.add_argument(
        "--profiles", help="TOML file of profiles, instead of the packaged one"
    )
    profile.add_argument(
        "--root", required=True, help="folder at which relative paths start"
    )

    parser = ArgumentParser(
        prog="tillflow", description="Change-feed analytics for tills."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        return added

    command(_stream, profile, drain)
    command(_bootstrap, profile, data)
    command(_adopt, profile, file_format).add_argument(
        "--state", required=True, help="its folder"
    )
    take_over = command(_take_over, profile, drain, file_format)
    take_over.add_argument(
        "--state", required=True, help="folder of the table of live sales"
    )
    take_over.add_argument(
        "--metrics", required=True, help="folder of the metrics table"
    )
    take_over.add_argument("--metrics-format", default="parquet")
    command(_compact, profile)
    export = command(_export, profile, file_format)
    export.add_argument("view", choices=VIEWS)
    export.add_argument("--to", required=True, help="folder to create")
    command(_verify, profile)
    command(_recompute, profile)
    command(_replay_quarantine, profile)
    expire = command(_expire_tombstones, profile)
    expire.add_argument(
        "--retention", type=parse_length, required=True, help="such as '14 days'"
    )

    side_job = command(_side_job, drain)
    side_job.add_argument("job", choices=AUXILIARY_JOBS)
    side_job.add_argument(
        "--feed", required=True, help="folder that the batches arrive in"
    )
    side_job.add_argument(
        "--root", required=True, help="folder in which the job gets a subfolder"
    )
    side_job.add_argument(
        "--data", default=".", help="folder of the store and product lists"
    )
    side_job.add_argument("--trigger", type=parse_length, default="10 seconds")
    side_job.add_argument(
        "--compact-every", type=int, default=100, help="batches; 0 for never"
    )

    report = command(_report, window)
    report.add_argument("--input", required=True, help="folder of .jsonl files")
    report.add_argument(
        "--output", required=True, help="folder for the report's tables"
    )

    command(_history, data, rows).add_argument("transaction_id")

    publish = command(_publish, data)
    publish.add_argument("--sink", choices=(*SINKS, "kafka"), default="files")
    publish.add_argument(
        "--to", required=True, help="target folder, or the Kafka brokers"
    )
    publish.add_argument("--topic", default=CHANGE_TOPIC)
    publish.add_argument("--partitions", type=int, default=TOPIC_PARTITIONS)

    backfill = command(_backfill, data, tables, window)
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)

    query = command(_query, data, rows)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--output", help="new folder for the result")
    query.add_argument(
        "--tables", help="folder in which to keep the tables that the query writes"
    )

    command(_show, tables, rows).add_argument("table")
    command(_unused, tables).add_argument(
        "--retention", type=parse_length, default="1 day"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, and only then start Spark and run the command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "profile" in args:
        try:
            args.profile = load_profile(args.profile, args.root, args.profiles)
        except (OSError, ValueError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        args.run(spark, args)
