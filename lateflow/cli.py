"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

import argparse
import logging
import time
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.analytics import (
    anomalies,
    incidents,
    latency,
    models,
    quality,
    watermarks,
)
from lateflow.functions.times import HOUR
from lateflow.jobs import backfill, repairs
from lateflow.jobs.monitor import (
    TITLES,
    build_full_panels,
    monitor_folder,
    refresh_monitor,
)
from lateflow.jobs.quarantine import ScreenedMessages
from lateflow.jobs.recovery import replay_topic
from lateflow.jobs.restate import corrected_aggregate, refresh_aggregate
from lateflow.operators.layout import conform_to_schema
from lateflow.plans.catalog import all_plans
from lateflow.session import build_session
from lateflow.sources.order_table import OrderTable
from lateflow.sources.parquet_folders import read_with_merged_schema
from lateflow.sources.scratch import cached, create_small_dataframe
from lateflow.sources.tables import Commit
from lateflow.sources.topics import open_topic
from lateflow.streaming import current_state, routing, watches
from lateflow.streaming.consumer import (
    AGGREGATE,
    ECHO_INTERVAL,
    ECHO_ROWS,
    RAW,
    run_consumer,
)

# Streaming queries that read the topic and each maintain their own table.
_SIDE_STREAMS = {
    "screened-messages": routing.start_screening,
    "distinct-versions": current_state.start_deduplication,
    "current-orders": current_state.start_current_orders,
    "revised-windows": partial(current_state.start_window_revisions, period=HOUR),
    "live-figures": partial(current_state.start_live_figures, period=HOUR),
    "late-rate": watches.start_sliding_late_rate,
    "customer-sessions": watches.start_customer_sessions,
}

# Tables that are updated in place, so compaction speeds up their reads.
_VERSIONED_TABLES = {
    "orders": OrderTable,
    "corrected-windows": corrected_aggregate,
    "current-orders": current_state.current_orders_table,
    "revised-windows": current_state.revised_windows_table,
    "live-figures": current_state.live_figures_table,
}

# Analyses whose only input is the order table.
_ANALYSES = {
    "percentiles": latency.daily_percentiles,
    "customers": latency.customer_profiles,
    "watermark-loss": watermarks.loss_by_city,
    "watermark-delays": watermarks.loss_by_delay,
    "completeness": watermarks.completeness,
    "bursts": incidents.late_bursts,
    "silences": incidents.longest_silences,
    "unusual-hours": anomalies.unusual_hours,
    "duplicates": quality.repeated_ids,
    "forecast": models.backtest_volume_forecast,
}

_OPTIONS = {
    "topic": dict(
        required=True, help="kafka://servers/name, a folder, or a *.parquet recording"
    ),
    "source": dict(required=True, help="the topic of outgoing orders"),
    "table": dict(required=True, help="the order table"),
    "tables": dict(required=True, help="the folder for raw_orders and agg_orders"),
    "aggregate": dict(required=True, help="the corrected windowed aggregate"),
    "view": dict(required=True, choices=list(_SIDE_STREAMS), help="what to keep"),
    "into": dict(required=True, help="the folder of the table that is kept"),
    "landing": dict(required=True, help="the landing folder"),
    "checkpoints": dict(required=True, help="the folder for saved progress"),
    "archive": dict(
        help="where merged files go (default: archived in the landing folder)"
    ),
    "start": dict(
        choices=["earliest", "latest"],
        default="latest",
        help="where the very first run begins",
    ),
    "batch-seconds": dict(
        type=float,
        default=0,
        help="least time between micro-batches; more makes fewer files",
    ),
    "echo-seconds": dict(
        type=float,
        default=ECHO_INTERVAL.total_seconds(),
        help="console interval; 0 for none",
    ),
    "echo-rows": dict(
        type=int, default=ECHO_ROWS, help="rows of each console batch to show"
    ),
    "catch-up": dict(action="store_true", help="process what has arrived, then end"),
    "strict": dict(action="store_true", help="fail if an order id has several records"),
    "every-seconds": dict(type=float, help="keep refreshing at this interval"),
    "full": dict(action="store_true", help="show each panel with all of its columns"),
    "kind": dict(
        choices=list(_VERSIONED_TABLES), default="orders", help="what the table holds"
    ),
    "of": dict(required=True, choices=list(_ANALYSES), help="what to study"),
    "date": dict(
        type=date.fromisoformat, help="only the orders of this UTC event date"
    ),
    "plan": dict(
        required=True,
        choices=list(all_plans()),
        metavar="PLAN",
        help="see --list-plans",
    ),
    "data": dict(required=True, help="the dataset folder"),
    "output": dict(help="a new folder for the result as Parquet"),
    "rows": dict(
        type=int,
        default=50,
        help="without --output, how many rows of each result to preview",
    ),
    "folder": dict(required=True, help="Parquet orders of any layouts"),
    "records": dict(
        required=True, help="Parquet late records with run_id and record_id"
    ),
    "runs": dict(required=True, type=int, nargs="+", help="the ids of the runs"),
    "files": dict(required=True, help="the archive folder"),
    "quarantine": dict(
        required=True, help="the table that maintain keeps for screened-messages"
    ),
}


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into the raw table, the windowed aggregate and the console."""
    trigger_interval = timedelta(seconds=args.batch_seconds)
    echo_interval = timedelta(seconds=args.echo_seconds) or None
    options = dict(
        every=trigger_interval,
        echo_every=echo_interval,
        echo_rows=args.echo_rows,
        catch_up=args.catch_up,
    )
    run_consumer(
        spark, args.topic, args.tables, args.checkpoints, start=args.start, **options
    )


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain an additional table from the topic, alongside the consumer's tables."""
    messages = open_topic(spark, args.topic).stream(args.start, args.checkpoints)
    _SIDE_STREAMS[args.view](
        messages, args.into, args.checkpoints, catch_up=args.catch_up
    ).awaitTermination()


def route(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish outgoing orders to the topic and copy those flagged late to the landing directory."""
    outgoing = open_topic(spark, args.source).stream()
    topic = open_topic(spark, args.topic)
    query = routing.start_copying_late(
        outgoing, topic, args.landing, args.checkpoints, catch_up=args.catch_up
    )
    query.awaitTermination()


def divert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route orders measured as late to the landing directory and append the rest to the table."""
    messages = open_topic(spark, args.topic).stream(args.start, args.checkpoints)
    query = routing.start_diverting_late(
        messages, args.table, args.landing, args.checkpoints, catch_up=args.catch_up
    )
    query.awaitTermination()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge pending landing files into the table without archiving them."""
    _print_backfill(
        backfill.run_backfill(spark, args.landing, args.table, strict=args.strict)
    )


def cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge, validate and archive. Schedule this every ten minutes."""
    result = backfill.run_cycle(
        spark, args.landing, args.table, args.archive, strict=args.strict
    )
    _print_backfill(result.backfill)
    print(result.validation)
    print(f"Archived the files of {len(result.archived)} merge(s)")


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the table and the pending orders in the landing directory."""
    backfill.audit(spark, args.landing, args.table).show(vertical=True)


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the KPIs and dashboard panels, or write them to Parquet."""
    if args.output and args.every_seconds is not None:
        raise SystemExit(
            "--output takes a single refresh, so it cannot go with --every-seconds"
        )
    while True:
        if args.full:
            _write_or_show_panels(build_full_panels(spark, args.table), args)
        else:
            with cached(metrics := refresh_monitor(spark, args.table)):
                panels = {
                    name: metrics.filter(metrics.panel == name).drop("panel")
                    for name in TITLES
                }
                _write_or_show_panels(
                    {
                        name: panel
                        for name, panel in panels.items()
                        if not panel.isEmpty()
                    },
                    args,
                )
        if args.every_seconds is None:
            return
        time.sleep(args.every_seconds)


def inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show metrics by channel and city for a directory of Parquet orders whose schemas may differ."""
    _write_or_show(monitor_folder(spark, args.folder), args.output, args.rows)


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an order table from a directory of Parquet orders without copying the data."""
    _print_commits([OrderTable(spark, args.table).adopt(args.folder)])


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the table's most recent commits."""
    _print_commits(
        islice(OrderTable(spark, args.table).history(), backfill.REPORT_LENGTH)
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's corrections and small appends into fewer files, by event date for orders."""
    _print_commits([_VERSIONED_TABLES[args.kind](spark, args.table).compact()])


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the table's new rows and corrections to a windowed aggregate that includes late data."""
    commit = refresh_aggregate(
        OrderTable(spark, args.table), corrected_aggregate(spark, args.aggregate)
    )
    _print_commits([commit] if commit else [])


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the whole topic and append the order versions missing from the table."""
    _print_commits(
        [replay_topic(open_topic(spark, args.topic), OrderTable(spark, args.table))]
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay archived files that were never merged, without overwriting newer records."""
    result = repairs.replay_archive(spark, args.files, args.table)
    print(
        f"Skipped {result.records_without_id} record(s) without an id, and these unreadable files:"
    )
    _write_or_show(result.unreadable_files, args.output, args.rows)
    _print_commits(filter(None, [result.commit]))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge staged late records by run, so that individual runs can be reverted."""
    staged = conform_to_schema(read_with_merged_schema(spark, args.records))
    _print_commits([repairs.merge_runs(OrderTable(spark, args.table), staged)])


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revert loaded runs, restoring the rows they overwrote and keeping all other corrections."""
    runs = create_small_dataframe(
        spark, [(run_id,) for run_id in args.runs], "run_id long"
    )
    _print_commits(
        filter(None, [repairs.revert_runs(OrderTable(spark, args.table), runs)])
    )


def redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the quarantined orders that can be repaired, and report on all retried messages."""
    _write_or_show(
        ScreenedMessages(spark, args.quarantine).redrive(OrderTable(spark, args.table)),
        args.output,
        args.rows,
    )


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the raw and aggregate tables by hour to find data missing from the aggregate."""
    orders = OrderTable(spark, f"{args.tables}/{RAW}").read()
    windows = spark.read.parquet(f"{args.tables}/{AGGREGATE}")
    _write_or_show(
        quality.compare_by_hour(orders, windows).orderBy("event_hour", ascending=False),
        args.output,
        args.rows,
    )


def study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an analysis on the latest version of the order table, and show or write its result."""
    table = OrderTable(spark, args.table)
    _write_or_show(
        _ANALYSES[args.of](table.read_date(args.date) if args.date else table.read()),
        args.output,
        args.rows,
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined plan on a dataset directory, and show or write its result."""
    _write_or_show(all_plans()[args.plan](spark, args.data), args.output, args.rows)


_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], Sequence[str]] = {
    consume: (
        "topic",
        "tables",
        "checkpoints",
        "start",
        "batch-seconds",
        "echo-seconds",
        "echo-rows",
        "catch-up",
    ),
    maintain: ("view", "topic", "into", "checkpoints", "start", "catch-up"),
    route: ("source", "topic", "landing", "checkpoints", "catch-up"),
    divert: ("topic", "table", "landing", "checkpoints", "start", "catch-up"),
    merge: ("landing", "table", "strict"),
    cycle: ("landing", "table", "archive", "strict"),
    validate: ("landing", "table"),
    monitor: ("table", "full", "every-seconds", "rows", "output"),
    inspect: ("folder", "rows", "output"),
    adopt: ("folder", "table"),
    history: ("table",),
    compact: ("table", "kind"),
    restate: ("table", "aggregate"),
    recover: ("topic", "table"),
    replay: ("files", "table", "rows", "output"),
    load: ("records", "table"),
    withdraw: ("runs", "table"),
    redrive: ("quarantine", "table", "rows", "output"),
    reconcile: ("tables", "rows", "output"),
    study: ("of", "table", "date", "rows", "output"),
    report: ("plan", "data", "rows", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="lateflow", description=__doc__)
    parser.add_argument(
        "--list-plans",
        action="store_true",
        help="say what each ready-made plan returns",
    )
    subparsers = parser.add_subparsers(metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    if args.list_plans:
        for name, plan in all_plans().items():
            print(f"{name:32}{plan.__doc__.splitlines()[0]}")
        return
    if "command" not in args:
        parser.error("a command is required")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lateflow").setLevel(logging.INFO)
    args.command(build_session(f"lateflow {args.command.__name__}"), args)


def _write_or_show(df: DataFrame, output: str | None, shown_rows: int) -> None:
    """Write ``df`` to ``output`` if set; otherwise show a preview, with the total row count if truncated."""
    if output:
        df.write.parquet(output)
        return
    with cached(df):
        if (total_rows := df.count()) > shown_rows:
            print(
                f"Preview of {shown_rows:,} of {total_rows:,} rows; --rows shows more, and --output stores them all"
            )
        df.show(shown_rows, truncate=False)


def _write_or_show_panels(
    panels: dict[str, DataFrame], args: argparse.Namespace
) -> None:
    for name, panel in panels.items():
        print(TITLES[name])
        label, metric = map(F.col, panel.columns[:2])
        panel = panel.orderBy(
            metric.desc() if name == "city" else label.try_cast("int"), label
        )
        if not args.output and not args.full:
            panel = panel.withColumn(
                "figure", F.coalesce(metric.cast("string"), F.lit("N/A"))
            )
        _write_or_show(panel, args.output and f"{args.output}/{name}", args.rows)


def _print_backfill(result: backfill.BackfillReport | None) -> None:
    if result is None:
        print("No new file waits")
        return
    print(f"Merged {result.records} record(s) from {result.files} file(s), such as:")
    for record in result.preview:
        print(f"  {record.asDict()}")
    _print_commits(result.recent_commits)


def _print_commits(commits: Iterable[Commit]) -> None:
    for commit in commits:
        print(
            f"version {commit.version}  {commit.committed_at}  {commit.operation}  {commit.metrics}"
        )
