"""Run a tillstream job. A topic is a folder or kafka://<servers>/<name>; a warehouse is a folder or a JDBC URL."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.analytics.name_matching import near_duplicate_customers
from tillstream.jobs import dashboards, paths, publishing, upkeep
from tillstream.operators.maintenance import find_integrity_violations
from tillstream.operators.messages import decode_sales
from tillstream.queries.catalogue import all_queries
from tillstream.schemas import SALE_FIELDS
from tillstream.session import build_session
from tillstream.sources.database import Database
from tillstream.sources.store import TableStore, overwrite_tables
from tillstream.sources.topics import open_topic
from tillstream.sources.warehouse import WarehouseStore, read_warehouse
from tillstream.streaming import (
    alerts,
    daily_close,
    dedup,
    heavy_hitters,
    reports,
    visits,
    windows,
)
from tillstream.streaming.warehouse import start_warehouse_loader

# Columns that can expose a card number and are therefore never printed.
SENSITIVE_COLUMNS = ("credit_card_number", "customer_cc_number", "msg_value", "card")

# Streaming jobs that consume flattened sales and maintain tables at an output location.
TRACKING_JOBS = {
    "hourly-sales": windows.start_hourly_sales,
    "trending-products": windows.start_trending_products,
    "daily-close": daily_close.start_daily_close,
    "visits": visits.start_visits,
    "card-bursts": alerts.start_card_burst_alerts,
    "heavy-hitters": heavy_hitters.start_heavy_hitters,
}


class Command(NamedTuple):
    """A CLI subcommand: a handler that takes the Spark session, and its required and optional argument names."""

    run: Callable[..., Any]
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    streams: bool = False


def load_topic(
    spark: SparkSession, database: str | None, **arguments: Any
) -> StreamingQuery:
    """Load the sale topic into the warehouse. A file-based warehouse can also be synced to a database."""
    return start_warehouse_loader(
        spark, database=Database(spark, database) if database else None, **arguments
    )


def export_database(
    spark: SparkSession, warehouse: str, database: str, set_aside: str
) -> None:
    """Sync the warehouse to the relational database at a JDBC URL."""
    upkeep.export_to_database(
        read_warehouse(spark, warehouse), Database(spark, database), set_aside
    )


def warehouse_path(spark: SparkSession, inbox: str, workspace: str) -> None:
    """Publish new export files, load them into the warehouse and refresh its dashboard."""
    paths.run_warehouse_path(spark, inbox, paths.Workspace(spark, workspace))


def report_path(
    spark: SparkSession, inbox: str, workspace: str, **trigger: Any
) -> Sequence[StreamingQuery]:
    """Publish export files as they arrive and update the six running reports from them."""
    return paths.start_report_path(
        spark, inbox, paths.Workspace(spark, workspace), **trigger
    )


def deduplicate(spark: SparkSession, topic: str, **arguments: Any) -> StreamingQuery:
    """Deduplicate sales, forwarding the first message for each sale to another topic."""
    return dedup.start_deduplication(open_topic(spark, topic).stream(), **arguments)


def check_prices(
    spark: SparkSession, topic: str, warehouse: str, **arguments: Any
) -> StreamingQuery:
    """Publish an alert for each sale of an unknown product or at a suspicious price."""
    sales = _sale_stream(spark, topic)
    return alerts.start_price_check(
        sales, lambda: read_warehouse(spark, warehouse).products, **arguments
    )


def track(
    spark: SparkSession, job: str, topic: str, **arguments: Any
) -> StreamingQuery:
    """Start the selected streaming job, which updates its tables from the sale topic."""
    return TRACKING_JOBS[job](_sale_stream(spark, topic), **arguments)


def audit(spark: SparkSession, warehouse: str, output: str) -> None:
    """Write the warehouse's integrity violations and near-duplicate customers to the output location."""
    tables = read_warehouse(spark, warehouse)
    near_duplicates = near_duplicate_customers(tables.customers)
    overwrite_tables(
        {
            "findings": find_integrity_violations(tables),
            "near_duplicates": near_duplicates,
        },
        output,
    )


def fold_customers(spark: SparkSession, warehouse: str) -> None:
    """Merge a file-based warehouse's customers that differ only in case or surrounding spaces. Stop the loader first."""
    upkeep.fold_duplicate_customers(WarehouseStore(spark, warehouse))


def remove_reloads(spark: SparkSession, warehouse: str) -> None:
    """Quarantine duplicate facts that were reloaded into a file-based warehouse. Stop the loader first."""
    upkeep.remove_reloads(WarehouseStore(spark, warehouse))


def show_table(spark: SparkSession, location: str, table: str) -> None:
    """Print the first rows of a table that a job has committed."""
    _show(TableStore.open(spark, location).read(table))


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a predefined query on a folder of tables; print the first rows or write the full result to a new folder."""
    result = all_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


COMMANDS = {
    "publish-files": Command(
        publishing.publish_files,
        ("inbox", "topic", "warehouse", "set_aside"),
        ("partitions",),
    ),
    "watch-files": Command(
        publishing.start_file_publisher,
        ("inbox", "topic", "set_aside", "checkpoint"),
        ("partitions",),
        streams=True,
    ),
    "load-warehouse": Command(
        load_topic, ("topic", "warehouse", "checkpoint"), ("database",), streams=True
    ),
    "run-reports": Command(
        reports.start_running_reports,
        ("topic", "report_topics", "checkpoint"),
        streams=True,
    ),
    "follow-reports": Command(
        reports.start_report_follower,
        ("report_topics", "output", "checkpoint"),
        streams=True,
    ),
    "warehouse-dashboard": Command(
        dashboards.refresh_warehouse_dashboard, ("warehouse", "output")
    ),
    "live-dashboard": Command(
        dashboards.refresh_live_dashboard, ("report_topics", "warehouse", "output")
    ),
    "export-database": Command(export_database, ("warehouse", "database", "set_aside")),
    "warehouse-path": Command(warehouse_path, ("inbox", "workspace")),
    "report-path": Command(report_path, ("inbox", "workspace"), streams=True),
    "deduplicate": Command(
        deduplicate, ("topic", "output_topic", "checkpoint"), streams=True
    ),
    "check-prices": Command(
        check_prices, ("topic", "warehouse", "alert_topic", "checkpoint"), streams=True
    ),
    "track": Command(track, ("job", "topic", "output", "checkpoint"), streams=True),
    "audit": Command(audit, ("warehouse", "output")),
    "fold-customers": Command(fold_customers, ("warehouse",)),
    "remove-reloads": Command(remove_reloads, ("warehouse",)),
    "show": Command(show_table, ("location", "table")),
    "query": Command(run_query, ("name", "data_dir"), ("output",)),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    argument_options = {
        "name": {"choices": list(all_queries())},
        "job": {"choices": list(TRACKING_JOBS)},
        "partitions": {"type": int},
    }
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command.run).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in (*command.required, *command.optional):
            flag = f"--{argument.replace('_', '-')}"
            subparser.add_argument(
                flag,
                required=argument in command.required,
                **argument_options.get(argument, {}),
            )
        if command.streams:
            trigger_group = subparser.add_mutually_exclusive_group()
            trigger_group.add_argument(
                "--once", action="store_true", help="work off what is there, then stop"
            )
            trigger_group.add_argument(
                "--every",
                default="10 seconds",
                help="time between batches (%(default)s)",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    command = COMMANDS[name]
    spark = spark or build_session(f"tillstream {name}")
    if not command.streams:
        command.run(spark, **arguments)
        return
    run_once = arguments.pop("once")
    interval = arguments.pop("every")
    queries = command.run(
        spark,
        **arguments,
        **({"availableNow": True} if run_once else {"processingTime": interval}),
    )
    _await_all([queries] if isinstance(queries, StreamingQuery) else queries)


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _sale_stream(spark: SparkSession, topic: str) -> DataFrame:
    return decode_sales(open_topic(spark, topic).stream(), ("sale_id", *SALE_FIELDS))


def _show(df: DataFrame) -> None:
    df.drop(*SENSITIVE_COLUMNS).show(truncate=40)
