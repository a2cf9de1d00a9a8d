"""Helpers that stage tables from a data directory as job inputs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.paths import Workspace
from tillstream.operators.reports import REPORTS
from tillstream.plans.scratch import materialize, create_scratch_folder
from tillstream.sources.database import Database, embedded_database
from tillstream.sources.datasets import read_table
from tillstream.sources.exports import restore_export_files
from tillstream.sources.folders import Folder
from tillstream.sources.replay import Replay, assign_approx_batches
from tillstream.sources.topics import FileBroker
from tillstream.sources.warehouse import WarehouseStore

# Number of micro-batches per table replay, for jobs whose result does not depend on the batch count.
REPLAY_BATCHES = 3

# Spark config key for the JDBC URL. The database must be reachable from every executor.
DATABASE_SETTING = "spark.tillstream.databaseUrl"


def create_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, create_scratch_folder(spark, "workspace"))


def create_export_inbox(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> Folder:
    """Create an inbox folder with one file per row of ``sale_files``."""
    inbox = workspace.root / "inbox"
    restore_export_files(read_table(spark, data_dir, "sale_files"), inbox)
    return inbox


def copy_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> WarehouseStore:
    """Create a writable copy of the given ``wh_`` tables."""
    store = WarehouseStore(spark, create_workspace(spark).warehouse)
    store.import_tables(
        {table: read_table(spark, data_dir, f"wh_{table}") for table in tables}
    )
    return store


def replay_sale_topic(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> Replay:
    """Create a replay of ``sale_messages`` into the workspace's sale topic."""
    return replay_messages(
        assign_approx_batches(
            read_table(spark, data_dir, "sale_messages"), REPLAY_BATCHES
        ),
        workspace,
    )


def replay_messages(messages: DataFrame, workspace: Workspace) -> Replay:
    """Create a replay of ``messages`` into the workspace's sale topic. Requires a ``batch_no`` column."""
    topic_messages = messages.withColumn("topic", F.lit(workspace.sale_topic.name))
    return Replay.into_topics(
        topic_messages, FileBroker(messages.sparkSession, workspace.topics)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> tuple[Replay, DataFrame]:
    """Return a replay of the given columns, ordered by the table's first column, and its streaming DataFrame."""
    df = read_table(spark, data_dir, table)
    return Replay.as_stream(
        assign_approx_batches(df, REPLAY_BATCHES, df.columns[0]).selectExpr(
            "batch_no", *columns
        )
    )


def read_report_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``report_messages``, filtered to the six report topics."""
    return read_table(spark, data_dir, "report_messages").filter(
        F.col("topic").isin([r.name for r in REPORTS])
    )


def with_database(
    spark: SparkSession, url: str | None, callback: Callable[[Database], DataFrame]
) -> DataFrame:
    """Run ``callback`` against the database at ``url``, which defaults to the session's ``DATABASE_SETTING``.

    If neither is set, use an embedded database. It is visible only to this process, so it works only in local mode.
    """
    url = url or spark.conf.get(DATABASE_SETTING, None)
    if url:
        return callback(Database(spark, url))
    with embedded_database(spark) as database:
        return materialize(callback(database), "database-rows")


def read_database_rows(database: Database) -> DataFrame:
    """Union the four tables into rows of ``table_name``, ``id``, ``label``, price and foreign keys."""
    projections = {
        "categories": ("category_id AS id", "category_name AS label"),
        "products": (
            "product_id AS id",
            "product_name AS label",
            "category_id",
            "product_sale_price",
        ),
        "customers": ("customer_id AS id", "customer_email AS label"),
        "sales": ("sale_id AS id", "customer_id", "product_id"),
    }
    tables = database.read()
    dfs = [
        getattr(tables, name).selectExpr(f"'{name}' AS table_name", *columns)
        for name, columns in projections.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
