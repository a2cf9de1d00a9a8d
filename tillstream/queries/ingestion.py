"""Queries that publish export files and the archive to the sale topic and parse its messages into flat records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import publishing
from tillstream.operators.messages import decode_sales
from tillstream.operators.reports import with_profit
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import create_export_inbox, create_workspace
from tillstream.schemas import SALE_FIELDS
from tillstream.sources.datasets import read_table
from tillstream.sources.exports import restore_export_files
from tillstream.sources.replay import assign_approx_batches
from tillstream.sources.topics import open_topic

log = logging.getLogger(__name__)

_ORIGIN = [
    f"CAST(headers['{name}'] AS bigint) AS {name}" for name in ("file_id", "item_no")
]


def read_sales_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export files into flat sale records with file ID and position, listing unreadable files in quarantine."""
    workspace = create_workspace(spark)
    sales, unreadable_files = publishing.read_sale_files(
        spark, create_export_inbox(spark, data_dir, workspace)
    )
    publishing.open_quarantine_store(spark, workspace.set_aside).replace(
        {publishing.QUARANTINE_TABLE.name: unreadable_files}
    )
    log.info("Unreadable export files are listed in %s", workspace.set_aside.path)
    return sales


READ_SALES_JSON_SQL = f"""
SELECT file_id, item_no, json_extract_string(doc, '$.sale_id') AS sale_id, {sql.extract_sale_fields("doc")}
FROM {sql.FILE_OBJECTS}"""


def publish_sale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse, publish the export files and return the messages with their source file and position."""
    workspace = create_workspace(spark)
    inbox = create_export_inbox(spark, data_dir, workspace)
    publishing.publish_files(
        spark, inbox, workspace.sale_topic, workspace.warehouse, workspace.set_aside
    )
    return (
        open_topic(spark, workspace.sale_topic)
        .read()
        .selectExpr(*_ORIGIN, "seq", "msg_key", "msg_value")
    )


def publish_partitioned_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export files in two batches to an eight-partition topic and return the messages with offsets."""
    workspace = create_workspace(spark)
    inbox = workspace.root / "inbox"
    topic = open_topic(spark, workspace.sale_topic)
    restore_export_files(
        assign_approx_batches(read_table(spark, data_dir, "sale_files"), 2, "file_id"),
        inbox,
        "batch_no",
    )
    for batch_name in inbox.names():
        publishing.publish_files(
            spark,
            inbox / batch_name,
            topic,
            workspace.warehouse,
            workspace.set_aside,
            partitions=8,
        )
    return topic.read().selectExpr(
        *_ORIGIN,
        "seq",
        "partition AS partition_no",
        "msg_offset",
        "msg_key",
        "msg_value",
    )


def publish_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive and return each message with its null field count and decoded product name and street."""
    topic = open_topic(spark, create_workspace(spark).sale_topic)
    publishing.publish_archive(read_table(spark, data_dir, "sale_events"), topic)
    return (
        topic.read()
        .selectExpr(
            "seq",
            "msg_key",
            "msg_value",
            "from_json(msg_value, 'map<string,string>') AS sale",
        )
        .selectExpr(
            "* EXCEPT (sale)",
            "size(filter(map_values(sale), value -> value IS NULL)) AS null_members",
            "sale['product_name'] AS product_name",
            "sale['street'] AS street",
        )
    )


def parse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a flat sale record. All sale fields are null if the payload is not a JSON object."""
    return decode_sales(read_table(spark, data_dir, "sale_messages")).selectExpr(
        "seq", *SALE_FIELDS
    )


PARSE_SALES_SQL = f"SELECT seq, {sql.FIELD_LIST} FROM {sql.MESSAGE_SALES}"


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each message and return its validation status and invalid fields."""
    tables = publishing.validate_messages(
        read_table(spark, data_dir, "sale_messages"), create_workspace(spark).output
    )
    accepted = tables.read("accepted").selectExpr("seq", "'accepted'", "NULL")
    return tables.read("rejected").select("seq", "status", "bad_fields").union(accepted)


VALIDATE_SALES_SQL = f"""
SELECT seq,
       CASE WHEN msg_value IS NULL THEN 'no_value' WHEN doc IS NULL THEN 'not_object'
            WHEN absent != [] THEN 'missing_key' WHEN overlong != [] THEN 'too_long' ELSE 'accepted' END AS status,
       CASE WHEN absent != [] THEN array_to_string(absent, ',')
            WHEN overlong != [] THEN array_to_string(overlong, ',') END AS bad_fields
FROM {sql.with_validation_status(sql.MESSAGE_SALES)}"""


def sale_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices and profit of each archived sale as decimals."""
    return with_profit(read_table(spark, data_dir, "sale_events")).select(
        "seq", "sale_price", "cost_price", "profit"
    )


SALE_PROFIT_SQL = f"SELECT seq, sale_price, cost_price, profit FROM {sql.PRICED_EVENTS}"
