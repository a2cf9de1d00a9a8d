"""Jobs that publish to the sales topic and validate its messages."""

from __future__ import annotations

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.exports import (
    items_to_messages,
    items_to_sales,
    add_message_keys,
    split_files,
)
from tillstream.operators.large_files import split_pieces
from tillstream.operators.messages import ACCEPTED_FILTER, check_sales, encode_sales
from tillstream.plans.concurrent import run_concurrently
from tillstream.plans.scratch import Scratch, cached
from tillstream.schemas import SALE_FIELDS
from tillstream.sources.exports import (
    read_export_files,
    read_pieces,
    stream_export_files,
)
from tillstream.sources.folders import Location
from tillstream.sources.kafka import KafkaBroker
from tillstream.sources.store import Snapshot, Table, TableStore, Transaction
from tillstream.sources.topics import Topic, open_topic
from tillstream.sources.warehouse import REJECTED, create_warehouse
from tillstream.streaming.batches import (
    batch_label,
    make_idempotent_handler,
    start_query,
)

log = logging.getLogger(__name__)

# Records the location and type of each error. Payloads are not copied because they may contain card numbers.
QUARANTINE_TABLE = Table(
    "set_aside", "file_id bigint, file_name string, item_no bigint, problem string"
)

ACCEPTED_SALES = Table(
    "accepted", ", ".join(["seq bigint", *(f"{field} string" for field in SALE_FIELDS)])
)


def open_quarantine_store(spark: SparkSession, location: Location) -> TableStore:
    """Open the store that records invalid files and skipped items."""
    return TableStore(spark, location, [QUARANTINE_TABLE])


def read_sale_files(
    spark: SparkSession, inbox: Location
) -> tuple[DataFrame, DataFrame]:
    """Read a directory of export files and return the flattened sales and the unreadable files."""
    items = _split_files(
        read_export_files(spark, inbox), inbox, Scratch(spark, "export-items")
    )
    return items_to_sales(items), items.filter("item_no IS NULL").select(
        *QUARANTINE_TABLE.schema.names
    )


def publish_files(
    spark: SparkSession,
    inbox: Location,
    topic: Location | Topic,
    warehouse: Location,
    set_aside: Location,
    partitions: int | None = None,
) -> None:
    """Create the warehouse if it is missing, and publish one keyed message per sale in the export files.

    Messages keep their file order within each topic partition. Every call appends the entire directory to the
    topic; use ``start_file_publisher`` to skip files that have already been processed.
    ``partitions`` is required for Kafka topics and defaults to one for file-based topics.
    """
    target = open_topic(spark, topic)
    partitions = _partition_count(target, partitions)
    create_warehouse(spark, warehouse)
    transaction = open_quarantine_store(spark, set_aside).begin()
    _publish_files(
        inbox, target, partitions, None, read_export_files(spark, inbox), transaction
    )
    transaction.commit()


def start_file_publisher(
    spark: SparkSession,
    inbox: Location,
    topic: Location | Topic,
    set_aside: Location,
    checkpoint: Location,
    partitions: int | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Publish each export file once, as it arrives in ``inbox``."""
    target = open_topic(spark, topic)
    store = open_quarantine_store(spark, set_aside)
    partitions = _partition_count(target, partitions)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        publish = partial(
            _publish_files, inbox, target, partitions, batch_label(files, batch_id)
        )
        make_idempotent_handler(store, publish)(files, batch_id)

    return start_query(
        stream_export_files(spark, inbox), process_batch, checkpoint, **trigger
    )


def publish_archive(
    sales: DataFrame, topic: Location | Topic, partitions: int | None = None
) -> None:
    """Bulk publish an archive of flattened sales, preserving ``seq`` and ``sent_at``."""
    target = open_topic(sales.sparkSession, topic)
    partitions = _partition_count(target, partitions)
    next_seq = target.next_seq()
    if next_seq and not sales.filter(f"seq < {next_seq}").isEmpty():
        raise ValueError(
            f"Consumers of {target.name} would pass over sales with a seq below {next_seq}."
        )
    _publish_messages(encode_sales(sales), target, partitions)


def validate_messages(messages: DataFrame, output: Location) -> Snapshot:
    """Write each message to exactly one of two tables: ``accepted``, as a flattened sale, or ``rejected``."""
    store = TableStore(messages.sparkSession, output, [ACCEPTED_SALES, REJECTED])
    with cached(check_sales(messages)) as checked:
        return store.replace(
            {
                "accepted": checked.filter(ACCEPTED_FILTER),
                "rejected": checked.filter(f"NOT {ACCEPTED_FILTER}"),
            }
        )


def _partition_count(topic: Topic, partitions: int | None) -> int:
    """Resolve the partition count, requiring an explicit value for Kafka topics.

    Each Kafka partition is written by one task, so defaulting to one would send every sale through a single task.
    """
    if partitions is None and isinstance(topic.broker, KafkaBroker):
        raise ValueError(
            f"Give the number of partitions of the Kafka topic {topic.name}."
        )
    return 1 if partitions is None else partitions


def _split_files(files: DataFrame, inbox: Location, scratch: Scratch) -> DataFrame:
    """Split files into keyed items materialized in ``scratch``, reading large files in chunks."""
    items = scratch.keep(add_message_keys(split_files(files)))
    large_files = items.filter("problem = 'unread'").select("file_name")
    if not large_files.count():
        return items
    large_file_items = split_pieces(
        read_pieces(items.sparkSession, inbox, scratch.keep(large_files)), scratch
    )
    return items.filter("NOT problem <=> 'unread'").union(
        scratch.keep(add_message_keys(large_file_items))
    )


def _publish_files(
    inbox: Location,
    topic: Topic,
    partitions: int,
    label: str | None,
    files: DataFrame,
    change: Transaction,
) -> None:
    with Scratch(change.spark, "export-items") as scratch:
        items = _split_files(files, inbox, scratch)
        problem_counts = dict(items.groupBy("problem").count().collect())
        valid_count = problem_counts.pop(None, 0)
        writes = (
            [
                lambda: _publish_messages(
                    items_to_messages(items, topic.next_seq()), topic, partitions, label
                )
            ]
            if valid_count
            else []
        )
        if problem_counts:
            writes.append(
                lambda: change.append(
                    QUARANTINE_TABLE.name, items.filter("problem IS NOT NULL")
                )
            )
        run_concurrently(files.sparkSession, *writes)
    log.info(
        "Published %d sales to %s; set aside: %s",
        valid_count,
        topic.name,
        problem_counts or "nothing",
    )


def _publish_messages(
    messages: DataFrame, topic: Topic, partitions: int, label: str | None = None
) -> None:
    if partitions == 1:
        topic.publish(messages.selectExpr("*", "0 AS partition"), label)
        return
    with Scratch(messages.sparkSession, "messages") as scratch:
        topic.publish(topic.place(scratch.keep(messages), partitions), label)
