"""Topics of keyed messages, backed by Kafka or a shared folder.

``kafka://host:9092/sales`` refers to the topic ``sales`` on a Kafka cluster. Any other location is a folder whose
last path component is the topic name. Both backends return the columns of ``MESSAGE_SCHEMA``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.plans.windows import row_number, sliced_window
from tillstream.schemas import BINARY_FILE_SCHEMA, MESSAGE_SCHEMA
from tillstream.sources.folders import Folder, Location, TemporaryFolder
from tillstream.sources.kafka import KAFKA_SCHEME, KafkaBroker

# Approximate batch size, in bytes on disk, when processing the backlog of a file-backed topic.
BATCH_BYTES_SETTING = "spark.tillstream.batchBytes"
DEFAULT_BATCH_BYTES = 16 << 30


class FileBroker:
    """A broker that stores topics as Parquet segments: ``<location>/<topic>/segment-<number>-<label>/``.

    Each segment is written to a staging folder in parallel and then renamed into the topic, so streams consume
    complete segments in order. This requires a file system with atomic directory renames.
    """

    def __init__(
        self, spark: SparkSession, location: Location, schema: str = MESSAGE_SCHEMA
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema

    def read(self, *topics: str) -> DataFrame:
        """Read all messages published to the topics so far."""
        paths = [
            folder.path for topic in topics if (folder := self.folder / topic).exists()
        ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def stream(self, *topics: str, any_order: bool = False) -> DataFrame:
        """Stream the topics, starting from the earliest message.

        With ``any_order``, a backlog is read in size-limited batches that may split segments and reorder messages.
        """
        pattern = self.folder / f"{{{','.join(topics)}}}" / "segment-*"
        options = {"maxBytesPerTrigger": batch_bytes(self.spark)} if any_order else {}
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(pattern.path)
        )

    def arrivals(self, topic: str) -> DataFrame:
        """Stream the segment name and size of each new file, as input for ``portions``."""
        pattern = self.folder / f"{{{topic}}}" / "segment-*"
        files_df = self.spark.readStream.load(
            pattern.path, "binaryFile", BINARY_FILE_SCHEMA
        )
        return files_df.selectExpr("split_part(path, '/', -2) AS segment", "length")

    def portions(self, topic: str, new_files_df: DataFrame) -> Iterator[DataFrame]:
        """Read the messages for one ``arrivals`` batch in order, as size-limited chunks of whole segments."""
        chunks, remaining_bytes = [], 0
        for segment, size in sorted(
            new_files_df.groupBy("segment").sum("length").collect()
        ):
            if size > remaining_bytes:
                chunks, remaining_bytes = [*chunks, []], batch_bytes(self.spark)
            chunks[-1].append((self.folder / topic / segment).path)
            remaining_bytes -= size
        return (self.spark.read.schema(self.schema).parquet(*paths) for paths in chunks)

    def address(self, topic: str) -> str:
        return (self.folder / topic).uri

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish each message to the topic in its ``topic`` column. Idempotent per topic and ``label``."""
        staging_dir = self.stage(messages)
        self.release(staging_dir, label or uuid.uuid4().hex)
        staging_dir.discard()

    def next_seq(self, *topics: str) -> int:
        """Return the next ``seq`` after those already published to the topics."""
        latest_df = self._newest(*topics)
        return (
            0 if latest_df is None else latest_df.selectExpr("max(seq) + 1").first()[0]
        )

    def next_offsets(self, topic: str, num_partitions: int) -> dict[int, int]:
        """Return each partition's next offset. Older segments are read only if the latest lacks a partition."""
        latest_df = self._newest(topic)
        if latest_df is None:
            return {}
        end_offset = F.expr("greatest(max(msg_offset) + 1, count(*))")
        offsets = dict(
            latest_df.filter("msg_offset IS NOT NULL")
            .groupBy("partition")
            .agg(end_offset)
            .collect()
        )
        return (
            offsets
            if len(offsets) >= num_partitions
            else dict(self.read(topic).groupBy("partition").agg(end_offset).collect())
        )

    def stage(
        self, messages: DataFrame, *partition_cols: str, rows_per_file: int = 0
    ) -> TemporaryFolder:
        """Write messages to a staging folder hidden from readers, partitioned into ``<column>=<value>`` folders."""
        defaults = {"partition": "0", "sent_at": "current_timestamp()"}
        default_exprs = [
            f"{value} AS {name}"
            for name, value in defaults.items()
            if name not in messages.columns
        ]
        staging_dir = TemporaryFolder(self.folder / "_staging", "messages")
        df = messages.selectExpr("*", *default_exprs, "topic AS destination")
        if "msg_offset" in df.columns:
            df = df.orderBy(*partition_cols, "destination", "partition", "msg_offset")
        writer = df.write.mode("append").option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy(*partition_cols, "destination").parquet(staging_dir.path)
        return staging_dir

    def release(self, staging_dir: Folder, label: str) -> None:
        """Move one staged partition into its destination topics, skipping those that already have ``label``."""
        for name in staging_dir.names():
            column, _, topic = name.partition("=")
            if column != "destination":
                continue
            segments = self._segments(topic)
            if label not in (segment.split("-", 2)[2] for segment in segments):
                segment_number = int(segments[-1].split("-")[1]) + 1 if segments else 0
                (staging_dir / name).move_to(
                    self.folder / topic / f"segment-{segment_number:010d}-{label}"
                )

    def _newest(self, *topics: str) -> DataFrame | None:
        paths = [
            (self.folder / topic / segment).path
            for topic in topics
            for segment in self._segments(topic)[-1:]
        ]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None

    def _segments(self, topic: str) -> list[str]:
        return [
            name
            for name in (self.folder / topic).names()
            if name.startswith("segment-")
        ]


Broker = FileBroker | KafkaBroker


@dataclass(frozen=True)
class Topic:
    """A single topic on a broker."""

    broker: Broker
    name: str

    def read(self) -> DataFrame:
        return self.broker.read(self.name)

    @property
    def address(self) -> str:
        """The topic's unique address, which distinguishes it from same-named topics on other brokers."""
        return self.broker.address(self.name)

    def stream(self, any_order: bool = False) -> DataFrame:
        return self.broker.stream(self.name, any_order=any_order)

    def place(self, messages: DataFrame, num_partitions: int) -> DataFrame:
        """Assign each materialized message a ``partition`` and that partition's next ``msg_offset``, in ``seq`` order."""
        next_offsets = self.broker.next_offsets(self.name, num_partitions)
        base_offsets_sql = ", ".join(
            f"{next_offsets.get(partition, 0)}L" for partition in range(num_partitions)
        )
        partitioned_df = partition_by_key(messages, num_partitions)
        numbered_df = sliced_window(
            partitioned_df,
            by=["partition"],
            order=["seq"],
            msg_offset=row_number(after=-1),
        )
        return numbered_df.withColumn(
            "msg_offset", F.expr(f"msg_offset + array({base_offsets_sql})[partition]")
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        self.broker.publish(messages.withColumn("topic", F.lit(self.name)), label)

    def next_seq(self) -> int:
        return self.broker.next_seq(self.name)


def batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def open_broker(spark: SparkSession, location: Location) -> Broker:
    """Return the broker for a ``kafka://<servers>`` URL or a folder path."""
    location = os.fspath(location)
    if location.startswith(KAFKA_SCHEME):
        return KafkaBroker(spark, location.removeprefix(KAFKA_SCHEME).rstrip("/"))
    return FileBroker(spark, location)


def open_topic(spark: SparkSession, location: Location | Topic) -> Topic:
    """Return the topic at ``kafka://<servers>/<name>`` or ``<folder>/<name>``."""
    if isinstance(location, Topic):
        return location
    parent, slash, name = os.fspath(location).rstrip("/").rpartition("/")
    return Topic(open_broker(spark, parent + slash or "."), name)


def partition_by_key(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Assign partitions by the CRC-32 of the message key, as keyed producers do. Null keys fall back to ``seq``."""
    key_expr = "coalesce(msg_key, CAST(seq AS string))"
    return messages.withColumn(
        "partition", F.expr(f"int(crc32({key_expr}) % {num_partitions})")
    )
