"""Kafka-backed topics. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import prefixed_settings

KAFKA_SCHEME = "kafka://"

# Session settings with this prefix are passed to the connector, such as ``maxOffsetsPerTrigger`` or
# ``kafka.security.protocol``.
OPTION_PREFIX = "spark.tillstream.kafkaOption."

# ``seq`` stores the partition number in this many low bits, and the offset in the remaining high bits.
PARTITION_BITS = 16


class KafkaBroker:
    """Kafka implementation of the ``FileBroker`` interface, with at-least-once delivery."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str):
        self.spark = spark
        self.options = {
            "kafka.bootstrap.servers": bootstrap_servers
        } | prefixed_settings(spark, OPTION_PREFIX)

    def read(self, *topics: str) -> DataFrame:
        return from_records(
            self.spark.read.format("kafka").options(**self.read_options(*topics)).load()
        )

    def stream(self, *topics: str, any_order: bool = False) -> DataFrame:
        """Stream the topics, always preserving per-partition order. ``maxOffsetsPerTrigger`` limits the batch size."""
        return from_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(*topics))
            .load()
        )

    def arrivals(self, topic: str) -> DataFrame:
        return self.stream(topic)

    def portions(self, topic: str, batch_df: DataFrame) -> Iterator[DataFrame]:
        yield batch_df

    def address(self, topic: str) -> str:
        return f"{KAFKA_SCHEME}{self.options['kafka.bootstrap.servers']}/{topic}"

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish each message to its ``topic``. Not idempotent: a repeated ``label`` is published again."""
        to_records(messages).write.format("kafka").options(**self.options).save()

    def next_seq(self, *topics: str) -> int:
        """Return 0, as Kafka assigns offsets itself. A producer's ``seq`` only orders one ``publish`` call."""
        return 0

    def next_offsets(self, topic: str, num_partitions: int) -> dict[int, int]:
        return {}

    def read_options(self, *topics: str) -> dict[str, str]:
        subscription = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return subscription | self.options


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Duplicate headers keep their last value. The producer's ``sent_at`` takes precedence over the Kafka timestamp.
    """
    last_value = "CAST(element_at(filter(headers, header -> header.key = name), -1).value AS string)"
    headers = f"map_from_entries(transform(array_distinct(headers.key), name -> (name, {last_value}))) AS headers"
    return records.selectExpr("* EXCEPT (headers)", headers).selectExpr(
        "topic",
        "partition",
        "offset AS msg_offset",
        f"shiftleft(offset, {PARTITION_BITS}) + partition AS seq",
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS msg_value",
        "coalesce(timestamp_micros(try_cast(headers['sent_at'] AS bigint)), timestamp) AS sent_at",
        "headers",
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, adding ``seq`` and ``sent_at`` (in microseconds) as headers.

    Each ``partition`` is written by a single task, in ``seq`` order. Without that column, Kafka assigns the
    partitions and each key is written by a single task.
    """
    columns = set(messages.columns)
    metadata = "map('seq', string(seq)" + (
        ", 'sent_at', string(unix_micros(sent_at)))" if "sent_at" in columns else ")"
    )
    existing = "coalesce(headers, map())" if "headers" in columns else "map()"
    merged = f"map_concat(map_filter({existing}, (name, value) -> name NOT IN ('seq', 'sent_at')), {metadata})"
    header = "named_struct('key', entry.key, 'value', CAST(entry.value AS binary))"
    partition_cols = sorted(columns & {"partition"})
    sorted_df = messages.repartition(
        "topic", *(partition_cols or ["msg_key"])
    ).sortWithinPartitions("seq")
    headers = f"transform(map_entries({merged}), entry -> {header}) AS headers"
    return sorted_df.selectExpr(
        "topic", *partition_cols, "msg_key AS key", "msg_value AS value", headers
    )
