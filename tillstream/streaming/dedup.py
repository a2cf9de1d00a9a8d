"""Deduplicate a stream of sales by message key, regardless of how late a duplicate arrives."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.schemas import NULL_KEY
from tillstream.sources.folders import Location
from tillstream.sources.topics import Topic, open_topic
from tillstream.streaming.batches import batch_label, start_query

_HAS_MESSAGE_KEY = f"coalesce(msg_key != '{NULL_KEY}', false)"


def start_deduplication(
    messages: DataFrame,
    output_topic: Location | Topic,
    checkpoint: Location,
    **trigger: Any,
) -> StreamingQuery:
    """Forward the message with the lowest ``seq`` for each key, and all messages without a key.

    Messages keep their partition, so a Kafka output topic needs at least as many partitions as the input.
    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all rows of a hot key to one
    task. Instead, the state holds each key's minimum ``seq``, which is partially aggregated before the shuffle
    and matched back to the messages on their unique ``seq``.
    """
    topic = open_topic(messages.sparkSession, output_topic)
    min_seq_df = (
        messages.filter(_HAS_MESSAGE_KEY)
        .groupBy("msg_key")
        .agg(F.expr("min(seq) AS seq"))
    )
    with_markers_df = messages.selectExpr("*", "false AS is_mark").unionByName(
        min_seq_df.selectExpr("seq", "true AS is_mark"), allowMissingColumns=True
    )

    def publish_deduplicated(batch: DataFrame, batch_id: int) -> None:
        flagged_df = batch.selectExpr(
            "*", "max(is_mark) OVER (PARTITION BY seq) AS is_first"
        )
        deduplicated_df = flagged_df.filter(
            f"NOT is_mark AND (is_first OR NOT {_HAS_MESSAGE_KEY})"
        )
        topic.publish(
            deduplicated_df.drop("is_mark", "is_first", "msg_offset"),
            batch_label(batch, batch_id),
        )

    return start_query(
        with_markers_df, publish_deduplicated, checkpoint, "update", **trigger
    )
