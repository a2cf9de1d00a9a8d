"""Helpers for ``foreachBatch`` processing with idempotent, exactly-once writes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.plans.scratch import cached
from tillstream.plans.sizes import should_prefilter
from tillstream.sources.folders import Folder, Location
from tillstream.sources.store import Table, TableStore, Transaction

BatchHandler = Callable[[DataFrame, int], None]

MAX_RANGES = 64


def start_query(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: Location,
    mode: str = "append",
    **trigger: Any,
) -> StreamingQuery:
    """Call ``handler(batch, batch_id)`` for each micro-batch, recording progress in ``checkpoint``."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", os.fspath(checkpoint)
    )
    with _local_defaults(Folder(stream_df.sparkSession, checkpoint)):
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(handler)
            .start()
        )


def query_id(batch: DataFrame) -> str:
    """Return the id of the query that produced ``batch``. It is stable across restarts from the same checkpoint."""
    return (
        batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        or "direct"
    )


def batch_label(batch: DataFrame, batch_id: int) -> str:
    """Return an idempotency key for a micro-batch that is stable across replays."""
    return f"{query_id(batch)}-{batch_id}"


def make_idempotent_handler(
    store: TableStore, process_batch: Callable[[DataFrame, Transaction], None]
) -> BatchHandler:
    """Build a handler that commits the writes of ``process_batch`` with the batch id and skips committed batches."""
    store.create()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        txn = store.begin()
        writer_id = query_id(batch)
        last_batch_ids = txn.progress.get("batches", {})
        if batch_id <= last_batch_ids.get(writer_id, -1):
            # Upstream stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        process_batch(batch, txn)
        txn.progress["batches"] = last_batch_ids | {writer_id: batch_id}
        txn.commit()

    return handle_batch


def add_to_totals(change: Transaction, table: Table, increments: DataFrame) -> None:
    """Add ``increments`` to a keyed table of running totals, upserting only the affected keys."""
    sum_exprs = [
        F.expr(f"sum({column}) AS {column}")
        for column in increments.columns
        if column not in table.key
    ]
    # Prefiltering a large table reads the increments an extra time, so cache them in that case.
    with (
        cached(increments)
        if should_prefilter(change.base.read(table.name))
        else nullcontext()
    ):
        stored_df = change.base.read(table.name, near=increments.select(*table.key))
        combined_df = increments.selectExpr("*", "true AS touched").unionByName(
            stored_df.selectExpr("*", "false AS touched")
        )
        totals_df = combined_df.groupBy(*table.key).agg(
            F.expr("max(touched) AS touched"), *sum_exprs
        )
        change.upsert(table.name, totals_df.filter("touched"))


def affected_slot_ranges(
    df: DataFrame, slot_col: str, slot_seconds: int
) -> list[tuple[int, int]]:
    """Return the min and max ``slot_col`` for each range of consecutive days in ``df``. Collects one row per day.

    Above ``MAX_RANGES`` ranges, the closest are merged, which only makes data skipping less effective.
    """
    slots_per_day = max(86_400 // slot_seconds, 1)
    days = sorted(
        df.groupBy(F.expr(f"floor({slot_col} / {slots_per_day})"))
        .agg(F.min(slot_col), F.max(slot_col))
        .collect()
    )
    gaps = sorted(
        ((days[i][0] - days[i - 1][0], i) for i in range(1, len(days))), reverse=True
    )
    split_indices = sorted(i for gap, i in gaps[: MAX_RANGES - 1] if gap > 1)
    return [
        (days[start][1], days[end - 1][2])
        for start, end in pairwise([0, *split_indices, len(days)])
        if days
    ]


@contextmanager
def _local_defaults(checkpoint: Folder) -> Iterator[None]:
    """Temporarily apply local-mode defaults for unset session configs. A query copies them when it starts.

    Spark cannot coalesce stateful shuffles, so by default it would commit 200 state stores per micro-batch.
    Its default checkpoint file manager spawns several shell commands for each local file rename.
    """
    spark, defaults = checkpoint.spark, {}
    if spark.sparkContext.master.startswith("local") and checkpoint.uri.startswith(
        "file:"
    ):
        defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
