"""Streaming sessionization of each customer's sales into shopping visits.

Spark's ``session_window`` either drops late sales or emits all sessions after every batch, and it sends all rows
for a skewed key to one task. Here the visits table holds the state, and each batch upserts only affected visits.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import money
from tillstream.plans.scratch import Scratch
from tillstream.sources.folders import Location
from tillstream.sources.store import Snapshot, Table, TableStore, Transaction
from tillstream.streaming.batches import (
    make_idempotent_handler,
    start_query,
    affected_slot_ranges,
)

# ``last_slot`` is the index of the ``gap_seconds``-wide time slot in which a visit ends, used to skip old files.
VISITS = Table(
    "visits",
    "email string, first_at timestamp, last_at timestamp, purchases bigint, amount decimal(38,2), last_slot bigint",
    key=("email", "first_at"),
    sorted_by=("last_slot",),
)


def start_visits(
    sales: DataFrame,
    output: Location,
    checkpoint: Location,
    gap_seconds: int = 1800,
    **trigger: Any,
) -> StreamingQuery:
    """Start a streaming query that maintains ``VISITS`` at ``output``.

    Inactivity longer than ``gap_seconds`` starts a new visit. Sales may arrive out of order, and a late sale can
    merge two stored visits.
    """
    purchases = sales.filter("email != ''").select(
        "email", "sent_at", money("sale_price").alias("amount")
    )
    store = TableStore(sales.sparkSession, output, [VISITS])
    batch_handler = make_idempotent_handler(store, partial(_merge_visits, gap_seconds))
    return start_query(purchases, batch_handler, checkpoint, **trigger)


def current_visits(snapshot: Snapshot) -> DataFrame:
    """Return all visits in the snapshot, including those still open."""
    return (
        snapshot.read(VISITS.name)
        .drop("last_slot")
        .withColumn("amount", F.col("amount").cast("double"))
    )


def _merge_visits(gap_seconds: int, purchases: DataFrame, change: Transaction) -> None:
    # A customer's sales in the same ``gap_seconds``-wide slot always belong to one visit. Pre-aggregating them
    # limits skew by leaving at most one row per customer and slot.
    slot = F.expr(f"floor(unix_seconds(sent_at) / {gap_seconds}) AS last_slot")
    measures = (
        "min(sent_at) AS first_at",
        "max(sent_at) AS last_at",
        "count(*) AS purchases",
        "sum(amount) AS amount",
    )
    with Scratch(change.spark, "batch") as scratch:
        new_spans = scratch.keep(
            purchases.groupBy("email", slot).agg(*map(F.expr, measures))
        )
        range_predicate = " OR ".join(
            f"last_slot >= {min_slot - 1} AND first_at < timestamp_seconds({(max_slot + 2) * gap_seconds})"
            for min_slot, max_slot in affected_slot_ranges(
                new_spans, "last_slot", gap_seconds
            )
        )
        if not range_predicate:
            return
        stored = change.base.read(
            VISITS.name, near=new_spans.select("email"), where=range_predicate
        )
        spans = new_spans.selectExpr("*", "true AS is_new").unionByName(
            stored.selectExpr("*", "false AS is_new")
        )
        change.upsert(
            VISITS.name, _changed_visits(spans, gap_seconds), deleted="absorbed"
        )


def _changed_visits(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each customer's spans that overlap or are at most ``gap_seconds`` apart.

    Return the visits containing a new span, plus any stored visits merged into them, flagged ``absorbed`` for
    deletion.
    """
    window_prefix = "PARTITION BY email ORDER BY first_at, is_new ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_micros = f"unix_micros(first_at) - unix_micros(max(last_at) OVER ({window_prefix} 1 PRECEDING))"
    visit_window = "OVER (PARTITION BY email, visit_start)"
    return (
        spans.selectExpr(
            "*",
            f"coalesce({gap_micros} <= {gap_seconds * 1_000_000}, false) AS absorbed",
        )
        .selectExpr(
            "*",
            f"max(if(absorbed, NULL, first_at)) OVER ({window_prefix} CURRENT ROW) AS visit_start",
        )
        .selectExpr(
            "email",
            "first_at",
            f"max(last_at) {visit_window} AS last_at",
            f"max(last_slot) {visit_window} AS last_slot",
            f"sum(purchases) {visit_window} AS purchases",
            f"sum(amount) {visit_window} AS amount",
            f"max(is_new) {visit_window} AS touched",
            "is_new",
            "absorbed",
        )
        .filter("touched AND NOT (is_new AND absorbed)")
    )
