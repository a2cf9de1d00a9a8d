"""Streaming alerts for suspicious sale prices and bursts of card usage."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.json_text import encode
from tillstream.functions.numbers import MONEY_TYPE, money
from tillstream.functions.text import card_number
from tillstream.operators.dimensions import price_list
from tillstream.plans.scratch import Scratch
from tillstream.plans.sizes import prefilter_by_keys
from tillstream.plans.skew import skew_join
from tillstream.sources.folders import Location
from tillstream.sources.store import Table, TableStore, Transaction
from tillstream.sources.topics import Topic, open_topic
from tillstream.streaming.batches import (
    batch_label,
    make_idempotent_handler,
    start_query,
    affected_slot_ranges,
)

PRICE_ALERT_SCHEMA = f"seq bigint, product_id bigint, sale_price {MONEY_TYPE}, stored_price {MONEY_TYPE}, stored_cost {MONEY_TYPE}, alert string"

# Internal job state; ``slot`` is the index of a time bucket one window long. Card numbers are hashed, but the
# keyspace is small enough to brute-force, so protect this table like the customers table.
CARD_USES = Table(
    "card_uses",
    "card binary, slot bigint, seq bigint, email string, sent_at timestamp",
    sorted_by=("slot",),
)
CARD_ALERTS = Table(
    "card_alerts",
    "seq bigint, email string, sent_at timestamp, uses bigint",
    key=("seq",),
)


def detect_price_alerts(
    sales: DataFrame, products: DataFrame, max_deviation_percent: int = 20
) -> DataFrame:
    """Check sales (``seq``, ``product_name``, money-typed ``sale_price``) against stored products and return alerts."""
    alert_expr = f"""CASE WHEN product_id IS NULL THEN 'unknown_product'
        WHEN sale_price IS NULL THEN 'no_price'
        WHEN sale_price < stored_cost THEN 'below_cost'
        WHEN stored_price > 0 AND abs(sale_price - stored_price) * 100 > stored_price * {max_deviation_percent}
            THEN 'price_moved' END AS alert"""
    prices_df = price_list(prefilter_by_keys(products, sales.select("product_name")))
    joined_df = skew_join(sales, prices_df, ["product_name"], "left", spread_by="seq")
    flagged_df = joined_df.selectExpr(
        "seq", "product_id", "sale_price", "stored_price", "stored_cost", alert_expr
    )
    return flagged_df.filter("alert IS NOT NULL")


def start_price_check(
    sales: DataFrame,
    products: Callable[[], DataFrame],
    alert_topic: Location | Topic,
    checkpoint: Location,
    **trigger: Any,
) -> StreamingQuery:
    """Publish one JSON message per price alert. ``products`` is called for each batch to reload the stored products."""
    topic = open_topic(sales.sparkSession, alert_topic)
    product_sales_df = sales.filter("product_name IS NOT NULL")

    def publish_alerts(batch: DataFrame, batch_id: int) -> None:
        with Scratch(sales.sparkSession, "batch") as scratch:
            messages = detect_price_alerts(scratch.keep(batch), products()).select(
                "seq",
                F.expr("CAST(seq AS string) AS msg_key"),
                encode(F.struct("*")).alias("msg_value"),
            )
            topic.publish(messages, batch_label(batch, batch_id))

    sale_prices_df = product_sales_df.select(
        "seq", "product_name", money("sale_price").alias("sale_price")
    )
    return start_query(sale_prices_df, publish_alerts, checkpoint, **trigger)


def read_price_alerts(messages: DataFrame) -> DataFrame:
    """Parse the JSON messages of an alert topic into rows."""
    return messages.select(
        F.from_json("msg_value", PRICE_ALERT_SCHEMA).alias("body")
    ).select("body.*")


def start_card_burst_alerts(
    sales: DataFrame,
    output: Location,
    checkpoint: Location,
    min_uses: int = 5,
    window_seconds: int = 60,
    **trigger: Any,
) -> StreamingQuery:
    """Maintain ``CARD_ALERTS`` at ``output``: sales whose card has at least ``min_uses`` uses in the trailing window.

    Sales may arrive out of order; a late sale increments the counts of stored sales whose windows include it.
    """
    uses_df = sales.select(
        F.unhex(F.sha2(card_number("credit_card_number"), 256)).alias("card"),
        F.expr(f"floor(unix_seconds(sent_at) / {window_seconds}) AS slot"),
        "seq",
        "email",
        "sent_at",
    ).filter("card IS NOT NULL")
    store = TableStore(sales.sparkSession, output, [CARD_USES, CARD_ALERTS])
    handler = make_idempotent_handler(
        store, partial(_recount_bursts, min_uses, window_seconds)
    )
    return start_query(uses_df, handler, checkpoint, **trigger)


def _recount_bursts(
    min_uses: int, window_seconds: int, batch: DataFrame, change: Transaction
) -> None:
    new_uses_df = change.append(CARD_USES.name, batch)
    slot_ranges = affected_slot_ranges(new_uses_df, "slot", window_seconds)
    if not slot_ranges:
        return
    last_stored_slot = change.progress.get("last_slot", slot_ranges[0][0])
    change.progress["last_slot"] = max(last_stored_slot, slot_ranges[-1][1])

    # A new use affects counts in its own slot and the next; recomputing them also requires the previous slot.
    overlapping_df = new_uses_df.filter(f"slot <= {last_stored_slot + 1}")
    lookup_keys_df = overlapping_df.selectExpr(
        "card", "explode(array(slot - 1, slot, slot + 1)) AS slot"
    )
    slot_predicate = " OR ".join(
        f"slot BETWEEN {first - 1} AND {last + 1}" for first, last in slot_ranges
    )
    stored_df = change.base.read(
        CARD_USES.name, near=lookup_keys_df, where=slot_predicate
    )
    uses_df = new_uses_df.selectExpr("*", "1 AS is_new").union(
        stored_df.selectExpr("*", "0 AS is_new")
    )

    def rolling_sum_sql(count_col: str) -> str:
        # Subtracting two running sums takes linear time, whereas a sliding frame is recomputed for every row.
        sum_prefix = f"sum({count_col}) OVER (PARTITION BY card, part ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND"
        return f"{sum_prefix} CURRENT ROW) - coalesce({sum_prefix} {window_seconds * 1_000_000 + 1} PRECEDING), 0)"

    bursts_df = (
        uses_df.groupBy("card", "slot", "sent_at")
        .agg(F.expr("count(*) AS ties"), F.expr("sum(is_new) AS new_ties"))
        .selectExpr(
            "*", "unix_micros(sent_at) AS at", "explode(array(slot, slot + 1)) AS part"
        )
        .selectExpr(
            "*",
            f"{rolling_sum_sql('ties')} AS uses",
            f"{rolling_sum_sql('new_ties')} AS new_uses",
        )
        .filter(f"part = slot AND uses >= {min_uses} AND new_uses > 0")
        .select("card", "sent_at", "uses")
    )
    change.upsert(
        CARD_ALERTS.name,
        skew_join(uses_df, bursts_df, ["card", "sent_at"], spread_by="seq"),
    )
