"""Event-time window aggregations: hourly sales totals and top products over sliding 24-hour windows.

By default there is no watermark, so late sales always update their windows and state is never evicted. Setting
``lateness``, e.g. ``"30 days"``, adds a watermark that closes older windows and evicts their state.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.reports import build_aggregates, with_profit
from tillstream.plans.windows import top_n_per_group
from tillstream.sources.folders import Location
from tillstream.sources.store import Table, TableStore, Transaction
from tillstream.streaming.batches import make_idempotent_handler, start_query

HOURLY_SALES = Table(
    "hourly_sales",
    "hour_start timestamp, category string, number_of_sales bigint, total_sales_amount double, total_profit double",
    key=("hour_start", "category"),
)

TRENDING_PRODUCTS = Table(
    "trending_products",
    "window_start timestamp, place int, product_name string, number_of_sales bigint",
    key=("window_start", "place"),
)


def start_hourly_sales(
    sales: DataFrame,
    output: Location,
    checkpoint: Location,
    lateness: str | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Start a streaming query that upserts changed totals per hour and category into ``HOURLY_SALES`` at ``output``."""
    hourly_totals = (
        with_profit(_with_watermark(sales, lateness))
        .groupBy(F.window("sent_at", "1 hour"), "category")
        .agg(*build_aggregates("number_of_sales", "total_sales_amount", "total_profit"))
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )
    store = TableStore(sales.sparkSession, output, [HOURLY_SALES])
    batch_handler = make_idempotent_handler(
        store, lambda batch_df, txn: txn.upsert(HOURLY_SALES.name, batch_df)
    )
    return start_query(hourly_totals, batch_handler, checkpoint, "update", **trigger)


def start_trending_products(
    sales: DataFrame,
    output: Location,
    checkpoint: Location,
    places: int = 10,
    lateness: str | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Start a streaming query that maintains ``TRENDING_PRODUCTS`` at ``output``.

    Products are ranked by sales count in 24-hour windows that slide every 6 hours. Counts never decrease, so a
    window's new top N can be computed from its previous top N and the top N of the updated counts, without
    reading its other products.
    """
    counts = (
        _with_watermark(sales, lateness)
        .filter("product_name IS NOT NULL")
        .groupBy(F.window("sent_at", "24 hours", "6 hours"), "product_name")
        .count()
        .selectExpr(
            "window.start AS window_start", "product_name", "count AS number_of_sales"
        )
    )

    def get_top_products(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df,
            by=["window_start"],
            order=["number_of_sales DESC", "product_name"],
            count=places,
        )

    def upsert_rankings(batch_df: DataFrame, txn: Transaction) -> None:
        candidates = (
            get_top_products(batch_df)
            .drop("place")
            .unionByName(
                txn.base.read(TRENDING_PRODUCTS.name), allowMissingColumns=True
            )
            .groupBy("window_start", "product_name")
            .agg(
                F.expr("max(number_of_sales) AS number_of_sales"),
                F.expr("max_by(place, number_of_sales) AS held"),
            )
        )
        txn.upsert(
            TRENDING_PRODUCTS.name,
            get_top_products(candidates).filter("NOT place <=> held"),
        )

    store = TableStore(sales.sparkSession, output, [TRENDING_PRODUCTS])
    return start_query(
        counts,
        make_idempotent_handler(store, upsert_rankings),
        checkpoint,
        "update",
        **trigger,
    )


def _with_watermark(sales: DataFrame, lateness: str | None) -> DataFrame:
    return sales.withWatermark("sent_at", lateness) if lateness else sales
