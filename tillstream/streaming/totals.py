"""Running totals, updated incrementally per micro-batch to avoid rescanning historical data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.model import Warehouse
from tillstream.operators import warehouse_reports
from tillstream.operators.reports import cast_prices
from tillstream.plans.sizes import prefilter_by_keys
from tillstream.sources.folders import Location
from tillstream.sources.store import Table, TableStore, Transaction
from tillstream.streaming.batches import (
    add_to_totals,
    make_idempotent_handler,
    start_query,
)

CUSTOMER_TOTALS = Table(
    "customer_totals",
    "email string, number_of_purchases bigint, live_purchases bigint, priced_purchases bigint, amount decimal(38,2)",
    key=("email",),
)

WAREHOUSE_COUNTS = Table(
    "warehouse_counts",
    "report string, group_key string, total_sales bigint",
    key=("report", "group_key"),
)


def start_customer_totals(
    archive: DataFrame,
    live_sales: DataFrame,
    output: Location,
    checkpoint: Location,
    **trigger: Any,
) -> StreamingQuery:
    """Backfill ``CUSTOMER_TOTALS`` at ``output`` from the archive, then update it incrementally from live sales.

    The archive is read only on the first run.
    """
    store = TableStore(archive.sparkSession, output, [CUSTOMER_TOTALS])
    if not store.exists():
        store.replace(
            {CUSTOMER_TOTALS.name: _aggregate_by_customer(archive, live=False)}
        )

    def update_totals(sales: DataFrame, txn: Transaction) -> None:
        add_to_totals(txn, CUSTOMER_TOTALS, _aggregate_by_customer(sales, live=True))

    return start_query(
        live_sales.select("email", "sale_price"),
        make_idempotent_handler(store, update_totals),
        checkpoint,
        **trigger,
    )


def customer_report(totals_df: DataFrame) -> DataFrame:
    """Return each customer's purchase counts and average purchase amount from ``CUSTOMER_TOTALS`` rows."""
    average_expr = "try_divide(CAST(amount AS double), priced_purchases) AS average_purchase_amount"
    return totals_df.selectExpr(
        "email", "number_of_purchases", "live_purchases", average_expr
    )


def start_warehouse_counts(
    facts: DataFrame,
    dimensions: Warehouse,
    output: Location,
    checkpoint: Location,
    **trigger: Any,
) -> StreamingQuery:
    """Maintain the five count reports in ``WAREHOUSE_COUNTS`` at ``output`` from a stream of new facts.

    A stream-static join would do a lookup for every fact, including hot keys. Pre-aggregating the batch means
    each of its products and customers is looked up only once.
    """

    def update_counts(batch: DataFrame, txn: Transaction) -> None:
        products = prefilter_by_keys(dimensions.products, batch.select("product_id"))
        customers = prefilter_by_keys(dimensions.customers, batch.select("customer_id"))
        counts_df = warehouse_reports.combined_count_reports(
            Warehouse(dimensions.categories, products, customers, batch)
        )
        add_to_totals(txn, WAREHOUSE_COUNTS, counts_df)

    store = TableStore(facts.sparkSession, output, [WAREHOUSE_COUNTS])
    return start_query(
        facts.select("customer_id", "product_id"),
        make_idempotent_handler(store, update_counts),
        checkpoint,
        **trigger,
    )


def _aggregate_by_customer(sales: DataFrame, live: bool) -> DataFrame:
    agg_exprs = (
        "count(*) AS number_of_purchases",
        f"count_if({live}) AS live_purchases",
        "count(sale_price) AS priced_purchases",
        "sum(sale_price) AS amount",
    )
    return (
        cast_prices(sales, ["sale_price"]).groupBy("email").agg(*map(F.expr, agg_exprs))
    )
