"""Track all-time best-selling products with a sketch whose size is independent of the catalogue size.

Uses the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). Each batch's exact counts
are added to the k stored counters, then the (k + 1)-th largest count is subtracted from all of them.
Over n sales, counts are never overestimated, and are underestimated by at most n / (k + 1).
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.plans.scratch import cached
from tillstream.sources.folders import Location
from tillstream.sources.store import Snapshot, Table, TableStore, Transaction
from tillstream.streaming.batches import make_idempotent_handler, start_query

COUNTERS = Table("counters", "product_name string, sales bigint")


def start_heavy_hitters(
    sales: DataFrame,
    output: Location,
    checkpoint: Location,
    counters: int = 2000,
    **trigger: Any,
) -> StreamingQuery:
    """Maintain at most ``counters`` rows in ``COUNTERS`` at ``output``, tracking totals in the progress metadata."""

    def merge_counts(batch: DataFrame, txn: Transaction) -> None:
        counts_df = (
            batch.union(txn.base.read(COUNTERS.name))
            .groupBy("product_name")
            .agg(F.expr("sum(sales) AS sales"))
        )
        with cached(
            counts_df.orderBy(F.desc("sales"), "product_name").limit(counters + 1)
        ) as top_counts_df:
            decrement = top_counts_df.selectExpr(
                f"if(count(*) > {counters}, min(sales), 0)"
            ).first()[0]
            decremented_df = top_counts_df.selectExpr(
                "product_name", f"sales - {decrement} AS sales"
            )
            txn.replace(COUNTERS.name, decremented_df.filter("sales > 0"))
        txn.progress["undercount"] = txn.progress.get("undercount", 0) + decrement
        txn.progress["total_sales"] = txn.progress.get("total_sales", 0) + batch.count()

    product_sales_df = sales.filter("product_name IS NOT NULL").selectExpr(
        "product_name", "1L AS sales"
    )
    store = TableStore(sales.sparkSession, output, [COUNTERS])
    return start_query(
        product_sales_df,
        make_idempotent_handler(store, merge_counts),
        checkpoint,
        **trigger,
    )


def get_heavy_hitters(snapshot: Snapshot, one_in: int = 200) -> DataFrame:
    """Return products that may account for at least ``1 / one_in`` of all sales, with no false negatives."""
    total, undercount = (
        snapshot.progress.get(name, 0) for name in ("total_sales", "undercount")
    )
    candidates_df = snapshot.read(COUNTERS.name).filter(
        f"(sales + {undercount}) * {one_in} >= {total}"
    )
    return candidates_df.selectExpr(
        "product_name", "sales AS estimated_sales", f"{total}L AS total_sales"
    )
