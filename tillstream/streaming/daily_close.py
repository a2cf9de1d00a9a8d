"""Close daily totals after a grace period and record late-arriving sales separately.

A watermark advances only between micro-batches, so the rows it treats as late depend on batch boundaries.
Here a day closes at a deterministic ``seq``: that of the first sale sent after the day's grace period expired.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.dates import utc_day
from tillstream.functions.numbers import MONEY_TYPE, money
from tillstream.plans.concurrent import run_concurrently
from tillstream.plans.scratch import cached
from tillstream.sources.folders import Location
from tillstream.sources.store import Snapshot, Table, TableStore, Transaction
from tillstream.streaming.batches import (
    add_to_totals,
    make_idempotent_handler,
    start_query,
)

DAY_TOTALS = Table(
    "day_totals",
    "sale_day date, on_time_sales bigint, on_time_amount decimal(38,2), late_sales bigint, late_amount decimal(38,2)",
    key=("sale_day",),
)
LATE_SALES = Table(
    "late_sales",
    f"seq bigint, sale_id string, sent_at timestamp, sale_day date, sale_price {MONEY_TYPE}",
)
# Single-row state table: all days before ``open_day`` are closed.
CLOSE_STATE = Table("books", "open_day date")

TABLES = (DAY_TOTALS, LATE_SALES, CLOSE_STATE)


def start_daily_close(
    sales: DataFrame,
    output: Location,
    checkpoint: Location,
    grace_seconds: int = 3600,
    **trigger: Any,
) -> StreamingQuery:
    """Maintain ``TABLES`` at ``output`` from a stream of flattened sales, which must arrive in ``seq`` order."""
    dated_sales_df = sales.select(
        "seq",
        "sale_id",
        "sent_at",
        money("sale_price").alias("sale_price"),
        utc_day("sent_at").alias("sale_day"),
        utc_day("sent_at", seconds_earlier=grace_seconds).alias("open_day"),
    )
    store = TableStore(sales.sparkSession, output, TABLES)
    return start_query(
        dated_sales_df,
        make_idempotent_handler(store, _update_daily_totals),
        checkpoint,
        **trigger,
    )


def daily_totals(snapshot: Snapshot) -> DataFrame:
    """Return each day's on-time and late totals with a ``closed`` flag."""
    totals_df = snapshot.read(DAY_TOTALS.name).withColumn(
        "open_day", snapshot.read(CLOSE_STATE.name).scalar()
    )
    amount_cols = {
        name: F.col(name).cast("double") for name in ("on_time_amount", "late_amount")
    }
    return totals_df.withColumns(amount_cols).selectExpr(
        "* EXCEPT (open_day)", "sale_day < open_day AS closed"
    )


def _update_daily_totals(sales: DataFrame, change: Transaction) -> None:
    close_state_df = change.base.read(CLOSE_STATE.name)
    # Aggregate to one row per calendar day to bound the size of both the window and the broadcast.
    unpivot_expr = "stack(2, open_day, seq, sale_day, NULL) AS (sale_day, seq)"
    later_days_window = (
        "ORDER BY sale_day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    calendar_df = (
        sales.selectExpr(unpivot_expr)
        .groupBy("sale_day")
        .agg(F.expr("min(seq) AS seq"))
        .withColumn("open_day", close_state_df.scalar())
        .selectExpr(
            "sale_day",
            "sale_day < open_day AS was_closed",
            f"min(seq) OVER ({later_days_window}) AS closed_at",
        )
    )
    is_late_expr = "coalesce(was_closed OR seq > closed_at, false) AS late"
    with cached(
        sales.join(F.broadcast(calendar_df), "sale_day").selectExpr(
            *sales.columns, is_late_expr
        )
    ) as flagged_df:
        increments = flagged_df.groupBy("sale_day").agg(
            F.expr("count_if(NOT late) AS on_time_sales"),
            F.expr(
                "coalesce(sum(sale_price) FILTER (WHERE NOT late), 0) AS on_time_amount"
            ),
            F.expr("count_if(late) AS late_sales"),
            F.expr("coalesce(sum(sale_price) FILTER (WHERE late), 0) AS late_amount"),
        )
        open_day_df = (
            flagged_df.select("open_day")
            .union(close_state_df)
            .selectExpr("max(open_day) AS open_day")
        )
        run_concurrently(
            sales.sparkSession,
            partial(add_to_totals, change, DAY_TOTALS, increments),
            partial(
                change.append,
                LATE_SALES.name,
                flagged_df.filter("late").hint("rebalance", "seq"),
            ),
            partial(change.replace, CLOSE_STATE.name, open_day_df),
        )
