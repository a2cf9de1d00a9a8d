"""Streaming jobs other than the loader and the six reports. Each runs on a replay of its input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.paths import Workspace
from tillstream.operators.messages import decode_sales
from tillstream.queries import sql_parts as sql
from tillstream.queries.dashboards import WAREHOUSE_DASHBOARD_SQL
from tillstream.queries.inputs import create_workspace, replay_table
from tillstream.sources.datasets import read_table, read_warehouse_tables
from tillstream.sources.store import Snapshot, TableStore
from tillstream.sources.topics import open_topic
from tillstream.streaming import (
    alerts,
    daily_close,
    dedup,
    heavy_hitters,
    totals,
    visits,
    windows,
)


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales into an output topic, keeping the first message per sale, and return its messages."""
    workspace = create_workspace(spark)
    columns = ("seq", "msg_key", "msg_value", "sent_at")
    output_topic = open_topic(spark, workspace.topics / "unique_sales")
    replay, messages = replay_table(spark, data_dir, "sale_messages", *columns)
    replay.play(
        dedup.start_deduplication(messages, output_topic, workspace.checkpoints)
    )
    return output_topic.read().select(*columns)


STREAM_DEDUP_SALES_SQL = """
SELECT seq, msg_key, msg_value, sent_at FROM sale_messages
QUALIFY msg_key IS NULL OR msg_key = 'None' OR seq = min(seq) OVER (PARTITION BY msg_key)"""


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales count, revenue and profit by hour and category, including late messages."""
    workspace = create_workspace(spark)
    replay, messages = replay_table(
        spark, data_dir, "sale_messages", "msg_value", "sent_at"
    )
    sales = decode_sales(messages, ["category", "sale_price", "cost_price"])
    replay.play(
        windows.start_hourly_sales(sales, workspace.output, workspace.checkpoints)
    )
    return _output(spark, workspace).read(windows.HOURLY_SALES.name)


STREAM_HOURLY_SALES_SQL = f"""
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, category, count(*) AS number_of_sales,
       CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM {sql.with_prices_and_profit(sql.MESSAGE_SALES)} GROUP BY ALL"""


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each day after a one-hour grace period, and return its on-time and late totals."""
    workspace = create_workspace(spark)
    replay, sales = replay_table(
        spark, data_dir, "sale_events", "seq", "sale_id", "sale_price", "sent_at"
    )
    replay.play(
        daily_close.start_daily_close(sales, workspace.output, workspace.checkpoints)
    )
    return daily_close.daily_totals(_output(spark, workspace))


STREAM_DAILY_CLOSE_SQL = f"""
WITH sales AS (
    SELECT {sql.UTC_DAY} AS sale_day, sale_price, sale_day + INTERVAL 25 HOUR AS closes_at,
           max({sql.UTC_TIME}) OVER (ORDER BY seq) AS clock, max({sql.UTC_TIME}) OVER () AS last_clock
    FROM {sql.PRICED_EVENTS})
SELECT sale_day, count(*) FILTER (clock < closes_at) AS on_time_sales,
       CAST(coalesce(sum(sale_price) FILTER (clock < closes_at), 0) AS DOUBLE) AS on_time_amount,
       count(*) FILTER (clock >= closes_at) AS late_sales,
       CAST(coalesce(sum(sale_price) FILTER (clock >= closes_at), 0) AS DOUBLE) AS late_amount,
       last_clock >= closes_at AS closed
FROM sales GROUP BY ALL"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten best-selling products per 24-hour window, sliding every six hours."""
    workspace = create_workspace(spark)
    replay, sales = replay_table(
        spark, data_dir, "sale_events", "product_name", "sent_at"
    )
    replay.play(
        windows.start_trending_products(sales, workspace.output, workspace.checkpoints)
    )
    return _output(spark, workspace).read(windows.TRENDING_PRODUCTS.name)


STREAM_TRENDING_PRODUCTS_SQL = """
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_name) AS INTEGER) AS place,
       product_name, count(*) AS number_of_sales
FROM (SELECT product_name, to_timestamp((floor(epoch(sent_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
      FROM sale_events WHERE product_name IS NOT NULL)
GROUP BY window_start, product_name QUALIFY place <= 10"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's sales, ending a session after more than 30 minutes of inactivity."""
    workspace = create_workspace(spark)
    replay, sales = replay_table(
        spark, data_dir, "sale_events", "email", "sale_price", "sent_at"
    )
    replay.play(visits.start_visits(sales, workspace.output, workspace.checkpoints))
    return visits.current_visits(_output(spark, workspace))


STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY email ORDER BY sent_at) AS pause
    FROM {sql.PRICED_EVENTS} WHERE email != ''),
numbered AS (
    SELECT *, sum(if(pause > 1800000000, 1, 0)) OVER (PARTITION BY email ORDER BY sent_at) AS visit FROM pauses)
SELECT email, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS purchases,
       CAST(sum(sale_price) AS DOUBLE) AS amount
FROM numbered GROUP BY email, visit"""


def stream_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sale topic against the product dimension, and return the published alerts."""
    workspace = create_workspace(spark)
    output_topic = open_topic(spark, workspace.topics / "price_alerts")
    replay, messages = replay_table(
        spark, data_dir, "sale_messages", "seq", "msg_value"
    )
    sales = decode_sales(messages, ["product_name", "sale_price"])
    products = read_table(spark, data_dir, "wh_products")
    replay.play(
        alerts.start_price_check(
            sales, lambda: products, output_topic, workspace.checkpoints
        )
    )
    return alerts.read_price_alerts(output_topic.read())


STREAM_PRICE_CHECK_SQL = f"""
SELECT seq, product_id, sale_price, stored_price, stored_cost,
       CASE WHEN product_id IS NULL THEN 'unknown_product' WHEN sale_price IS NULL THEN 'no_price'
            WHEN sale_price < stored_cost THEN 'below_cost'
            WHEN stored_price > 0 AND 5 * abs(CAST(sale_price AS DECIMAL(20,2)) - stored_price) > stored_price
                THEN 'price_moved' END AS alert
FROM {sql.with_prices_and_profit(sql.MESSAGE_SALES)} LEFT JOIN {sql.PRICE_LIST} USING (product_name)
WHERE product_name IS NOT NULL AND alert IS NOT NULL"""


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sales whose card was used five or more times within a minute."""
    workspace = create_workspace(spark)
    replay, sales = replay_table(
        spark, data_dir, "sale_events", "seq", "email", "credit_card_number", "sent_at"
    )
    replay.play(
        alerts.start_card_burst_alerts(sales, workspace.output, workspace.checkpoints)
    )
    return _output(spark, workspace).read(alerts.CARD_ALERTS.name)


STREAM_CARD_BURSTS_SQL = """
SELECT seq, email, sent_at,
       count(*) OVER (PARTITION BY card ORDER BY epoch_us(sent_at) RANGE 60000000 PRECEDING) AS uses
FROM (SELECT *, replace(credit_card_number, ' ', '') AS card FROM sale_events)
WHERE card != '' QUALIFY uses >= 5"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer report from the archive, then update it incrementally from the sale topic."""
    workspace = create_workspace(spark)
    replay, messages = replay_table(spark, data_dir, "sale_messages", "msg_value")
    archive = read_table(spark, data_dir, "sale_events")
    live = decode_sales(messages, ["email", "sale_price"])
    replay.play(
        totals.start_customer_totals(
            archive, live, workspace.output, workspace.checkpoints
        )
    )
    return totals.customer_report(
        _output(spark, workspace).read(totals.CUSTOMER_TOTALS.name)
    )


BACKFILL_THEN_STREAM_SQL = f"""
SELECT email, count(*) AS number_of_purchases, count(*) FILTER (live) AS live_purchases,
       avg(sale_price) AS average_purchase_amount
FROM (SELECT email, sale_price, false AS live FROM {sql.PRICED_EVENTS}
      UNION ALL SELECT email, sale_price, true FROM {sql.with_prices_and_profit(sql.MESSAGE_SALES)})
GROUP BY ALL"""


def stream_wh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the warehouse dashboard's five count reports using only newly appended facts."""
    workspace = create_workspace(spark)
    warehouse = read_warehouse_tables(spark, data_dir)
    replay, facts = replay_table(
        spark, data_dir, "wh_sales", "customer_id", "product_id"
    )
    replay.play(
        totals.start_warehouse_counts(
            facts, warehouse, workspace.output, workspace.checkpoints
        )
    )
    return _output(spark, workspace).read(totals.WAREHOUSE_COUNTS.name)


STREAM_WH_REPORTS_SQL = f"""
SELECT report, group_key, total_sales FROM ({WAREHOUSE_DASHBOARD_SQL}) WHERE report != 'totals'"""


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.5% of all sales, using a fixed number of counters."""
    workspace = create_workspace(spark)
    replay, sales = replay_table(spark, data_dir, "sale_events", "product_name")
    replay.play(
        heavy_hitters.start_heavy_hitters(
            sales, workspace.output, workspace.checkpoints
        )
    )
    return heavy_hitters.get_heavy_hitters(_output(spark, workspace))


def _output(spark: SparkSession, workspace: Workspace) -> Snapshot:
    return TableStore.open(spark, workspace.output).snapshot()
