"""Queries for warehouse reports, the warehouse and live dashboards, and their end-to-end pipelines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.states import STATE_CODES
from tillstream.jobs.dashboards import (
    COUNTED,
    refresh_live_dashboard,
    refresh_warehouse_dashboard,
    stack_dashboard,
    stack_live_dashboard,
)
from tillstream.jobs.paths import run_warehouse_path, start_report_path
from tillstream.model import PRIMARY_KEYS, Warehouse
from tillstream.operators import warehouse_reports as reports
from tillstream.operators.reports import AMOUNT_MEASURES
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import (
    REPLAY_BATCHES,
    create_export_inbox,
    create_workspace,
    read_report_topic_messages,
    with_database,
)
from tillstream.queries.reports import (
    AMOUNT,
    LATEST_UPDATES_SQL,
    UNPACK_REPORT_SQL,
    current_reports,
)
from tillstream.sources.database import Database
from tillstream.sources.datasets import read_table, read_warehouse_tables
from tillstream.sources.exports import restore_export_files
from tillstream.sources.replay import (
    Replay,
    assign_approx_batches,
    assign_equal_batches,
)
from tillstream.sources.store import overwrite_tables
from tillstream.sources.topics import FileBroker

# Number of incremental batches in which the tables are delivered to a running dashboard.
DELIVERIES = 4

_PRODUCTS = f"""(
    SELECT *, {sql.parse_money("product_sale_price")} AS sale_price, {sql.parse_money("product_cost_price")} AS cost_price
    FROM wh_products)"""
_CUSTOMER_FACTS = "wh_sales JOIN wh_customers USING (customer_id)"


def wh_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's sales count, revenue, cost and profit, using prices from the product dimension."""
    return reports.totals(reports.product_sales(read_warehouse_tables(spark, data_dir)))


WH_TOTALS_SQL = f"""
SELECT count(*) AS total_sales, CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount,
       CAST(sum(cost_price) AS DOUBLE) AS total_cost_price,
       CAST(sum(sale_price) - sum(cost_price) AS DOUBLE) AS total_profit
FROM wh_sales LEFT JOIN {_PRODUCTS} USING (product_id)"""


def wh_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the warehouse's sales, products and categories tables."""
    return reports.table_counts(read_warehouse_tables(spark, data_dir))


WH_TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM wh_sales) AS sales_count, (SELECT count(*) FROM wh_products) AS products_count,
       (SELECT count(*) FROM wh_categories) AS categories_count"""


def wh_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse sales by category name."""
    warehouse = read_warehouse_tables(spark, data_dir)
    return reports.sales_by_category(
        reports.product_sales(warehouse), warehouse.categories
    )


WH_SALES_BY_CATEGORY_SQL = """
SELECT category_name, count(*) AS total_sales
FROM wh_sales JOIN wh_products USING (product_id) JOIN wh_categories USING (category_id) GROUP BY ALL"""


def wh_sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse sales by customer state, adding the state abbreviation for the map."""
    return reports.sales_by_state(_read_customer_sales(spark, data_dir))


WH_SALES_BY_STATE_SQL = f"""
SELECT customer_state, count(*) AS total_sales, (MAP {STATE_CODES})[customer_state] AS state_abbrev
FROM {_CUSTOMER_FACTS} GROUP BY customer_state"""


def wh_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse sales by customer city."""
    return reports.sales_by_city(_read_customer_sales(spark, data_dir))


WH_SALES_BY_CITY_SQL = (
    f"SELECT customer_city, count(*) AS total_sales FROM {_CUSTOMER_FACTS} GROUP BY ALL"
)


def wh_customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per warehouse customer."""
    return reports.customer_insights(_read_customer_sales(spark, data_dir))


WH_CUSTOMER_INSIGHTS_SQL = f"""
SELECT customer_id, customer_first_name, customer_last_name, customer_email, customer_job, count(*) AS total_purchases
FROM {_CUSTOMER_FACTS} GROUP BY ALL"""


def wh_cc_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse sales by card company."""
    return reports.card_usage(_read_customer_sales(spark, data_dir))


WH_CC_USAGE_REPORT_SQL = f"SELECT customer_cc_company, count(*) AS total_sales FROM {_CUSTOMER_FACTS} GROUP BY ALL"


def wh_card_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card company's count and percentage share of warehouse sales."""
    return reports.card_share(_read_customer_sales(spark, data_dir))


WH_CARD_SHARE_SQL = f"""
SELECT *, CAST((2000 * total_sales + sum(total_sales) OVER ()) // (2 * sum(total_sales) OVER ()) AS DOUBLE) / 10
    AS share_pct
FROM ({WH_CC_USAGE_REPORT_SQL})"""


def wh_sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized table of warehouse sales joined to their product, category and customer."""
    details = reports.sale_details(read_warehouse_tables(spark, data_dir))
    return overwrite_tables({"sale_details": details}, create_workspace(spark).output)[
        "sale_details"
    ]


WH_SALE_DETAILS_SQL = f"""
SELECT sale_id, product_id, customer_id, product_name, category_name, customer_email, customer_state, customer_city,
       customer_cc_company, sale_price, cost_price,
       CAST(CAST(sale_price AS DECIMAL(19,2)) - cost_price AS DECIMAL(19,2)) AS profit
FROM {_CUSTOMER_FACTS} JOIN {_PRODUCTS} USING (product_id) JOIN wh_categories USING (category_id)"""


def wh_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate warehouse sales into a cube over category, state and card company."""
    return reports.sales_cube(read_warehouse_tables(spark, data_dir))


WH_SALES_CUBE_SQL = f"""
SELECT CAST(grouping(category_name, customer_state, customer_cc_company) AS INTEGER) AS rolled_up,
       category_name, customer_state, customer_cc_company, count(*) AS total_sales,
       count(DISTINCT wh_sales.customer_id) AS buyers, CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount
FROM wh_sales LEFT JOIN wh_customers USING (customer_id) LEFT JOIN {_PRODUCTS} USING (product_id)
LEFT JOIN wh_categories USING (category_id)
GROUP BY CUBE (category_name, customer_state, customer_cc_company) HAVING count(*) > 0"""


def warehouse_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse dashboard and return the union of its six tables."""
    dashboard = stack_dashboard(
        refresh_warehouse_dashboard(spark, data_dir, create_workspace(spark).output)
    )
    return dashboard.select(
        "report",
        "group_key",
        "total_sales",
        "total_cost_price",
        "total_profit",
        "state_abbrev",
        "share_pct",
    )


WAREHOUSE_DASHBOARD_SQL = f"""
SELECT 'totals' AS report, CAST(NULL AS VARCHAR) AS group_key, total_sales, total_cost_price, total_profit
FROM ({WH_TOTALS_SQL})
UNION ALL BY NAME
SELECT 'sales_by_category' AS report, category_name AS group_key, total_sales FROM ({WH_SALES_BY_CATEGORY_SQL})
UNION ALL BY NAME
SELECT 'sales_by_state' AS report, customer_state AS group_key, total_sales, state_abbrev FROM ({WH_SALES_BY_STATE_SQL})
UNION ALL BY NAME
SELECT 'sales_by_city' AS report, customer_city AS group_key, total_sales FROM ({WH_SALES_BY_CITY_SQL})
UNION ALL BY NAME
SELECT 'cc_usage_report' AS report, customer_cc_company AS group_key, total_sales, share_pct FROM ({WH_CARD_SHARE_SQL})
UNION ALL BY NAME
SELECT 'customer_insights' AS report, CAST(customer_id AS VARCHAR) AS group_key, total_purchases AS total_sales
FROM ({WH_CUSTOMER_INSIGHTS_SQL})"""


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the live dashboard and return the union of its row counts and the six current reports."""
    workspace = create_workspace(spark)
    FileBroker(spark, workspace.topics).publish(
        read_report_topic_messages(spark, data_dir)
    )
    return stack_live_dashboard(
        refresh_live_dashboard(spark, workspace.topics, data_dir, workspace.output)
    )


LIVE_DASHBOARD_SQL = f"""
SELECT topic AS report, group_key, sales_count AS n, {", ".join(AMOUNT_MEASURES)} FROM ({LATEST_UPDATES_SQL})
UNION ALL BY NAME
SELECT 'table_counts' AS report, unnest(['sales', 'products', 'categories']) AS group_key,
       unnest([sales_count, products_count, categories_count]) AS n
FROM ({WH_TABLE_COUNTS_SQL})"""


def follow_live_dashboard(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Refresh the live dashboard after each of four topic and database loads, then once more with no new data."""
    workspace = create_workspace(spark)
    empty_warehouse = Warehouse(
        *(df.limit(0) for df in read_warehouse_tables(spark, data_dir))
    )

    def read_batched_table(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return assign_equal_batches(df, DELIVERIES, df.columns[0])

    broker = FileBroker(spark, workspace.topics)
    tables = {name: read_batched_table(f"wh_{name}") for name in COUNTED}
    staging_dir = broker.stage(read_batched_table("report_messages"), "batch_no")

    def load_and_refresh(database: Database, refresh_no: int) -> DataFrame:
        if refresh_no < DELIVERIES:
            broker.release(staging_dir / f"batch_no={refresh_no}", str(refresh_no))
            database.append(
                empty_warehouse._replace(
                    **{
                        name: df.filter(f"batch_no = {refresh_no}")
                        for name, df in tables.items()
                    }
                )
            )
        dashboard = stack_live_dashboard(
            refresh_live_dashboard(spark, workspace.topics, database, workspace.output)
        )
        return dashboard.selectExpr(
            f"{refresh_no} AS refresh_no", "report", "group_key", "n", AMOUNT
        )

    def run_refreshes(database: Database) -> DataFrame:
        database.create()
        return reduce(
            DataFrame.union,
            (
                load_and_refresh(database, refresh_no)
                for refresh_no in range(DELIVERIES + 1)
            ),
        )

    return with_database(spark, url, run_refreshes)


def _with_delivery_sql(table: str, order: str) -> str:
    row_index = f"row_number() OVER (ORDER BY {order}) - 1"
    return f"(SELECT *, {DELIVERIES} * ({row_index}) // count(*) OVER () AS delivery FROM {table})"


_DELIVERED_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {sql.storable_rows(_with_delivery_sql(f'wh_{name}', PRIMARY_KEYS[name]))} WHERE delivery <= refresh_no)"
    for name in COUNTED
)

FOLLOW_LIVE_DASHBOARD_SQL = f"""
WITH refreshes AS (SELECT CAST(unnest(range({DELIVERIES + 1})) AS INTEGER) AS refresh_no)
SELECT refresh_no, topic AS report, group_key, sales_count AS n,
       if(topic = 'customer_insights', average_purchase_amount, total_sales_amount) AS amount
FROM ({UNPACK_REPORT_SQL}) JOIN {_with_delivery_sql("report_messages", "seq")} USING (seq, topic)
JOIN refreshes ON delivery <= refresh_no
QUALIFY row_number() OVER (PARTITION BY refresh_no, topic, group_key ORDER BY seq DESC, item_no DESC) = 1
UNION ALL
SELECT refresh_no, 'table_counts', unnest({list(COUNTED)}), unnest([{_DELIVERED_COUNTS}]), NULL FROM refreshes"""


def files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse pipeline on the export files and return sales counts by category, location and card company."""
    workspace = create_workspace(spark)
    tables = run_warehouse_path(
        spark, create_export_inbox(spark, data_dir, workspace), workspace
    )
    del tables["customer_insights"]
    return stack_dashboard(tables).select("report", "group_key", "total_sales")


FILES_TO_DASHBOARD_SQL = f"""
WITH {sql.loaded_sales_cte(sql.accepted(sql.FILE_SALES))},
labels AS (
    SELECT unnest(['sales_by_category', 'sales_by_state', 'sales_by_city', 'cc_usage_report']) AS report,
           unnest([product.category, customer.state, customer.city, customer.credit_card_company]) AS group_key
    FROM loaded sale
    JOIN loaded product ON product.seq = sale.first_product
    JOIN loaded customer ON customer.seq = sale.first_customer)
SELECT report, group_key, count(*) AS total_sales FROM labels GROUP BY ALL
UNION ALL SELECT 'totals', NULL, count(*) FROM loaded"""


def files_to_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export files in batches through the report pipeline and return the six current reports."""
    workspace = create_workspace(spark)
    staging_dir = workspace.root / "waiting"
    inbox = workspace.root / "inbox"
    files = assign_approx_batches(
        read_table(spark, data_dir, "sale_files"), REPLAY_BATCHES, "file_id"
    )
    restore_export_files(files, staging_dir, split_by="batch_no")
    Replay(staging_dir, lambda batch_dir, label: batch_dir.move_to(inbox / label)).play(
        *start_report_path(spark, inbox, workspace)
    )
    return current_reports(spark, workspace.topics, AMOUNT)


FILES_TO_LIVE_REPORTS_SQL = f"SELECT report, group_key, sales_count, {AMOUNT} FROM {sql.combined_reports_sql(sql.FILE_SALES)}"


def _read_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_sales(read_warehouse_tables(spark, data_dir))
