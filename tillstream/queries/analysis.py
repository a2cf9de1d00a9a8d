"""Revenue, customer and market basket analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import (
    baskets,
    customers,
    identities,
    product_graph,
    revenue,
    sketches,
)
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import create_workspace
from tillstream.sources.datasets import read_table
from tillstream.sources.store import overwrite_tables


def geo_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, distinct buyers, revenue and profit by state, city and zip code, with a grand total."""
    return revenue.geo_rollup(read_table(spark, data_dir, "sale_events"))


GEO_SALES_ROLLUP_SQL = f"""
SELECT ['zip', 'city', 'state', 'all'][1 + grouping(state) + grouping(city) + grouping(zipcode)] AS level,
       state, city, zipcode, count(*) AS number_of_sales, count(DISTINCT nullif(email, '')) AS buyers,
       CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM {sql.PRICED_EVENTS} GROUP BY ROLLUP (state, city, zipcode) HAVING count(*) > 0"""


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable products in each category."""
    return revenue.top_products(read_table(spark, data_dir, "sale_events"))


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY sum(profit) DESC, product_name) AS INTEGER) AS place,
       product_name, count(*) AS number_of_sales, CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount,
       CAST(sum(profit) AS DOUBLE) AS total_profit
FROM {sql.PRICED_EVENTS} WHERE product_name IS NOT NULL AND profit IS NOT NULL
GROUP BY category, product_name QUALIFY place <= 10"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign each an ABC class."""
    return revenue.classify_revenue_abc(read_table(spark, data_dir, "sale_events"))


PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH products AS (
    SELECT product_name, sum(sale_price) AS amount FROM {sql.PRICED_EVENTS}
    WHERE product_name IS NOT NULL GROUP BY ALL HAVING amount > 0),
ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(amount) OVER ranking AS reached, sum(amount) OVER () AS total
    FROM products WINDOW ranking AS (ORDER BY amount DESC, product_name))
SELECT product_name, place, CAST(amount AS DOUBLE) AS revenue,
       CAST(reached AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN 100 * (reached - amount) < 80 * total THEN 'A' WHEN 100 * (reached - amount) < 95 * total THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with its seven-day moving average, seven-day lag and running total."""
    return revenue.daily_trend(read_table(spark, data_dir, "sale_events"))


DAILY_SALES_TREND_SQL = f"""
WITH days AS (
    SELECT category, {sql.UTC_DAY} AS sale_day, count(*) AS number_of_sales, coalesce(sum(sale_price), 0) AS revenue
    FROM {sql.PRICED_EVENTS} GROUP BY ALL)
SELECT day.category, day.sale_day, day.number_of_sales, CAST(day.revenue AS DOUBLE) AS amount,
       CAST(sum(if(past.sale_day > day.sale_day - 7, past.revenue, 0)) AS DOUBLE) / 7 AS amount_7d_avg,
       CAST(sum(if(past.sale_day = day.sale_day - 7, past.revenue, 0)) AS DOUBLE) AS amount_week_before,
       CAST(sum(past.revenue) AS DOUBLE) AS amount_to_date
FROM days day JOIN days past ON past.category IS NOT DISTINCT FROM day.category AND past.sale_day <= day.sale_day
GROUP BY ALL"""


def expired_card_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales with an expired card or an unparseable expiry date by card company."""
    return revenue.expired_card_sales(read_table(spark, data_dir, "sale_events"))


EXPIRED_CARD_SALES_SQL = f"""
WITH sales AS (
    SELECT *, CASE WHEN regexp_full_match(credit_card_expiration_date, '(0[1-9]|1[0-2])/[0-9][0-9]')
                   THEN strftime({sql.UTC_TIME}, '%Y%m')
                        > '20' || right(credit_card_expiration_date, 2) || left(credit_card_expiration_date, 2)
              END AS expired
    FROM {sql.PRICED_EVENTS})
SELECT credit_card_company, count(*) AS number_of_transactions, count(*) - count(expired) AS unreadable_expiry,
       count(*) FILTER (expired) AS expired_sales,
       CAST(coalesce(sum(sale_price) FILTER (expired), 0) AS DOUBLE) AS expired_amount
FROM sales GROUP BY ALL"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, "sale_events"))


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH customers AS (
    SELECT email, CAST((SELECT max({sql.UTC_DAY}) FROM sale_events) - max({sql.UTC_DAY}) AS INTEGER) AS recency_days,
           count(*) AS purchases, coalesce(sum(sale_price), 0) AS amount
    FROM {sql.PRICED_EVENTS} WHERE email != '' GROUP BY email)
SELECT email, recency_days, purchases, CAST(amount AS DOUBLE) AS spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM customers"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(read_table(spark, data_dir, "sale_events"))


COHORT_RETENTION_SQL = f"""
WITH sales AS (
    SELECT *, min(month) OVER (PARTITION BY email) AS cohort_month
    FROM (SELECT email, CAST(date_trunc('month', {sql.UTC_DAY}) AS DATE) AS month FROM sale_events WHERE email != '')),
cohorts AS (SELECT cohort_month, count(DISTINCT email) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT email) AS active_customers, count(*) AS number_of_sales,
       count(DISTINCT email) / cohort_size AS retention
FROM sales JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emails that are transitively linked by shared cards into households."""
    return identities.resolve_email_identities(
        read_table(spark, data_dir, "sale_events")
    )


_PRODUCT_PAIRS = """
WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM wh_sales
          WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both,
           a.buyers AS customers_a, b.buyers AS customers_b
    FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL)"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share at least three buyers, with their lift."""
    return baskets.bought_together(read_table(spark, data_dir, "wh_sales"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{_PRODUCT_PAIRS}
SELECT *, customers_both * (SELECT count(DISTINCT customer_id) FROM purchases) / (customers_a * customers_b) AS lift
FROM pairs WHERE customers_both >= 3"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product pairs with at least five buyers each and a buyer Jaccard similarity of at least 0.2."""
    return baskets.similar_products(read_table(spark, data_dir, "wh_sales"))


SIMILAR_PRODUCTS_SQL = f"""{_PRODUCT_PAIRS}
SELECT product_a, product_b, customers_both, customers_both / (customers_a + customers_b - customers_both) AS similarity
FROM pairs WHERE least(customers_a, customers_b) >= 5 AND 6 * customers_both >= customers_a + customers_b"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent category itemsets with a support of at least 5% and at least ten customers."""
    return baskets.frequent_category_sets(read_table(spark, data_dir, "sale_events"))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the graph of customers' consecutive purchases."""
    return product_graph.product_rank(read_table(spark, data_dir, "wh_sales"))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities in the co-purchase graph."""
    return product_graph.product_communities(read_table(spark, data_dir, "wh_sales"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches per category and merge them to estimate monthly and all-time distinct buyers."""
    daily_sketches = sketches.daily_buyer_sketches(
        read_table(spark, data_dir, "sale_events")
    )
    return sketches.buyers_by_period(
        overwrite_tables(
            {"daily_buyers": daily_sketches}, create_workspace(spark).output
        )["daily_buyers"]
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale prices per category."""
    return sketches.price_quantiles(read_table(spark, data_dir, "sale_events"))
