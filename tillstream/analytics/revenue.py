"""Revenue by location, product, day and card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import utc_day, utc_month
from tillstream.functions.numbers import money_sum
from tillstream.operators.reports import cast_prices, with_profit
from tillstream.plans.scratch import materialize
from tillstream.plans.windows import (
    group_sum,
    row_number,
    running_sum,
    sliced_window,
    top_n_per_group,
)


def geo_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales, exact distinct buyers, revenue and profit at the all, state, city and zip levels.

    Sales are pre-aggregated by buyer and address. Each buyer is counted only at their first address in each group,
    which makes buyer counts additive and avoids shuffling emails once per level. Regardless of purchase volume, an
    email's window partition has no more rows than the zip level of the result.
    """
    geo_columns = ["state", "city", "zipcode"]
    aggregations = [
        F.expr(f"sum({column}) AS {column}")
        for column in ("sales", "sale_price", "profit")
    ]
    per_address = (
        with_profit(sales)
        .withColumn("sales", F.lit(1))
        .groupBy("email", *geo_columns)
        .agg(*aggregations)
    )
    # Sales without an email add no buyers, so partition them by location to avoid skewing a single task.
    buyer_window = "OVER (PARTITION BY email, if(email != '', 0, hash(state, city, zipcode)) ORDER BY state, city)"
    flagged = per_address.selectExpr(
        "*",
        *(
            f"{column} IS DISTINCT FROM lag({column}) {buyer_window} AS new_{column}"
            for column in ("email", "state", "city")
        ),
    )
    level = "CASE grouping_id() WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END"
    is_first = f"""CASE {level} WHEN 'all' THEN new_email WHEN 'state' THEN new_email OR new_state
                   WHEN 'city' THEN new_email OR new_state OR new_city ELSE true END"""
    totals = flagged.rollup(*geo_columns).agg(
        F.expr(f"{level} AS level"),
        F.expr("sum(sales) AS number_of_sales"),
        F.expr(f"count_if(email != '' AND {is_first}) AS buyers"),
        money_sum("sale_price", "total_sales_amount"),
        money_sum("profit", "total_profit"),
    )
    return totals.select(
        "level",
        *geo_columns,
        "number_of_sales",
        "buyers",
        "total_sales_amount",
        "total_profit",
    )


def top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most profitable products in each category, using only sales that have both prices."""
    products = (
        with_profit(sales)
        .filter("product_name IS NOT NULL")
        .groupBy("category", "product_name")
        .agg(
            F.expr("count(profit) AS number_of_sales"),
            money_sum("if(profit IS NULL, NULL, sale_price)", "total_sales_amount"),
            F.expr("sum(profit) AS profit"),
        )
        .filter("number_of_sales > 0")
    )
    return top_n_per_group(
        products, by=["category"], order=["profit DESC", "product_name"], count=top_n
    ).selectExpr(
        "category",
        "place",
        "product_name",
        "number_of_sales",
        "total_sales_amount",
        "CAST(profit AS double) AS total_profit",
    )


def classify_revenue_abc(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign class A, B or C by the cumulative share of higher-ranked ones."""
    revenues = (
        cast_prices(sales, ["sale_price"])
        .filter("product_name IS NOT NULL")
        .groupBy("product_name")
        .agg(F.expr("sum(sale_price) AS amount"))
        .filter("amount > 0")
    )
    ranked = sliced_window(
        materialize(revenues, "revenues"),
        order=["-amount", "product_name"],
        place=row_number(),
        reached=running_sum("amount"),
        total=group_sum("amount"),
    )
    return ranked.selectExpr(
        "product_name",
        "place",
        "CAST(amount AS double) AS revenue",
        "CAST(reached AS double) / CAST(total AS double) AS cumulative_share",
        f"""CASE WHEN (reached - amount) * 100 < total * {a_percent} THEN 'A'
                 WHEN (reached - amount) * 100 < total * {b_percent} THEN 'B' ELSE 'C' END AS revenue_class""",
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    """Return daily revenue per category with its seven-day moving average, value a week earlier and running total."""
    daily_totals = (
        cast_prices(sales, ["sale_price"])
        .groupBy("category", utc_day("sent_at").alias("sale_day"))
        .agg(
            F.expr("count(*) AS number_of_sales"), F.expr("sum(sale_price) AS revenue")
        )
    )

    def window_revenue_sql(frame_start: str, frame_end: str = "CURRENT ROW") -> str:
        window_spec = f"PARTITION BY category ORDER BY sale_day RANGE BETWEEN {frame_start} AND {frame_end}"
        return f"CAST(coalesce(sum(revenue) OVER ({window_spec}), 0) AS double)"

    return daily_totals.selectExpr(
        "category",
        "sale_day",
        "number_of_sales",
        f"{window_revenue_sql('CURRENT ROW')} AS amount",
        f"{window_revenue_sql('6 PRECEDING')} / 7 AS amount_7d_avg",
        f"{window_revenue_sql('7 PRECEDING', '7 PRECEDING')} AS amount_week_before",
        f"{window_revenue_sql('UNBOUNDED PRECEDING')} AS amount_to_date",
    )


def expired_card_sales(sales: DataFrame) -> DataFrame:
    """Summarize, per card company, sales made after the card's expiry month and those whose expiry is not MM/YY."""
    expiry_column = "credit_card_expiration_date"
    expiry_month = F.expr(
        rf"""CASE WHEN {expiry_column} RLIKE r'^(0[1-9]|1[0-2])/\d\d\z'
             THEN make_date(2000 + CAST(right({expiry_column}, 2) AS int), CAST(left({expiry_column}, 2) AS int), 1) END"""
    )
    return (
        cast_prices(sales, ["sale_price"])
        .withColumn("expired", utc_month("sent_at") > expiry_month)
        .groupBy("credit_card_company")
        .agg(
            F.expr("count(*) AS number_of_transactions"),
            F.expr("count_if(expired IS NULL) AS unreadable_expiry"),
            F.expr("count_if(expired) AS expired_sales"),
            money_sum("if(expired, sale_price, NULL)", "expired_amount", or_zero=True),
        )
    )
