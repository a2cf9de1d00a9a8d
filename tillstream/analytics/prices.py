"""Analysis of actual sale prices and how they differ from the first-seen values stored in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import money, money_sum
from tillstream.operators.dimensions import price_list
from tillstream.operators.reports import cast_prices
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import TableProfile, skew_join
from tillstream.plans.windows import (
    following,
    group_sum,
    previous,
    row_number,
    running_sum,
    sliced_window,
)


def reconcile_paths(sales: DataFrame) -> DataFrame:
    """Compare sales and revenue per category using each sale's own values versus its product's first-seen values."""
    per_product_category = (
        cast_prices(sales, ["sale_price"])
        .groupBy("product_name", "category")
        .agg(
            F.expr("count(*) AS sales"),
            F.expr("sum(sale_price) AS amount"),
            F.expr("min(seq) AS first_seq"),
            F.expr("min_by(sale_price, seq) AS first_price"),
        )
    )
    first_seen_window = "OVER (PARTITION BY product_name ORDER BY first_seq)"
    stored_amount = (
        f"first(first_price) {first_seen_window} * CAST(sales AS decimal(18))"
    )
    with_stored_values = per_product_category.selectExpr(
        "*",
        f"if(product_name IS NULL, category, first(category) {first_seen_window}) AS stored_category",
        f"if(product_name IS NULL, amount, {stored_amount}) AS stored_amount",
    )
    unpivoted = with_stored_values.selectExpr(
        """stack(2, category, sales, 0L, coalesce(amount, 0), NULL,
                    stored_category, 0L, sales, NULL, coalesce(stored_amount, 0))
           AS (category, stream_sales, warehouse_sales, own, stored)"""
    )
    return unpivoted.groupBy("category").agg(
        F.expr("sum(stream_sales) AS stream_sales"),
        F.expr("sum(warehouse_sales) AS warehouse_sales"),
        money_sum("own", "stream_amount", or_zero=True),
        money_sum("stored", "warehouse_amount", or_zero=True),
        money_sum("coalesce(own, -stored)", "amount_gap"),
    )


def stored_price_drift(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return products sold at prices other than their stored price, with the resulting revenue discrepancy."""
    per_price = (
        _priced_sales(sales)
        .groupBy("product_name", "sale_price")
        .agg(F.expr("count(*) AS sales"), F.expr("max(seq) AS last_seq"))
    )
    stored_prices = price_list(products).filter("stored_price IS NOT NULL")
    return (
        skew_join(
            per_price,
            stored_prices,
            ["product_name"],
            spread_by="sale_price",
            profile=TableProfile(sales),
        )
        .groupBy("product_id", "stored_price")
        .agg(
            F.expr("max_by(sale_price, last_seq) AS latest_price"),
            F.expr("sum(sales) AS priced_sales"),
            F.expr("sum(if(sale_price = stored_price, 0, sales)) AS other_price_sales"),
            money_sum(
                "(sale_price - stored_price) * CAST(sales AS decimal(18))",
                "revenue_gap",
            ),
        )
        .filter("other_price_sales > 0")
    )


def price_history(sales: DataFrame) -> DataFrame:
    """Return each product's runs of consecutive sales at the same price as contiguous ``seq`` ranges."""
    window_args = {
        "by": ["product_name"],
        "order": ["seq"],
        "profile": TableProfile(sales),
    }
    numbered_sales = sliced_window(
        _priced_sales(sales),
        **window_args,
        before=previous("sale_price"),
        place=row_number(),
        sales=group_sum("1L"),
    )
    price_changes = materialize(
        numbered_sales.filter("NOT sale_price <=> before").drop("before"),
        "price-changes",
    )
    versions = sliced_window(
        price_changes,
        **window_args,
        version=row_number(),
        to_seq=following("seq"),
        to_place=following("place"),
    )
    run_length = "coalesce(to_place, sales + 1) - place AS number_of_sales"
    return versions.selectExpr(
        "product_name", "version", "sale_price", "seq AS from_seq", "to_seq", run_length
    )


def price_outliers(sales: DataFrame, factor: int = 3, min_sales: int = 5) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median positive price.

    The median is exact. It is computed from counts per distinct price, which avoids sorting individual sales.
    """
    product_sales = cast_prices(sales, ["sale_price"]).filter(
        "product_name IS NOT NULL"
    )
    per_price = materialize(
        product_sales.groupBy("product_name", "sale_price").count(), "price-counts"
    )
    cumulative_counts = sliced_window(
        per_price.filter("sale_price > 0"),
        by=["product_name"],
        order=["sale_price"],
        reached=running_sum("count"),
        total=group_sum("count"),
    )
    is_median = f"total >= {min_sales} AND 2 * reached >= total AND 2 * (reached - count) < total"
    median_prices = cumulative_counts.filter(is_median).selectExpr(
        "product_name", "sale_price AS usual_price"
    )
    direction = f"""CASE WHEN sale_price > {factor} * usual_price THEN 'high'
        WHEN {factor} * sale_price < usual_price THEN 'low' END AS direction"""
    return (
        skew_join(
            product_sales,
            median_prices,
            ["product_name"],
            spread_by="seq",
            profile=TableProfile(sales),
        )
        .selectExpr("seq", "product_name", "sale_price", "usual_price", direction)
        .filter("direction IS NOT NULL")
    )


def _priced_sales(sales: DataFrame) -> DataFrame:
    parsed = sales.select(
        "seq", "product_name", money("sale_price").alias("sale_price")
    )
    return parsed.filter("product_name IS NOT NULL AND sale_price IS NOT NULL")
