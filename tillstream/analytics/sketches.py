"""Approximate aggregations using mergeable sketches, for when exact results would require shuffling every sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.customers import HAS_EMAIL
from tillstream.functions.dates import utc_day
from tillstream.operators.reports import cast_prices

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
LOG_REGISTERS = 14


def daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Count the sales that have an email and build a HyperLogLog sketch of those emails, per category and UTC day."""
    return (
        sales.filter(HAS_EMAIL)
        .groupBy("category", utc_day("sent_at").alias("sale_day"))
        .agg(
            F.expr("count(*) AS number_of_sales"),
            F.hll_sketch_agg("email", LOG_REGISTERS).alias("buyers"),
        )
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers per category, for each month and overall (``all``)."""
    total_sales = F.expr("sum(number_of_sales) AS number_of_sales")
    month = F.expr(
        "format_string('%04d-%02d', year(sale_day), month(sale_day)) AS month"
    )
    return (
        sketches.groupBy("category", month)
        .agg(total_sales, F.expr("hll_union_agg(buyers) AS buyers"))
        .selectExpr("*", "explode(array(month, 'all')) AS period")
        .groupBy("category", "period")
        .agg(
            total_sales, F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS buyers")
        )
    )


def price_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 price per category, with a relative rank error of at most 1 / ``accuracy``."""
    quantiles = f"percentile_approx(CAST(sale_price AS double), array(0.5, 0.9, 0.99), {accuracy}) AS prices"
    return (
        cast_prices(sales, ["sale_price"])
        .groupBy("category")
        .agg(F.expr("count(sale_price) AS priced_sales"), F.expr(quantiles))
        .filter("priced_sales > 0")
        .selectExpr(
            "category",
            "priced_sales",
            "prices[0] AS p50",
            "prices[1] AS p90",
            "prices[2] AS p99",
        )
    )
