"""Recency, frequency and monetary (RFM) scores and cohort retention. Customers are identified by non-empty email."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import utc_day, utc_month
from tillstream.operators.reports import cast_prices
from tillstream.plans.concurrent import run_concurrently
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import TableProfile
from tillstream.plans.windows import values_at

HAS_EMAIL = "email != ''"


def customer_activity(sales: DataFrame) -> DataFrame:
    """Return each customer's ``recency_days`` (as of the latest sale overall), ``purchases`` and exact ``spend``."""
    per_email = (
        cast_prices(sales, ["sale_price"])
        .withColumn("day", utc_day("sent_at"))
        .groupBy("email")
        .agg(
            *map(
                F.expr,
                (
                    "max(day) AS day",
                    "count(*) AS purchases",
                    "coalesce(sum(sale_price), 0) AS spend",
                ),
            )
        )
    )
    activity = materialize(per_email, "customer-activity")
    last_day = F.lit(activity.selectExpr("max(day)").first()[0]).cast("date")
    recency = F.datediff(last_day, "day").alias("recency_days")
    return activity.filter(HAS_EMAIL).select("email", recency, "purchases", "spend")


def compute_rfm_scores(sales: DataFrame, levels: int = 5) -> DataFrame:
    """Score each customer from 1 to ``levels`` on recency, frequency and spend, by the fraction who rank lower.

    A score increases by one for each exact quantile threshold the value strictly exceeds. Comparing against these
    thresholds avoids ranking all customers three times and joining the ranks back.
    """
    activity = customer_activity(sales).withColumn("freshness", F.expr("-recency_days"))
    profile = TableProfile(activity)
    ranks = [
        -(-level * profile.count // levels) - 1
        for level in range(1, levels)
        if profile.count
    ]
    metrics = {
        "recency_score": "freshness",
        "frequency_score": "purchases",
        "spend_score": "spend",
    }
    quantile_jobs = (
        partial(values_at, activity, metric, ranks, profile)
        for metric in metrics.values()
    )
    scores = {
        score_name: sum(
            (
                (F.col(metric) > F.lit(threshold)).cast("int")
                for threshold in thresholds
            ),
            F.lit(1),
        )
        for (score_name, metric), thresholds in zip(
            metrics.items(), run_concurrently(sales.sparkSession, *quantile_jobs)
        )
    }
    return activity.withColumns(
        {**scores, "spend": F.col("spend").cast("double")}
    ).drop("freshness")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly active customers, sales counts and retention for each cohort, defined by first purchase month."""
    customer_months = (
        sales.filter(HAS_EMAIL)
        .groupBy("email", utc_month("sent_at").alias("month"))
        .count()
    )
    cohort_activity = (
        customer_months.selectExpr(
            "*", "min(month) OVER (PARTITION BY email) AS cohort_month"
        )
        .groupBy(
            "cohort_month",
            F.expr("CAST(months_between(month, cohort_month) AS int) AS months_since"),
        )
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr("sum(count) AS number_of_sales"),
        )
    )
    return cohort_activity.selectExpr(
        "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    ).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "number_of_sales",
        "active_customers / cohort_size AS retention",
    )
