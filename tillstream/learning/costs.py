"""Cost price imputation for sales with a missing or invalid cost.

Each estimate uses the most specific data available: the latest cost of the same product at the same price,
falling back to the geometric mean cost-to-price ratio of the product, then its category, then all sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.learning.evaluation import Evaluation
from tillstream.learning.splits import holdout_condition
from tillstream.operators.reports import cast_prices
from tillstream.plans.concurrent import run_concurrently
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import TableProfile, skew_join


def fit_cost_model(training: DataFrame) -> DataFrame:
    """Aggregate cost statistics by product, category and price. Sale and cost prices must both be positive."""
    return training.groupBy("product_name", "category", "sale_price").agg(
        F.expr("max_by(CAST(cost_price AS double), seq) AS newest_cost"),
        F.expr("max(seq) AS seq"),
        F.expr("sum(ln(cost_price) - ln(sale_price)) AS log_ratios"),
        F.expr("count(*) AS sales"),
    )


def estimate_costs(sales: DataFrame, cost_model: DataFrame) -> DataFrame:
    """Add ``estimated_cost`` to sales with a decimal ``sale_price``, without using their actual cost."""
    ratio = "exp(try_divide(sum(log_ratios), sum(sales)))"
    aggregates_by_keys = {
        ("product_name", "sale_price"): "max_by(newest_cost, seq) AS known_cost",
        ("product_name",): f"{ratio} AS product_ratio",
        ("category",): f"{ratio} AS category_ratio",
    }
    enriched = sales.withColumn("overall_ratio", cost_model.selectExpr(ratio).scalar())
    profile = TableProfile(sales)
    for join_keys, aggregate in aggregates_by_keys.items():
        lookup = cost_model.groupBy(*join_keys).agg(F.expr(aggregate))
        enriched = skew_join(
            enriched, lookup, join_keys, "left", spread_by="seq", profile=profile
        )
    estimate = "coalesce(known_cost, coalesce(product_ratio, category_ratio, overall_ratio) * sale_price)"
    return enriched.selectExpr(*sales.columns, f"{estimate} AS estimated_cost")


def evaluate_costs(sales: DataFrame) -> Evaluation:
    """Train on the oldest 80% of sales with a cost, then estimate the newest 20% and all sales without a cost.

    The baseline multiplies each price by the median cost-to-price ratio of the training set.
    """
    priced_sales = cast_prices(
        sales.select("seq", "product_name", "category", "sale_price", "cost_price")
    )
    priced_sales = materialize(priced_sales, "priced-sales").filter("sale_price > 0")
    has_cost = F.col("cost_price") > 0
    is_holdout = holdout_condition(priced_sales.filter(has_cost), "seq")
    training = priced_sales.filter(has_cost & ~is_holdout)
    to_predict = priced_sales.filter(has_cost & is_holdout | F.isnull("cost_price"))

    def predict() -> DataFrame:
        estimates = estimate_costs(
            to_predict, materialize(fit_cost_model(training), "cost-model")
        )
        return materialize(
            estimates.select("seq", "sale_price", "cost_price", "estimated_cost"),
            "costs",
        )

    median_ratio = training.selectExpr(
        "percentile_approx(CAST(cost_price AS double) / sale_price, 0.5)"
    )
    predictions, (ratio,) = run_concurrently(
        sales.sparkSession, predict, median_ratio.first
    )
    errors = [
        F.percentile_approx(F.abs(estimate / F.col("cost_price") - 1), 0.5)
        for estimate in (
            F.col("estimated_cost"),
            F.col("sale_price") * F.lit(ratio).cast("double"),
        )
    ]
    return Evaluation(
        predictions,
        "median relative error",
        *predictions.agg(*errors, F.count("cost_price")).first(),
    )
