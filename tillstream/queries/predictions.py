"""Machine learning queries. Each evaluation logs the model's holdout score alongside its baseline's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics.customers import customer_activity
from tillstream.learning.categories import evaluate_categories
from tillstream.learning.costs import evaluate_costs
from tillstream.learning.evaluation import Evaluation
from tillstream.learning.forecast import evaluate_forecast
from tillstream.learning.recommendations import evaluate_recommendations
from tillstream.learning.repurchase import evaluate_repurchase
from tillstream.learning.segments import SegmentModel
from tillstream.queries.inputs import create_workspace
from tillstream.sources.datasets import read_table


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments and save the model for assigning new customers."""
    activity = customer_activity(read_table(spark, data_dir, "sale_events"))
    model = SegmentModel.fit(activity)
    model.save(spark, create_workspace(spark).output)
    return model.assign(activity).selectExpr(
        "email", "purchases", "CAST(spend AS double)", "recency_days", "segment"
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five new product recommendations per customer, alongside the product held out from training."""
    return _report_evaluation(
        evaluate_recommendations(read_table(spark, data_dir, "wh_sales"))
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names for the test set and for uncategorized products."""
    return _report_evaluation(
        evaluate_categories(read_table(spark, data_dir, "sale_events"))
    )


def estimate_cost_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cost prices for the test set and for sales with a missing or unparseable cost price."""
    return _report_evaluation(
        evaluate_costs(read_table(spark, data_dir, "sale_events"))
    )


def predict_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's repurchase probability for the last 30 days, using only earlier data."""
    return _report_evaluation(
        evaluate_repurchase(read_table(spark, data_dir, "sale_events"))
    )


def forecast_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales per category for the last two weeks, using only earlier data."""
    return _report_evaluation(
        evaluate_forecast(read_table(spark, data_dir, "sale_events"))
    )


def _report_evaluation(evaluation: Evaluation) -> DataFrame:
    evaluation.report(create_workspace(evaluation.predictions.sparkSession).output)
    return evaluation.predictions
