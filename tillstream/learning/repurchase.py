"""Prediction of the probability that a customer buys again within a given horizon.

Each customer has a constant purchase rate and may churn permanently after any purchase day. Purchase rates are gamma
distributed and churn probabilities beta distributed (the modified BG/NBD model; Batislam, Denizel and Filiztekin,
2007). The four parameters are fitted on the full history. Rates are per day, so the model applies to a history and
a horizon of any length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.customers import HAS_EMAIL
from tillstream.functions.dates import utc_day
from tillstream.learning.evaluation import Evaluation
from tillstream.plans.concurrent import run_concurrently
from tillstream.plans.scratch import cached, materialize
from tillstream.plans.windows import running_sum, sliced_window

HISTORY_FEATURES = ("return_days", "recency_days", "age_days")

# For fitting, customers are averaged in log-scale bins, with this many bins per doubling of a feature. Only the
# bins are collected to the driver, and ten years of history produce fewer than 30,000.
BINS_PER_DOUBLING = 4


@dataclass(frozen=True)
class RepurchaseModel:
    """Daily purchase rates follow Gamma(``visits``, ``days``), and churn probabilities Beta(``leaves``, ``stays``)."""

    visits: float
    days: float
    leaves: float
    stays: float

    @classmethod
    def fit(cls, customers: DataFrame) -> RepurchaseModel:
        """Fit MAP estimates on the output of ``customers_as_of``. A weak prior keeps them finite on small samples."""
        bins = (
            F.expr(f"floor({BINS_PER_DOUBLING} * log2({name} + 1))")
            for name in HISTORY_FEATURES
        )
        binned = customers.groupBy(*bins).agg(
            F.count("*"), *map(F.avg, HISTORY_FEATURES)
        )
        counts, *features = (
            np.array(
                sorted(row[len(HISTORY_FEATURES) :] for row in binned.collect()), float
            )
            .reshape(-1, 4)
            .T
        )

        def log_posterior(log_params: np.ndarray) -> float:
            return (
                counts @ cls(*np.exp(log_params))._log_likelihoods(*features)
                - log_params @ log_params / 18
            )

        # Compass search in log space, along each parameter and along each distribution's pair of parameters.
        directions = np.vstack([np.eye(4), np.eye(2).repeat(2, axis=1)])
        log_params, step = np.zeros(4), 1.0
        while step > 0.005:
            best = max(
                [
                    log_params,
                    *(log_params + step * directions),
                    *(log_params - step * directions),
                ],
                key=log_posterior,
            )
            log_params, step = best, step / 2 if best is log_params else step
        return cls(*np.exp(log_params).tolist())

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add the ``probability`` of being active and buying within the horizon to the ``customers_as_of`` output."""
        shape = f"{self.visits!r}d + return_days"
        exposure = f"({self.days!r}d + age_days - 1)"
        inactivity_factor = (
            f"pow({exposure} / ({exposure} - recency_days + 1), {shape})"
        )
        churn_odds = (
            f"{self.leaves!r}d / ({self.stays!r}d + return_days) * {inactivity_factor}"
        )
        purchase_probability = (
            f"1 - pow({exposure} / ({exposure} + horizon_days), {shape})"
        )
        return customers.selectExpr(
            "*", f"({purchase_probability}) / (1 + {churn_odds}) AS probability"
        )

    def _log_likelihoods(
        self, frequency: np.ndarray, recency: np.ndarray, age: np.ndarray
    ) -> np.ndarray:
        def log_rising_factorial(start: float, steps: np.ndarray) -> np.ndarray:
            return np.fromiter(map(math.lgamma, start + steps), float) - math.lgamma(
                start
            )

        shape = self.visits + frequency
        log_active = -shape * np.log(self.days + age - 1)
        log_churned = np.log(self.leaves / (self.stays + frequency)) - shape * np.log(
            self.days + age - recency
        )
        purchase_term = log_rising_factorial(
            self.visits, frequency
        ) + self.visits * math.log(self.days)
        retention_term = log_rising_factorial(
            self.stays, frequency + 1
        ) - log_rising_factorial(self.leaves + self.stays, frequency + 1)
        return purchase_term + retention_term + np.logaddexp(log_active, log_churned)


def daily_customer_sales(sales: DataFrame) -> DataFrame:
    """Count sales per email and UTC ``day`` (days since the Unix epoch)."""
    return sales.groupBy("email", F.unix_date(utc_day("sent_at")).alias("day")).count()


def customers_as_of(
    daily_sales: DataFrame, cutoff_day: int, horizon_days: int
) -> DataFrame:
    """Build customer features from sales before ``cutoff_day``, with a ``bought_again`` label for the horizon."""
    before_cutoff = f"FILTER (WHERE day < {cutoff_day})"
    aggregates = (
        f"sum(count) {before_cutoff} AS purchases_before",
        f"{cutoff_day} - max(day) {before_cutoff} AS recency_days",
        f"{cutoff_day} - min(day) AS age_days",
        f"count(*) {before_cutoff} - 1 AS return_days",
        f"{horizon_days} AS horizon_days",
        f"max(day) >= {cutoff_day} AS bought_again",
    )
    eligible_sales = daily_sales.filter(
        f"{HAS_EMAIL} AND day < {cutoff_day + horizon_days}"
    )
    return (
        eligible_sales.groupBy("email")
        .agg(*map(F.expr, aggregates))
        .filter("purchases_before > 0")
    )


def compute_roc_auc(df: DataFrame, score: str, label: str) -> float | None:
    """Compute the exact ROC AUC from two SQL expressions, counting ties as half. Return None for a single class."""
    counts_by_score = df.groupBy(F.expr(f"{score} AS score")).agg(
        F.expr(f"count_if({label}) AS yes"), F.expr(f"count_if(NOT {label}) AS no")
    )
    with cached(counts_by_score):
        ranked = sliced_window(
            counts_by_score, order=["score"], beaten=running_sum("no")
        )
        return ranked.selectExpr(
            "try_divide(sum(yes * (beaten - no / 2)), 1d * sum(yes) * sum(no))"
        ).first()[0]


def evaluate_repurchase(sales: DataFrame, horizon_days: int = 30) -> Evaluation:
    """Backtest on the last ``horizon_days``. The baseline ranks customers by recency."""
    daily_sales = materialize(daily_customer_sales(sales), "customer-days")
    cutoff_day = (daily_sales.selectExpr("max(day)").first()[0] or 0) - horizon_days + 1
    customers = customers_as_of(daily_sales, cutoff_day, horizon_days)
    predictions = RepurchaseModel.fit(customers).predict(customers)
    predictions = materialize(
        predictions.select(
            "email", "purchases_before", "recency_days", "bought_again", "probability"
        ),
        "repurchase",
    )
    scores = run_concurrently(
        sales.sparkSession,
        lambda: compute_roc_auc(predictions, "probability", "bought_again"),
        lambda: compute_roc_auc(predictions, "-recency_days", "bought_again"),
        predictions.count,
    )
    return Evaluation(predictions, "area under the ROC curve", *scores)
