"""Forecasts of daily sales counts per category.

Daily counts for a single category are noisy, but all categories share a trend and weekly seasonality. These are
fitted once on the daily totals, and the forecast is allocated by each category's share. Category-specific weekday
effects are shrunk towards the overall pattern when the category has few sales.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import utc_day
from tillstream.learning.evaluation import Evaluation
from tillstream.plans.scratch import materialize

# All history is used, with exponential decay. These half-lives apply to the trend and category shares respectively.
TREND_HALF_LIFE_DAYS = 182
HALF_LIFE_DAYS = 56
# Prior strength: with this many sales on a weekday, a category's own weekday effect gets 50% weight.
SEASONALITY_PRIOR_SALES = 2000


def daily_counts(sales: DataFrame) -> DataFrame:
    """Count sales per category and UTC ``day`` (days since the Unix epoch)."""
    return sales.groupBy(
        "category", F.unix_date(utc_day("sent_at")).alias("day")
    ).count()


def forecast_totals(
    totals: np.ndarray, horizon_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Forecast daily totals as a linear trend times a weekday factor. Also return each past day's robustness weight.

    Outliers, such as promotions, outages or bursts of resent sales, are iteratively downweighted. Long runs of
    days with no sales are treated as missing data and ignored.
    """
    days = np.arange(len(totals) + horizon_days)
    past, weekday = days[: len(totals)], days % 7
    has_sales_in_week = np.convolve(totals, np.ones(7)) > 0
    is_observed = (has_sales_in_week[:-6] & has_sales_in_week[6:]) | ~totals.any()
    decay_weights = is_observed * 0.5 ** (
        np.maximum(past[is_observed][-1] - past, 0) / TREND_HALF_LIFE_DAYS
    )
    level, robust_weights = np.ones(len(days)), np.ones(len(totals))
    for _ in range(10):
        weights = decay_weights * robust_weights
        actual, expected = (
            np.bincount(weekday[past], weights * values, 7)
            for values in (totals, level[past])
        )
        factors = np.divide(
            actual,
            expected,
            out=np.full(7, actual.sum() / expected.sum()),
            where=expected > 0,
        )[weekday]
        if is_observed.sum() >= 28 and actual.any():
            design = (
                np.column_stack([factors, factors * days])[past]
                * np.sqrt(weights)[:, None]
            )
            intercept, slope = np.linalg.lstsq(design, totals * np.sqrt(weights))[0]
            level = np.maximum(intercept + slope * days, 1e-6)
        fitted = level * factors
        residuals = np.abs(totals - fitted[past]) / np.sqrt(fitted[past] + 1)
        robust_weights = 1 / (
            1 + (residuals / (4 * np.median(residuals[is_observed]) + 0.1)) ** 4
        )
    return fitted[len(totals) :], robust_weights


def forecast_sales(counts: DataFrame, first_day: int, horizon_days: int) -> DataFrame:
    """Compute ``forecast_sales`` per category and ``day`` starting at ``first_day``, using only earlier counts."""
    training = counts.filter(f"day < {first_day}")
    # Only one row per calendar day is collected or broadcast.
    sales_by_day = dict(training.groupBy("day").sum("count").collect())
    offsets = np.arange(min(sales_by_day, default=first_day - 1) - first_day, 0)
    totals = np.array(
        [sales_by_day.get(first_day + offset, 0) for offset in offsets], dtype=float
    )
    expected, robust_weights = forecast_totals(totals, horizon_days)
    day_weights = robust_weights * 0.5 ** (-offsets / HALF_LIFE_DAYS)
    weekday_totals = np.bincount(offsets % 7, totals * day_weights, 7).tolist()

    horizon_rows = ", ".join(
        f"{offset}, {total!r}d, {weekday_totals[offset % 7]!r}d"
        for offset, total in enumerate(expected.tolist())
    )
    weight_table = pa.table(
        {"day": (offsets + first_day).astype(np.int32), "day_weight": day_weights}
    ).filter(totals > 0)
    weekday_sums = ", ".join(
        f"sum(if(pmod(day - {first_day}, 7) = {weekday}, weight, 0))"
        for weekday in range(7)
    )
    seasonal_factor = f"(weekdays[offset % 7] + {SEASONALITY_PRIOR_SALES}) / (share * weekday_total + {SEASONALITY_PRIOR_SALES})"
    return (
        training.filter("category IS NOT NULL")
        .join(F.broadcast(counts.sparkSession.createDataFrame(weight_table)), "day")
        .selectExpr("*", "count * day_weight AS weight")
        .groupBy("category")
        .agg(
            F.expr(f"sum(weight) / {max(sum(weekday_totals), 1.0)!r}d AS share"),
            F.expr(f"array({weekday_sums}) AS weekdays"),
        )
        .selectExpr(
            "*",
            f"stack({horizon_days}, {horizon_rows}) AS (offset, total, weekday_total)",
        )
        .selectExpr(
            "category",
            f"{first_day} + offset AS day",
            f"total * share * {seasonal_factor} AS forecast_sales",
        )
    )


def evaluate_forecast(sales: DataFrame, horizon_days: int = 14) -> Evaluation:
    """Backtest on the last ``horizon_days``. The seasonal naive baseline repeats the last training week."""
    counts = materialize(daily_counts(sales), "daily-counts")
    first_day = (counts.selectExpr("max(day)").first()[0] or 0) - horizon_days + 1
    actual = counts.filter(f"day >= {first_day}").toDF("category", "day", "actual")
    last_week = counts.filter(f"day BETWEEN {first_day - 7} AND {first_day - 1}").toDF(
        "category", "like_day", "naive"
    )
    predictions = (
        forecast_sales(counts, first_day, horizon_days)
        .selectExpr("*", f"{first_day} - 7 + (day - {first_day}) % 7 AS like_day")
        .join(actual, ["category", "day"], "left")
        .join(last_week, ["category", "like_day"], "left")
        .selectExpr(
            "category",
            "date_from_unix_date(day) AS sale_day",
            "coalesce(actual, 0) AS actual_sales",
            "coalesce(naive, 0) AS naive_sales",
            "forecast_sales",
        )
    )
    predictions = materialize(predictions, "forecast")
    errors = (
        f"sum(abs({name} - actual_sales))" for name in ("forecast_sales", "naive_sales")
    )
    return Evaluation(
        predictions,
        "summed absolute error",
        *predictions.selectExpr(*errors, "count(*)").first(),
    )
