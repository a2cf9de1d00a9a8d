"""Chronological train/test splits, so that test rows always come after the training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.plans.skew import TableProfile
from tillstream.plans.windows import values_at


def holdout_condition(
    df: DataFrame, order_column: str, holdout_divisor: int = 5
) -> Column:
    """Return a predicate matching the last n // ``holdout_divisor`` of n rows, ordered by a unique column."""
    profile = TableProfile(df)
    holdout_count = profile.count // holdout_divisor
    if holdout_count == 0:
        return F.lit(False)
    (cutoff,) = values_at(df, order_column, [profile.count - holdout_count], profile)
    return F.col(order_column) >= cutoff
