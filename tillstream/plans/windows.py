"""Ordered window functions that avoid sorting an entire table or hot key in a single task.

Rows are range-partitioned into slices by the sort key. The window is evaluated within each slice, then combined
with carryover values from a small table that has one summary row per slice.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.plans.skew import TableProfile, sort_key_sql


@dataclass(frozen=True)
class WindowMeasure:
    """SQL templates for evaluating a window function over ``value`` slice by slice.

    ``inside`` is the window function within a slice, and ``summary`` is the per-slice aggregate. ``across`` is
    a window function over those summaries, and ``combined`` merges both window results into the final value.
    """

    value: str
    inside: str
    summary: str
    across: str
    combined: str


_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def running_sum(value: str, start: int = 0) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value`` through the current row, offset by ``start``."""
    inside, across = (
        f"sum({{value}}) OVER ({{window}} {frame})"
        for frame in (_RUNNING_FRAME, _PRECEDING_FRAME)
    )
    return WindowMeasure(
        value,
        f"{inside} + {start}",
        "sum({value})",
        across,
        "{inside} + coalesce({across}, 0)",
    )


def row_number(after: int = 0) -> WindowMeasure:
    """Return a measure for consecutive 64-bit row numbers, starting at ``after`` + 1."""
    return running_sum("1L", after)


def running_max(value: str) -> WindowMeasure:
    """Return a measure for the cumulative maximum of ``value`` through the current row."""
    inside, across = (
        f"max({{value}}) OVER ({{window}} {frame})"
        for frame in (_RUNNING_FRAME, _PRECEDING_FRAME)
    )
    return WindowMeasure(
        value, inside, "max({value})", across, "greatest({inside}, {across})"
    )


def group_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the row's entire group."""
    total = f"sum({{value}}) OVER ({{window}} {_FULL_FRAME})"
    return WindowMeasure(
        value, total, "sum({value})", total, "coalesce({across}, {inside})"
    )


def previous(value: str) -> WindowMeasure:
    """Return a ``lag`` measure, which is null on a group's first row. ``value`` must be non-null."""
    lag = "lag({value}) OVER ({window})"
    return WindowMeasure(
        value, lag, "max_by({value}, {order})", lag, "coalesce({inside}, {across})"
    )


def following(value: str) -> WindowMeasure:
    """Return a ``lead`` measure, which is null on a group's last row. ``value`` must be non-null."""
    lead = "lead({value}) OVER ({window})"
    return WindowMeasure(
        value, lead, "min_by({value}, {order})", lead, "coalesce({inside}, {across})"
    )


def sliced_window(
    rows: DataFrame,
    *,
    order: Sequence[str],
    by: Sequence[str] = (),
    profile: TableProfile | None = None,
    summary_source: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``by`` and sorted ascending by ``order``, which must have no ties.

    Without ``by`` the whole table is sliced; otherwise only hot keys are. ``profile`` may describe an upstream
    table that ``rows`` was filtered or aggregated from. Slice summaries require a second pass, which reads
    ``summary_source`` if given: a cheaper plan that yields the same rows for the columns used here.
    """
    profile = profile or TableProfile(rows)
    hot_keys = profile.hot_keys(by) if by else None
    if by and hot_keys is None:
        return rows.selectExpr("*", *_within_slice_expressions(measures, by, order))

    slice_number = profile.slice_number(order)
    if hot_keys:
        slice_number = F.when(hot_keys.matches, slice_number).otherwise(-1)
    window_exprs = _within_slice_expressions(measures, [*by, "_slice"], order)
    windowed = rows.withColumn("_slice", slice_number).selectExpr("*", *window_exprs)
    if profile.slices == 1:
        return windowed.drop("_slice")

    sliced = (rows if summary_source is None else summary_source).withColumn(
        "_slice", slice_number
    )
    carryover = _compute_slice_carryover(
        sliced.filter(hot_keys.matches) if hot_keys else sliced, measures, by, order
    )
    if hot_keys is None:
        carryover = F.broadcast(
            carryover
        )  # One row per slice, so the size is bounded by MAX_SLICES.
    join_condition = " AND ".join(
        [*(f"{key} <=> _of_{key}" for key in by), "_slice = _of__slice"]
    )
    combined_exprs = [
        f"{measure.combined.format(inside=name, across=f'_across_{name}')} AS {name}"
        for name, measure in measures.items()
    ]
    return windowed.join(carryover, F.expr(join_condition), "left").selectExpr(
        *rows.columns, *combined_exprs
    )


def values_at(
    rows: DataFrame,
    column: str,
    ranks: Sequence[int],
    profile: TableProfile | None = None,
) -> list[Any]:
    """Return the exact values of a non-null column at a few zero-based ranks in ascending sort order.

    Rows are counted per slice first, so only slices containing a requested rank are sorted.
    """
    if not ranks:
        return []
    profile = profile or TableProfile(rows)
    sliced = rows.select(
        F.col(column).alias("value"), profile.slice_number([column]).alias("slice")
    )
    slice_sizes = (
        sorted(sliced.groupBy("slice").count().collect())
        if profile.slices > 1
        else [(0, profile.count)]
    )
    offsets = [0, *accumulate(size for _, size in slice_sizes)]
    slice_indices = [bisect_right(offsets, rank) - 1 for rank in ranks]
    targets = [
        (slice_sizes[index][0], rank - offsets[index])
        for rank, index in zip(ranks, slice_indices)
    ]
    cumulative_counts = (
        sliced.filter(
            f"slice IN ({', '.join(str(slice_id) for slice_id, _ in targets)})"
        )
        .groupBy("slice", "value")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY slice ORDER BY value {_RUNNING_FRAME}) AS reached",
        )
    )
    value_exprs = [
        f"min(value) FILTER (WHERE slice = {slice_id} AND reached > {rank})"
        for slice_id, rank in targets
    ]
    return list(cumulative_counts.selectExpr(*value_exprs).first())


def top_n_per_group(
    rows: DataFrame, *, by: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their one-based rank in ``place``.

    Spark applies the rank filter in every task before the shuffle, which limits skew from hot keys.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)}) AS place"
    return rows.selectExpr("*", rank_expr).filter(f"place <= {count}")


def _within_slice_expressions(
    measures: dict[str, WindowMeasure], by: Sequence[str], order: Sequence[str]
) -> list[str]:
    window = f"PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)}"
    return [
        f"{measure.inside.format(value=measure.value, window=window)} AS {name}"
        for name, measure in measures.items()
    ]


def _compute_slice_carryover(
    sliced: DataFrame,
    measures: dict[str, WindowMeasure],
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    summaries = [
        F.expr(
            f"{measure.summary.format(value=measure.value, order=sort_key_sql(order))} AS {name}"
        )
        for name, measure in measures.items()
    ]
    window = (
        f"PARTITION BY {', '.join(by)} ORDER BY _slice" if by else "ORDER BY _slice"
    )
    carryover_exprs = [
        f"{measure.across.format(value=name, window=window)} AS _across_{name}"
        for name, measure in measures.items()
    ]
    keys = [*by, "_slice"]
    return (
        sliced.groupBy(*keys)
        .agg(*summaries)
        .selectExpr(*(f"{key} AS _of_{key}" for key in keys), *carryover_exprs)
    )
