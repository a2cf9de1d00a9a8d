"""Hot key detection, balanced range partitioning and skew-aware joins.

A profile only affects how rows are distributed across tasks. Results are the same whichever rows are sampled,
or if no sample is taken.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.plans.sizes import fits_broadcast

# Target rows per slice. Slices are hash-partitioned, so many small ones balance better than a few large ones.
SLICE_ROWS_SETTING = "spark.tillstream.sliceRows"
DEFAULT_SLICE_ROWS = 1 << 15

# Tables that would produce at most this many slices are not worth sampling and use a single slice.
FEW_SLICES = 4

# These bound the sample size, and therefore the data collected to the driver, regardless of table size.
MAX_SLICES = 1 << 14
SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class HotKeys:
    """Keys too frequent for one task: a predicate that matches them and the number of salt buckets per key."""

    matches: Column
    ways: int


class TableProfile:
    """Row count and key distribution of a table, used to split it into slices of roughly equal size.

    Use a stored or cached table: it is counted on first use unless ``count`` is given, and sampled once per
    set of keys or sort order. Small tables are not sampled.
    """

    def __init__(self, rows: DataFrame, count: int | None = None):
        self._rows = rows
        self._count = count
        self._hot: dict[tuple[str, ...], HotKeys | None] = {}
        self._slice_numbers: dict[tuple[str, ...], Column] = {}

    @cached_property
    def count(self) -> int:
        return self._rows.count() if self._count is None else self._count

    @cached_property
    def slices(self) -> int:
        rows_per_slice = int(
            self._rows.sparkSession.conf.get(
                SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)
            )
        )
        num_slices = math.ceil(self.count / rows_per_slice)
        return 1 if num_slices <= FEW_SLICES else min(num_slices, MAX_SLICES)

    def hot_keys(self, keys: Sequence[str]) -> HotKeys | None:
        """Return the values of ``keys`` estimated to exceed half a slice, or ``None`` if there are none."""
        keys = tuple(keys)
        if keys not in self._hot:
            self._hot[keys] = self._find_hot_keys(keys) if self.slices > 1 else None
        return self._hot[keys]

    def slice_number(self, order: Sequence[str]) -> Column:
        """Return each row's zero-based slice number, which is non-decreasing in the SQL expressions ``order``."""
        order = tuple(order)
        if order not in self._slice_numbers:
            self._slice_numbers[order] = self._find_slices(order)
        return self._slice_numbers[order]

    def _sample(self, expression: str) -> DataFrame:
        return self._rows.sample(self._fraction(), seed=0).selectExpr(
            f"{expression} AS value"
        )

    def _fraction(self) -> float:
        return min(self.slices * SAMPLES_PER_SLICE / max(self.count, 1), 1.0)

    def _samples_per_slice(self) -> int:
        return math.ceil(self.count * self._fraction() / self.slices)

    def _find_hot_keys(self, keys: tuple[str, ...]) -> HotKeys | None:
        key_hash = f"xxhash64({', '.join(keys)})"
        threshold = self._samples_per_slice() / 2
        hot_key_counts = dict(
            self._sample(key_hash)
            .groupBy("value")
            .count()
            .filter(f"count > {threshold}")
            .collect()
        )
        if not hot_key_counts:
            return None
        hashes = ", ".join(f"{value}L" for value in hot_key_counts)
        return HotKeys(
            F.expr(f"{key_hash} IN ({hashes})"),
            math.ceil(max(hot_key_counts.values()) / threshold),
        )

    def _find_slices(self, order: tuple[str, ...]) -> Column:
        sort_key = sort_key_sql(order)
        if self.slices == 1:
            # Always 0. Spark would drop a literal partition key and warn, even though the table is known to be small.
            return F.expr(f"pmod(hash({sort_key}), 1)")
        sample = self._sample(sort_key)
        stride = self._samples_per_slice()
        bounds_expr = f"filter(sort_array(collect_list(value)), (value, i) -> (i + 1) % {stride} = 0)"
        bounds_json = sample.selectExpr(f"to_json({bounds_expr})").first()[0]
        bounds = F.from_json(
            F.lit(bounds_json),
            f"array<{sample.schema['value'].dataType.simpleString()}>",
        )
        # Binary search over the range boundaries. An out-of-bounds index yields null, so that step is skipped.
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(self.slices.bit_length() + 1))
        )
        return F.aggregate(
            F.expr(f"array({steps})"),
            F.lit(0),
            lambda index, step: F.when(
                F.get(bounds, index + step - 1) < F.expr(sort_key), index + step
            ).otherwise(index),
        )


def sort_key_sql(order: Sequence[str]) -> str:
    """Combine the expressions in ``order`` into a single SQL sort key with the same ordering."""
    if len(order) == 1:
        return order[0]
    return f"struct({', '.join(f'{expr} AS part{i}' for i, expr in enumerate(order))})"


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    profile: TableProfile | None = None,
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    If ``table`` fits the session's broadcast threshold, it is broadcast to avoid a shuffle. Otherwise hot keys
    are salted using the ``spread_by`` column, and their lookup rows are replicated once per salt value. The
    salt is a hash rather than a random number, so partitioning is deterministic across task retries. ``how``
    must be a join type that drops unmatched ``table`` rows: inner, left, left_semi or left_anti.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    hot_keys = (profile or TableProfile(rows)).hot_keys(keys)
    if hot_keys is None:
        return rows.join(table, list(keys), how)
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(
            f"Hot keys are known by their hash, so {', '.join(keys)} must have one type on both sides."
        )
    salt_buckets = F.when(hot_keys.matches, hot_keys.ways).otherwise(1)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), salt_buckets).cast("int")
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
