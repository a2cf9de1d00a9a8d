"""Detection of duplicate facts that a loader re-ingested under new IDs after losing its offset.

A repeat purchase can be legitimate, but a long sequence of purchases repeated in the same order indicates a reload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.plans.scratch import Scratch
from tillstream.plans.sizes import prefilter_by_keys
from tillstream.plans.skew import skew_join
from tillstream.plans.windows import row_number, sliced_window

# Facts per window partition when building runs. Partitions overlap so that runs can cross their boundaries.
STRETCH = 4096


def find_reloaded_facts(
    facts: DataFrame, scratch: Scratch, run_length: int = 10
) -> DataFrame:
    """Return reloaded facts, each with the ``original_sale_id`` it duplicates.

    A run is ``run_length`` consecutive facts ordered by ``sale_id``. It is a reload if an earlier, non-overlapping
    run has the same customers and products, treating nulls as equal. Each fact's original is resolved from the
    earliest reload containing it and the first occurrence of that run.
    """
    columns = ("sale_id", "customer_id", "product_id")
    numbered = scratch.keep(
        sliced_window(facts.select(*columns), order=["sale_id"], place=row_number())
    )
    run_window = f"OVER (PARTITION BY stretch ORDER BY place ROWS BETWEEN CURRENT ROW AND {run_length - 1} FOLLOWING)"
    partition_ids = f"explode(sequence(greatest(place - {run_length - 1}, 0) DIV {STRETCH}, place DIV {STRETCH}))"
    runs = scratch.keep(
        numbered.selectExpr(
            "place",
            "array(customer_id, product_id) AS purchase",
            f"{partition_ids} AS stretch",
        )
        .selectExpr("*", f"collect_list(purchase) {run_window} AS purchases")
        .filter(f"stretch = place DIV {STRETCH} AND size(purchases) = {run_length}")
        .selectExpr("place AS start", "unhex(md5(to_json(purchases))) AS run")
    )
    run_bounds = runs.groupBy("run").agg(
        F.expr("min(start) AS earliest"), F.expr("max(start) AS latest")
    )
    repeated_runs = skew_join(
        runs,
        run_bounds.filter(f"latest - earliest >= {run_length}"),
        ["run"],
        spread_by="start",
    )
    duplicates = scratch.keep(
        repeated_runs.filter(f"start - earliest >= {run_length}")
        .selectExpr("*", f"explode(sequence(start, start + {run_length - 1})) AS place")
        .groupBy("place")
        .agg(F.expr("min_by(earliest + place - start, start) AS origin"))
    )
    originals = prefilter_by_keys(
        numbered.selectExpr("place AS origin", "sale_id AS original_sale_id"),
        duplicates.select("origin"),
    )
    matched = skew_join(duplicates, originals, ["origin"], spread_by="place")
    return (
        prefilter_by_keys(numbered, duplicates.select("place"))
        .join(matched, "place")
        .select(*columns, "original_sale_id")
    )
