"""Integrity checks and repairs for a warehouse that enforces no constraints and never updates rows automatically."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import folded, natural_key
from tillstream.model import (
    CATEGORIES,
    CUSTOMERS,
    PRIMARY_KEYS,
    PRODUCTS,
    Dimension,
    Warehouse,
    cast_foreign_keys,
)
from tillstream.operators.dimensions import warehouse_columns
from tillstream.plans.concurrent import run_concurrently
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import skew_join
from tillstream.plans.windows import row_number, sliced_window


def find_new_facts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming facts not yet stored, deduplicated. Rows sharing a ``sale_id`` are assumed identical."""
    return (
        cast_foreign_keys(incoming, "sales")
        .dropDuplicates(["sale_id"])
        .join(existing, "sale_id", "left_anti")
    )


def compute_customer_changes(
    sales: DataFrame, customers: DataFrame, max_customer_id: int
) -> DataFrame:
    """Compute upserts from each customer's latest sale, with ``change`` set to ``updated`` or ``inserted``.

    Sales are ordered by the sender's timestamp, so a late-arriving sale never overwrites a newer one. Sales with
    a null in the natural key are ignored.
    """
    key_columns = list(CUSTOMERS.key)
    attributes = f"struct({', '.join(CUSTOMERS.attributes)})"
    latest = (
        warehouse_columns(sales, CUSTOMERS.fields, keep=["seq", "sent_at"])
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            F.expr(f"max_by({attributes}, struct(sent_at, seq)) AS newest"),
            F.expr("min(seq) AS first_seq"),
        )
    )
    existing = customers.groupBy(*key_columns).agg(
        F.expr("min(customer_id) AS customer_id"),
        F.expr(f"min_by({attributes}, customer_id) AS stored"),
    )
    changes = materialize(
        latest.join(existing, key_columns, "left")
        .filter("NOT newest <=> stored")
        .selectExpr("customer_id", *key_columns, "newest.*", "first_seq"),
        "customer-changes",
    )
    new_customers = changes.filter("customer_id IS NULL").drop("customer_id")
    inserts = sliced_window(
        new_customers, order=["first_seq"], customer_id=row_number(max_customer_id)
    )
    updates = changes.filter("customer_id IS NOT NULL").selectExpr(
        "* EXCEPT (first_seq)", "'updated' AS change"
    )
    return updates.unionByName(
        inserts.selectExpr("*", "'inserted' AS change"), allowMissingColumns=True
    )


def apply_customer_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``compute_customer_changes`` output and return the full table. Updated rows keep their ``first_seq``."""
    joined = customers.alias("old").join(changes.alias("new"), "customer_id", "full")
    merge_exprs = (
        f"if(change IS NULL, old.{column}, new.{column}) AS {column}"
        for column in CUSTOMERS.fields
    )
    return joined.selectExpr(
        "customer_id",
        *merge_exprs,
        "coalesce(old.first_seq, new.first_seq) AS first_seq",
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Map each duplicate ``customer_id`` to ``kept_id``, the lowest ID with the same name and email.

    Matching ignores case and leading or trailing spaces.
    """
    key = list(CUSTOMERS.key)
    normalized = customers.withColumns({column: folded(column) for column in key})
    keyed = materialize(
        normalized.select(
            "customer_id", natural_key(key, "customer_id").alias("person")
        ),
        "people",
    )
    survivors = keyed.groupBy("person").agg(
        F.expr("min(customer_id) AS kept_id"), F.expr("count(*) AS rows")
    )
    matched = skew_join(
        keyed, survivors.filter("rows > 1"), ["person"], spread_by="customer_id"
    )
    return matched.filter("customer_id != kept_id").select("customer_id", "kept_id")


def remap_customer_ids(sales: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return all facts, replacing each duplicate customer's ID with the surviving ID."""
    joined = skew_join(sales, duplicates, ["customer_id"], "left", spread_by="sale_id")
    return joined.withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id")
    ).select(*sales.columns)


def find_integrity_violations(warehouse: Warehouse) -> DataFrame:
    """Find broken foreign keys, null or duplicate natural keys, and unreferenced dimension rows.

    Returns one row of ``table_name``, ``id`` and ``problem`` per violation.
    """
    foreign_keys = (("sales", CUSTOMERS), ("sales", PRODUCTS), ("products", CATEGORIES))
    violations = run_concurrently(
        warehouse.sales.sparkSession,
        *(partial(_foreign_key_violations, warehouse, *fk) for fk in foreign_keys),
    )
    violations += [
        _natural_key_violations(getattr(warehouse, dim.table), dim)
        for _, dim in foreign_keys
    ]
    return reduce(DataFrame.union, violations)


def _foreign_key_violations(
    warehouse: Warehouse, table: str, dimension: Dimension
) -> DataFrame:
    """Find null or dangling foreign keys in ``table``, and unreferenced rows in ``dimension``.

    Distinct keys are compared first, so the full table is joined only to the few dangling ones.
    """
    child = getattr(warehouse, table)
    key = dimension.id
    all_keys = child.selectExpr(key, "true AS used").union(
        getattr(warehouse, dimension.table).selectExpr(key, "false")
    )
    key_status = all_keys.groupBy(key).agg(
        F.expr("min(used) AS dangling"), F.expr("NOT max(used) AS unused")
    )
    unmatched = materialize(key_status.filter("dangling OR unused"), "unmatched-keys")
    flagged = skew_join(
        child,
        unmatched.filter("dangling"),
        [key],
        "left",
        spread_by=PRIMARY_KEYS[table],
    )
    orphans = _to_violation_rows(
        flagged.filter(f"dangling OR {key} IS NULL"),
        table,
        f"'no_{key.removesuffix('_id')}'",
    )
    return orphans.union(
        _to_violation_rows(unmatched.filter("unused"), dimension.table, "'unused'")
    )


def _natural_key_violations(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    keyed = dimension_df.select(
        dimension.id, natural_key(list(dimension.key)).alias("key")
    )
    valid = (
        keyed.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min(dimension.id).alias(dimension.id))
    )
    invalid = keyed.selectExpr(dimension.id, "key IS NULL AS has_null").join(
        valid, dimension.id, "left_anti"
    )
    return _to_violation_rows(
        invalid, dimension.table, "if(has_null, 'null_key', 'repeated_key')"
    )


def _to_violation_rows(df: DataFrame, table: str, problem_expr: str) -> DataFrame:
    return df.selectExpr(
        f"'{table}' AS table_name",
        f"{PRIMARY_KEYS[table]} AS id",
        f"{problem_expr} AS problem",
    )
