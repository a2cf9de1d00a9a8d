"""Graph analytics on products, linked by purchases from the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.graphs import detect_communities, page_rank
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import TableProfile, skew_join
from tillstream.plans.windows import group_sum, previous, row_number, sliced_window

HAS_KEYS = "customer_id IS NOT NULL AND product_id IS NOT NULL"


def product_rank(facts: DataFrame) -> DataFrame:
    """Compute each product's PageRank in a graph with an edge from each purchase to the customer's next one."""
    purchases = facts.select("sale_id", "customer_id", "product_id").filter(HAS_KEYS)
    transitions = sliced_window(
        purchases,
        by=["customer_id"],
        order=["sale_id"],
        profile=TableProfile(facts),
        before=previous("product_id"),
    ).selectExpr(
        "stack(2, nullif(before, product_id), 1L, product_id, 0L) AS (source, weight)",
        "product_id AS target",
    )
    edges = (
        transitions.filter("source IS NOT NULL")
        .groupBy("source", "target")
        .agg(F.expr("sum(weight) AS weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "product_id")


def build_purchase_histories(facts: DataFrame) -> DataFrame:
    """Return each customer's distinct products, with their ``position`` by first purchase and the ``basket`` size."""
    first_purchases = (
        facts.filter(HAS_KEYS)
        .groupBy("customer_id", "product_id")
        .agg(F.expr("min(sale_id) AS sale_id"))
    )
    ranked = sliced_window(
        first_purchases,
        by=["customer_id"],
        order=["sale_id"],
        profile=TableProfile(facts),
        position=row_number(),
        basket=group_sum("1L"),
    )
    return materialize(ranked.drop("sale_id"), "histories")


def basket_communities(history: DataFrame, **settings: float) -> DataFrame:
    """Assign each product (``node``) a ``community``, using all purchases regardless of position in the history."""
    memberships = history.selectExpr(
        "customer_id AS group", "product_id AS node", "basket AS size"
    )
    return detect_communities(memberships, **settings)


def product_communities(facts: DataFrame) -> DataFrame:
    """Assign each product to a co-purchase community, identified by the community's lowest product ID."""
    assignments = basket_communities(build_purchase_histories(facts))
    communities = assignments.groupBy("community").agg(
        F.expr("min(node) AS community_id"), F.expr("count(*) AS community_size")
    )
    enriched = skew_join(assignments, communities, ["community"], spread_by="node")
    return enriched.selectExpr("node AS product_id", "community_id", "community_size")
