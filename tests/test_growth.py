"""Tests that intermediate tables scale linearly with the purchases and that pruning them does not change results."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import pytest

from tests.builders import (
    make_sales_facts,
    make_df,
    collect_sorted_rows,
    make_sale,
    settings,
)
from tillstream.analytics import baskets, graphs, product_graph, revenue
from tillstream.plans.scratch import Scratch
from tillstream.plans.skew import TableProfile


def test_votes_prune_only_losing_candidate_labels(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(graphs, "SMALL_GROUP", 8)
    rng = random.Random(4)
    groups = [
        [0, *rng.sample(range(1, 60), size)]
        for size in [*rng.choices(range(1, 12), k=40), 30, 59]
    ]
    edge_weights = [int(1e6 / math.sqrt(len(nodes) - 1)) for nodes in groups]
    memberships = [
        (group, node) for group, nodes in enumerate(groups) for node in nodes
    ]
    expected_votes = Counter()
    degrees = Counter()
    volumes = Counter()
    group_counts = Counter(node for _, node in memberships)
    for group, node in memberships:
        for neighbour in set(groups[group]) - {node}:
            expected_votes[node, neighbour % 25] += edge_weights[group]
            degrees[node] += edge_weights[group]
            volumes[node % 25] += edge_weights[group]
    null_model_scale = 2 / degrees.total()
    rows = [
        (
            group,
            len(groups[group]),
            node,
            node % 25,
            edge_weights[group],
            volumes[node % 25],
        )
        for group, node in memberships
    ]
    members_df = spark.createDataFrame(
        rows, ["group", "size", "node", "community", "tie", "volume"]
    )
    node_stats_df = spark.createDataFrame(
        [(node, degrees[node], group_counts[node]) for node in group_counts],
        ["node", "degree", "count"],
    )

    all_votes, pruned_votes = Counter(), Counter()
    with Scratch(spark, "votes") as scratch:
        labelled_df = scratch.keep(members_df)
        profile = TableProfile(labelled_df)
        for totals, extra_args in (
            (all_votes, ()),
            (pruned_votes, (scratch.keep(node_stats_df), "node % 4 = 1")),
        ):
            for vote in graphs._votes(
                labelled_df, null_model_scale, profile, scratch, *extra_args
            ).collect():
                totals[vote.node, vote.community] += vote.tally * vote.tie
    assert all(
        weight == expected_votes[key]
        for totals in (all_votes, pruned_votes)
        for key, weight in totals.items()
    )
    assert set(pruned_votes) < {
        (node, label)
        for node, label in all_votes
        if node % 4 != 1 or label == node % 25
    }
    for node in range(60):
        candidate_labels = {label for voter, label in all_votes if voter == node} - {
            node % 25
        }
        best_label = max(
            candidate_labels,
            key=lambda label: expected_votes[node, label]
            - null_model_scale * degrees[node] * volumes[label],
        )
        retained_labels = {label for voter, label in pruned_votes if voter == node}
        assert (
            retained_labels == {node % 25}
            if node % 4 == 1
            else retained_labels >= {node % 25, best_label}
        )


@pytest.fixture
def stored_sizes(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table."""
    row_counts, original_keep = [], Scratch.keep

    def recording_keep(scratch, df):
        materialized_df = original_keep(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", recording_keep)
    return row_counts


def test_communities_do_not_materialize_a_row_per_candidate_label(spark, stored_sizes):
    rng = random.Random(5)
    purchases = [
        (n, n % 4 * 20 + offset)
        for n in range(32)
        for offset in rng.sample(range(20), 5 + n // 4)
    ]
    assignments = product_graph.product_communities(
        make_sales_facts(spark, purchases)
    ).collect()
    assert {row.product_id for row in assignments} == {
        product for _, product in purchases
    }
    assert all(
        product // 20 == community // 20 for product, community, _ in assignments
    )
    assert max(stored_sizes) <= len(purchases)


def grid_purchases() -> list[tuple[int, int]]:
    """Return (customer, product) pairs in which each basket is a line in a grid of products.

    Any two grid products share at most one buyer. The extra product -1 has the same buyers as product 0.
    """
    purchases = [
        (23 * slope + (x + slope * y) % 23, 23 * x + y)
        for slope in range(5)
        for x in range(23)
        for y in range(23)
    ]
    return purchases + [
        (customer, -1) for customer, product in purchases if product == 0
    ]


def test_similar_products_does_not_materialize_pruned_pairs(spark, stored_sizes):
    purchases = grid_purchases()
    assert baskets.similar_products(make_sales_facts(spark, purchases)).collect() == [
        (-1, 0, 5, 1.0)
    ]
    assert max(stored_sizes) <= len(purchases)


def test_bought_together_prunes_low_support_pairs_despite_oversized_basket(
    spark, stored_sizes
):
    purchases = grid_purchases() + [(-1, product) for product in range(-1, 23 * 23)]
    assert [
        row[:5]
        for row in baskets.bought_together(make_sales_facts(spark, purchases)).collect()
    ] == [(-1, 0, 6, 6, 6)]
    assert max(stored_sizes) <= len(purchases)


def rows_per_shuffle(plan) -> list[int]:
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return rows_per_shuffle(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return rows_per_shuffle(plan.plan())
    records_written = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if node_type == "ShuffleExchangeExec"
        else []
    )
    children = plan.children()
    return records_written + [
        row_count
        for i in range(children.size())
        for row_count in rows_per_shuffle(children.apply(i))
    ]


@pytest.fixture
def shuffled_sizes(monkeypatch) -> list[int]:
    """Record the row count of each shuffle run to compute an intermediate table."""
    row_counts, original_keep = [], Scratch.keep

    def recording_keep(scratch, df):
        df.collect()
        row_counts.extend(rows_per_shuffle(df._jdf.queryExecution().executedPlan()))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", recording_keep)
    return row_counts


def test_communities_shuffle_memberships_once_per_iteration_without_broadcast(
    spark, shuffled_sizes, monkeypatch
):
    memberships = [
        (group, f"{'abc'[group % 3]}{n}", 5) for group in range(300) for n in range(5)
    ]
    members_df = spark.createDataFrame(memberships, ["group", "node", "size"])
    votes_spy = Mock(wraps=graphs._votes)
    monkeypatch.setattr(graphs, "_votes", votes_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assignments = graphs.detect_communities(members_df).collect()
    assert len(assignments) == 15 and all(
        node[0] == community[0] for node, community in assignments
    )
    assert (
        sum(row_count > len(memberships) / 2 for row_count in shuffled_sizes)
        == votes_spy.call_count
    )


def test_bought_together_does_not_shuffle_a_row_per_pair(spark, shuffled_sizes):
    purchases = grid_purchases()
    assert [
        row[:5]
        for row in baskets.bought_together(make_sales_facts(spark, purchases)).collect()
    ] == [(-1, 0, 5, 5, 5)]
    assert max(shuffled_sizes) <= len(purchases)


def test_pair_counts_are_summed_across_buyer_chunks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "STRETCH", 9)
    rng = random.Random(7)
    customer_baskets = [
        sorted(rng.sample(range(30), rng.randrange(1, 9))) for _ in range(80)
    ]
    purchases = [
        (customer, product)
        for customer, products in enumerate(customer_baskets)
        for product in products
    ]
    pair_counts = Counter(
        pair for products in customer_baskets for pair in combinations(products, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    assert (
        expected
        and [
            row[:3]
            for row in collect_sorted_rows(
                baskets.bought_together(make_sales_facts(spark, purchases))
            )
        ]
        == expected
    )


def test_geo_rollup_does_not_shuffle_a_buyer_once_per_level(spark):
    sales = [
        make_sale(seq, email=f"buyer {seq}", zipcode=str(seq % 2)) for seq in range(200)
    ]
    rollup = revenue.geo_rollup(make_df(spark, "sale_events", sales))
    assert sorted(row.buyers for row in rollup.collect()) == [100, 100, 200, 200, 200]
    assert max(rows_per_shuffle(rollup._jdf.queryExecution().executedPlan())) <= len(
        sales
    )
