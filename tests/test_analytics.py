"""Test analytics that are hard to express in SQL against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import (
    make_sales_facts,
    make_df,
    sort_rows,
    collect_sorted_rows,
    make_sale,
    read_rows,
)
from tillstream.analytics import (
    baskets,
    graphs,
    identities,
    name_matching,
    product_graph,
    revenue,
    sketches,
)
from tillstream.plans.scratch import Scratch
from tillstream.plans.skew import TableProfile
from tillstream.queries import analysis


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (source_char != target_char),
                )
            )
    return costs[-1]


def cleaned(text: str | None) -> str:
    return (text or "").strip(" ").lower()


@pytest.mark.parametrize("few_names", [0, 5, 1000])
def test_near_duplicate_customers_match_brute_force(spark, as_if_large, few_names):
    rng = random.Random(2)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "", "a", "É", " ", "🎁"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    names = [
        "".join(rng.choices("abcé", k=size))
        for size in (1, 2, 6, 6, 43, 44, 45, 46, 47, 70)
    ]
    customers = [
        {
            "customer_id": customer_id,
            "customer_first_name": rng.choice(["Al"] * 9 + [" AL", "A", "", None]),
            "customer_last_name": add_typos(rng.choice(names)),
            "customer_zip_code": rng.choice(["1"] * 9 + ["11", None]),
            "customer_street": rng.choice(
                ["1 Way"] * 6 + ["1 WAY ", " ", f"{customer_id} Lane"]
            ),
        }
        for customer_id in rng.sample(range(1000), 220)
    ]
    normalized = sorted(
        (customer_id, *map(cleaned, fields))
        for customer_id, *fields in (row.values() for row in customers)
    )
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(
            [customer for customer in normalized if all(customer[1:])], 2
        )
        if a[3:] == b[3:]
        and (distance := edit_distance(" ".join(a[1:3]), " ".join(b[1:3]))) <= 2
    ]
    assert {distance for *_, distance in expected} == {0, 1, 2}
    result = name_matching.near_duplicate_customers(
        make_df(spark, "wh_customers", customers), few_names
    )
    assert collect_sorted_rows(result) == expected


def test_identity_resolution_handles_long_chains_and_widely_shared_card(
    spark, as_if_large
):
    rng = random.Random(4)
    emails = [f"{number}@example.com" for number in rng.sample(range(1000), 400)]
    email_cards = [
        (email, f"chain {i + step}")
        for i, email in enumerate(emails[:100])
        for step in (0, 1)
    ]
    email_cards += [(email, "sha red") for email in emails[100:250]] + [
        (f" {emails[0].upper()}", "chain0")
    ]
    for _ in range(400):
        email_cards.append(
            (
                rng.choice([*emails[240:], None, " "]),
                rng.choice([str(rng.randrange(120)), None, " "]),
            )
        )

    purchase_counts = Counter(
        cleaned(email) for email, _ in email_cards if cleaned(email)
    )
    components, email_by_card = {email: {email} for email in purchase_counts}, {}
    for email, card in (
        (cleaned(email), (card or "").replace(" ", "")) for email, card in email_cards
    ):
        if email and card:
            merged = (
                components[email] | components[email_by_card.setdefault(card, email)]
            )
            components |= dict.fromkeys(merged, merged)
    expected = [
        (email, min(members), len(members), sum(map(purchase_counts.get, members)))
        for email, members in components.items()
    ]

    sales = [
        make_sale(seq, email=email, credit_card_number=card)
        for seq, (email, card) in enumerate(email_cards)
    ]
    assert collect_sorted_rows(
        identities.resolve_email_identities(make_df(spark, "sale_events", sales))
    ) == sort_rows(expected)


@pytest.mark.parametrize("giants", [1, 4, 70])
def test_pair_counts_are_exact_with_large_baskets(spark, as_if_large, giants):
    rng = random.Random(giants)
    purchases = [
        (-customer, product)
        for customer in range(1, giants + 1)
        for product in rng.sample(range(60), 25)
    ]
    purchases += [
        (customer, customer % 12 * 5 + rng.randrange(6))
        for customer in rng.choices(range(150), k=420)
    ]
    buyers = defaultdict(set)
    for customer, product in purchases:
        buyers[product].add(customer)
    n_customers = len({customer for customer, _ in purchases})
    pairs = [
        (a, b, len(buyers[a] & buyers[b]), len(buyers[a]), len(buyers[b]))
        for a, b in combinations(sorted(buyers), 2)
    ]
    frequent_pairs = [
        (*pair, pair[2] * n_customers / (pair[3] * pair[4]))
        for pair in pairs
        if pair[2] >= 3
    ]
    similar_pairs = [
        (a, b, overlap, overlap / (m + n - overlap))
        for a, b, overlap, m, n in pairs
        if min(m, n) >= 5 and 6 * overlap >= m + n
    ]

    sales = make_sales_facts(spark, [*purchases, (None, 1), (1, None)])
    assert (
        frequent_pairs
        and collect_sorted_rows(baskets.bought_together(sales, block_size=6))
        == frequent_pairs
    )
    assert (
        similar_pairs
        and collect_sorted_rows(baskets.similar_products(sales, block_size=6))
        == similar_pairs
    )


def test_full_catalogue_basket_does_not_cause_pair_explosion(spark):
    guest_sales = spark.range(200_000).selectExpr(
        "0L AS customer_id", "id AS product_id"
    )
    other_sales = spark.range(400_000).selectExpr(
        "id + 9 AS customer_id", "id DIV 2 AS product_id"
    )
    sales = guest_sales.union(other_sales).union(
        make_sales_facts(spark, [(1, 7), (1, 8), (2, 7), (2, 8)]).drop("sale_id")
    )
    assert [row[:5] for row in collect_sorted_rows(baskets.bought_together(sales))] == [
        (7, 8, 3, 5, 5)
    ]


@pytest.mark.parametrize(
    ("search", "products", "big_buyers"),
    [
        (baskets.similar_products, 4000, "array(-1L, -2L)"),
        (baskets.bought_together, 70_000, "array(-1 - id % 70)"),
    ],
    ids=["two guests", "seventy big baskets"],
)
def test_large_baskets_generate_no_infeasible_candidates(
    spark, monkeypatch, search, products, big_buyers
):
    buyers_expr = (
        f"explode(concat({big_buyers}, sequence(5 * id, 5 * id + 4))) AS customer_id"
    )
    candidate_counts = []
    common_buyers = baskets.common_buyers

    def common_buyers_spy(ranked, candidates, min_overlap):
        candidate_counts.append(candidates.count())
        return common_buyers(ranked, candidates, min_overlap)

    monkeypatch.setattr(baskets, "common_buyers", common_buyers_spy)
    search(spark.range(products).selectExpr("id AS product_id", buyers_expr))
    assert candidate_counts == [0]


@pytest.mark.parametrize("stem", [44, 240])
def test_long_names_with_common_prefix_generate_few_candidates(spark, stem):
    name_expr = (
        f"repeat('x', {stem}) || left(md5(string(id DIV 2)), 12) || id % 2 AS name"
    )
    names = spark.range(2000).selectExpr("id", "'depot' AS address", name_expr)
    assert collect_sorted_rows(
        name_matching.find_candidates_by_signature(names).distinct()
    ) == [(n, n + 1) for n in range(0, 2000, 2)]


def test_frequent_itemsets_match_brute_force(spark, as_if_large):
    rng = random.Random(6)
    categories = ["a", "a", "a", "B", "B", "c", "é", "Ｚ", "🎁", "", None]
    purchases = [(f"{rng.randrange(260)}", rng.choice(categories)) for _ in range(1200)]
    purchases += [
        (email, f"rare{i}")
        for i in range(60)
        for email in ("guest", f"loner{i}", "", None)
    ]
    baskets_by_email = defaultdict(set)
    for email, category in purchases:
        if email and category:
            baskets_by_email[email].add(category)
    common_categories = sorted(set(filter(None, categories)))
    subsets = (
        subset
        for size in range(1, 7)
        for subset in combinations(common_categories, size)
    )
    counts = {
        subset: sum(basket >= set(subset) for basket in baskets_by_email.values())
        for subset in subsets
    }
    expected = [
        (list(s), len(s), n, n / len(baskets_by_email))
        for s, n in counts.items()
        if 20 * n >= len(baskets_by_email)
    ]

    sales = make_df(
        spark,
        "sale_events",
        [
            make_sale(i, email=email, category=name)
            for i, (email, name) in enumerate(purchases)
        ],
    )
    assert collect_sorted_rows(baskets.frequent_category_sets(sales)) == sort_rows(
        expected
    )
    assert (
        collect_sorted_rows(
            baskets.frequent_category_sets(sales.filter("category LIKE 'rare%'"))
        )
        == []
    )


@pytest.mark.parametrize("large", [False, True])
def test_product_rank_matches_exact_pagerank(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(8)
    purchases = [
        (rng.choice([0, rng.randrange(40)]), rng.choice([0, rng.randrange(30)]))
        for _ in range(300)
    ]
    # Add a dangling node, an isolated node, and a rank sink (a two-node cycle with no edges leaving it).
    purchases += [
        (50, 0),
        (50, 30),
        (51, 31),
        (51, 31),
        (52, 1),
        (52, 32),
        (52, None),
        (52, 33),
        (52, 32),
        (None, 34),
    ]
    sequences = defaultdict(list)
    weights = np.zeros((34, 34))
    for customer, product in purchases:
        if None not in (customer, product):
            sequences[customer].append(product)
    for src, dst in (
        edge for products in sequences.values() for edge in pairwise(products)
    ):
        weights[src, dst] += src != dst
    row_sums = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_sums > 0, weights / np.maximum(row_sums, 1), 1 / 34
    )
    expected = np.linalg.solve(
        np.eye(34) - 0.85 * transition_matrix.T, np.full(34, 0.15 / 34)
    )

    products, out_weights, scores = zip(
        *collect_sorted_rows(
            product_graph.product_rank(make_sales_facts(spark, purchases))
        )
    )
    assert (
        list(products) == list(range(34))
        and list(out_weights) == row_sums[:, 0].tolist()
    )
    assert list(scores) == pytest.approx(expected.tolist(), rel=0.001)
    assert sum(scores) == pytest.approx(1)


def test_communities_are_independent_of_purchase_order(spark):
    rng = random.Random(3)
    purchases = [
        (customer, customer % 3 * 30 + rng.randrange(30))
        for customer in range(30)
        for _ in range(20)
    ]
    original, reordered = (
        collect_sorted_rows(
            product_graph.product_communities(make_sales_facts(spark, rows))
        )
        for rows in (purchases, sorted(purchases))
    )
    assert original == reordered
    assert all(
        product // 30 == community // 30 and size > 1
        for product, community, size in original
    )


def test_detects_planted_communities_despite_hub_product_and_large_basket(spark):
    rng = random.Random(9)
    purchases = [(None, 5), (7, None), (-2, 500)]
    for customer in range(600):
        products = [customer % 5 * 10 + offset for offset in rng.sample(range(10), 4)]
        purchases += [
            (customer, product)
            for product in [*products, rng.choice([99, rng.randrange(50)])]
        ]
    purchases += [(-1, product) for product in rng.sample(range(50), 50)]
    actual = collect_sorted_rows(
        product_graph.product_communities(make_sales_facts(spark, purchases))
    )
    sizes = Counter(community for _, community, _ in actual)
    assert [row[:2] for row in actual[:50]] == [
        (product, product // 10 * 10) for product in range(50)
    ]
    assert actual[-1] == (500, 500, 1)
    assert all(size == sizes[community] for _, community, size in actual)


def test_candidate_label_weight_is_summed_over_all_groups_of_a_node(spark, as_if_large):
    rng = random.Random(12)
    groups = [
        rng.sample(range(30), size) for size in (1, 2, 3, 5, 6, 7, 7, 8, 9, 12, 20, 30)
    ]
    rows = [
        (group, len(nodes), node, node % 10, group + 1)
        for group, nodes in enumerate(groups)
        for node in nodes
    ]
    expected, actual = Counter(), Counter()
    for group, _, node, _, weight in rows:
        for neighbor in set(groups[group]) - {node}:
            expected[node, neighbor % 10] += weight
    members = spark.createDataFrame(
        rows, "group bigint, size bigint, node bigint, community bigint, tie bigint"
    )
    with Scratch(spark, "votes") as scratch:
        labelled = scratch.keep(members.selectExpr("*", "1 AS degree", "3 AS volume"))
        for vote in graphs._votes(
            labelled, 0.0, TableProfile(labelled), scratch
        ).collect():
            actual[vote.node, vote.community] += vote.tally * vote.tie
    assert dict(actual) == {key: expected[key] for key in actual}
    assert (
        all((node, node % 10) in actual for node in range(30))
        and len(actual) > 30 * graphs.LEADERS
    )


def test_approx_distinct_buyers_is_within_tolerance(spark, data_root, awkward_dir):
    for data_dir in (str(data_root / "sf0.1"), awkward_dir):
        emails = defaultdict(list)
        for event in read_rows(data_dir, "sale_events"):
            for period in (
                (f"{event['sent_at']:%Y-%m}", "all") if event["email"] else ()
            ):
                emails[event["category"], period].append(event["email"])
        actual = analysis.approx_distinct_buyers(spark, data_dir).collect()
        assert len(actual) == len(emails)
        for category, period, sales, buyers in actual:
            exact_count = len(set(emails[category, period]))
            assert sales == len(emails[category, period]) and abs(
                buyers - exact_count
            ) <= max(0.05 * exact_count, 2)


def test_price_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(10)
    prices = {
        "large": [round(rng.lognormvariate(3, 1) - 5, 2) for _ in range(60_000)],
        None: [3.0, 0.0],
        "": [1.5],
    }
    rows = [
        (category, str(price))
        for category, values in prices.items()
        for price in [*values, "n/a"]
    ]
    sales = spark.createDataFrame(
        [*rows, ("unpriced", None)], "category string, sale_price string"
    )
    actual = sketches.price_quantiles(sales).collect()
    assert {row.category for row in actual} == set(prices)
    for category, n, *estimates in actual:
        sorted_prices = sorted(prices[category])
        assert n == len(sorted_prices)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in sorted_prices[
                    max(math.floor((q - 0.001) * n) - 1, 0) : math.ceil((q + 0.001) * n)
                    + 1
                ]
            )


def test_geo_rollup_counts_distinct_buyers_with_nulls_and_duplicates(spark):
    # Synthetic sales: buyers span locations, city names repeat across states, and any field may be null or empty.
    rng = random.Random(3)
    geo_columns = ("state", "city", "zipcode")
    values = {
        **dict.fromkeys(geo_columns, (None, "", "a", "A")),
        "email": [*[None, "", "guest"] * 8, *map(str, range(40))],
        "sale_price": (None, "n/a", "10.00"),
    }
    sales = [
        make_sale(
            seq, **{name: rng.choice(choices) for name, choices in values.items()}
        )
        for seq in range(300)
    ]
    sales += sales[:50]
    groups = defaultdict(list)
    for event in sales:
        for depth, level in enumerate(("all", "state", "city", "zip")):
            groups[
                level,
                *(
                    event[name] if n < depth else None
                    for n, name in enumerate(geo_columns)
                ),
            ].append(event)
    expected = []
    for group, events in groups.items():
        buyers = {event["email"] for event in events} - {None, ""}
        n_priced = sum(event["sale_price"] == "10.00" for event in events)
        expected.append(
            (
                *group,
                len(events),
                len(buyers),
                10.0 * n_priced or None,
                6.0 * n_priced or None,
            )
        )
    assert collect_sorted_rows(
        revenue.geo_rollup(make_df(spark, "sale_events", sales).repartition(5))
    ) == sort_rows(expected)
    assert revenue.geo_rollup(make_df(spark, "sale_events", [])).collect() == []
