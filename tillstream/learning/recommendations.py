"""Product recommendations based on the product communities a customer buys from.

A product's score is the probability that the customer's next purchase is in its community, times the product's
share of that community. The probability comes from the customer's history, smoothed towards global popularity, so
customers with little history get the best sellers. Rankings are exact without scoring the full catalogue: products
within a community are ordered by popularity, so the only candidates are the customer's most popular unpurchased
products in each of their communities and overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.product_graph import (
    basket_communities,
    build_purchase_histories,
)
from tillstream.learning.evaluation import Evaluation
from tillstream.plans.concurrent import run_concurrently
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import skew_join
from tillstream.plans.windows import (
    following,
    group_sum,
    row_number,
    sliced_window,
    top_n_per_group,
)

# The global popularity prior has the same weight as this many products in a customer's history.
PRIOR_PRODUCTS = 8

# Small communities predict the next purchase better than large ones, and full convergence is not required.
COMMUNITY_SETTINGS = {"resolution": 6.0, "min_gain": 0.15}


def recommend(history: DataFrame, top_n: int = 5) -> tuple[DataFrame, DataFrame]:
    """Return each customer's recommendations and, as a baseline, the best sellers they have not bought."""
    communities = basket_communities(history, **COMMUNITY_SETTINGS).toDF(
        "product_id", "shelf"
    )
    products = materialize(
        history.groupBy("product_id").count().join(communities, "product_id"), "buyers"
    )
    community_candidates, best_sellers = run_concurrently(
        history.sparkSession,
        lambda: _top_unpurchased_products(history, products, top_n),
        lambda: _top_unpurchased_products(
            history, products.withColumn("shelf", F.lit(0)), top_n
        ),
    )
    prior_weight = f"{PRIOR_PRODUCTS} * count / {max(history.count(), 1)}"
    columns = ("customer_id", "product_id", "basket")
    # A best seller in one of the customer's communities but not in ``community_candidates`` is already outranked.
    scored = (
        community_candidates.selectExpr(
            *columns, f"owned * (count / shelf_total) + {prior_weight} AS weight"
        )
        .union(best_sellers.selectExpr(*columns, prior_weight))
        .groupBy(*columns)
        .agg(F.expr(f"max(weight / (basket + {PRIOR_PRODUCTS})) AS score"))
    )
    return (
        top_n_per_group(
            scored, by=["customer_id"], order=["score DESC", "product_id"], count=top_n
        ),
        best_sellers,
    )


def evaluate_recommendations(
    facts: DataFrame, top_n: int = 5, min_products: int = 3
) -> Evaluation:
    """Compute the hit rate, holding out the latest product of each customer with at least ``min_products``."""
    history = build_purchase_histories(facts)
    is_eligible = f"basket >= {min_products}"
    training = history.withColumn(
        "basket", F.expr(f"basket - CAST({is_eligible} AS int)")
    ).filter("position <= basket")
    holdout = history.filter(f"{is_eligible} AND position = basket").select(
        "customer_id", "product_id"
    )

    recommendations, best_sellers = recommend(training, top_n)
    recommendations = recommendations.join(
        holdout.withColumnRenamed("product_id", "held_out_product"),
        "customer_id",
        "left",
    )
    recommendations = materialize(
        recommendations.select(
            "customer_id", "place", "product_id", "score", "held_out_product"
        ),
        "lists",
    )
    holdout_count, hits, baseline_hits = run_concurrently(
        facts.sparkSession,
        holdout.count,
        recommendations.filter("product_id = held_out_product").count,
        best_sellers.join(holdout, ["customer_id", "product_id"]).count,
    )
    hit_rate, baseline_hit_rate = (
        count / holdout_count if holdout_count else None
        for count in (hits, baseline_hits)
    )
    return Evaluation(
        recommendations, "hit rate", hit_rate, baseline_hit_rate, holdout_count
    )


def _top_unpurchased_products(
    history: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` most popular unpurchased products in each community (``shelf``) a customer buys from.

    Candidates are generated from the gaps between the ranks of the customer's purchased products.
    """
    ranked = sliced_window(
        products,
        by=["shelf"],
        order=["-count", "product_id"],
        rank=row_number(),
        shelf_total=group_sum("count"),
    )
    ranked = materialize(ranked, "ranks")
    group_keys = ["customer_id", "shelf"]
    purchased_ranks = skew_join(
        history, ranked, ["product_id"], spread_by="customer_id"
    ).select(*group_keys, "basket", "rank")
    purchased_ranks = materialize(
        purchased_ranks.union(
            purchased_ranks.selectExpr(*group_keys, "basket", "0L").distinct()
        ),
        "taken-ranks",
    )
    gaps = sliced_window(
        purchased_ranks,
        by=group_keys,
        order=["rank"],
        next=following("rank"),
        owned=group_sum("int(rank > 0)"),
    )
    # With n purchased products, a customer's top unpurchased ranks are all at most n + top_n.
    unpurchased_ranks = gaps.filter(
        f"rank < owned + {top_n} AND NOT next <=> rank + 1"
    ).selectExpr(
        *group_keys,
        "basket",
        "owned",
        f"explode(sequence(rank + 1, least(next - 1, rank + {top_n}))) AS rank",
    )
    top_ranks = materialize(
        top_n_per_group(unpurchased_ranks, by=group_keys, order=["rank"], count=top_n),
        "free-ranks",
    )
    return skew_join(top_ranks, ranked, ["shelf", "rank"], spread_by="customer_id")
