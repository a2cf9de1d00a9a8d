"""Market basket analysis: co-purchased product pairs and frequent category sets.

Enumerating every pair in every basket is infeasible once guest accounts have bought most of the catalogue. Three
optimizations limit the work while keeping counts exact:

* Positional filtering (Xiao et al., 2008). Baskets are ordered by size. If a pair has k common buyers, both products
  have at least k buyers remaining at the first of them, so a large basket emits a pair only when that holds. This
  skips each product's largest baskets. Small baskets are never skipped, so the initial count decides most pairs.
  A join adds the skipped buyers back for the few pairs that could qualify with them.
* Blocking. Products in a large basket are grouped into blocks by similar buyer counts and bounds. A task compares
  two blocks only if they could contain a candidate pair.
* Local aggregation. A pair is counted at its anchor, the product with fewer buyers. Each purchase shuffles its paired
  products as an array, so the many pairs below the threshold are counted and dropped within one task and never
  shuffled as rows.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.customers import HAS_EMAIL
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import TableProfile, skew_join
from tillstream.plans.windows import row_number, sliced_window

# Target number of products per block. Baskets with more products are treated as large.
BLOCK_SIZE = 128
# A product's buyers are counted and looked up in chunks of this size, to spread hot products across tasks.
STRETCH = 4096
# Target number of pairs generated or counted per task, which bounds the size of its aggregation hash table.
TASK_PAIRS = 1 << 19


def distinct_purchases(facts: DataFrame) -> DataFrame:
    """Return distinct non-null (``customer_id``, ``product_id``) pairs, materialized for reuse."""
    pairs = facts.select("customer_id", "product_id").filter(
        "customer_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return materialize(pairs.distinct(), "purchases")


def rank_buyers(purchases: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add each product's total (``buyers``), large-basket (``big_buyers``) and remaining (``to_come``) buyer counts.

    ``to_come`` includes the current buyer, with the largest baskets ordered last. Small baskets need no ranking:
    their ``to_come`` is the product's total buyer count.
    """
    profile = TableProfile(purchases)
    basket_sizes = purchases.groupBy("customer_id").agg(F.expr("count(*) AS basket"))
    items = materialize(
        skew_join(
            purchases,
            basket_sizes,
            ["customer_id"],
            spread_by="product_id",
            profile=profile,
        ),
        "sized",
    )
    items = items.selectExpr("*", f"basket > {block_size} AS is_big")
    buyer_counts = items.groupBy("product_id").agg(
        F.expr("count(*) AS buyers"), F.expr("count_if(is_big) AS big_buyers")
    )
    order = ["-basket", "customer_id"]
    large_basket_items = sliced_window(
        items.filter("is_big"), by=["product_id"], order=order, to_come=row_number()
    )
    all_items = large_basket_items.unionByName(
        items.filter("NOT is_big"), allowMissingColumns=True
    )
    ranked = skew_join(
        all_items,
        materialize(buyer_counts, "counts"),
        ["product_id"],
        spread_by="customer_id",
        profile=profile,
    )
    return materialize(
        ranked.withColumn("to_come", F.coalesce("to_come", "buyers")), "buyers"
    )


def candidate_pairs(items: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return one row per pair of ``items`` in a basket where neither's ``buyers`` exceeds the other's ``reach``.

    The output is partitioned by the pair's ``anchor`` product and a salt derived from the customer (``stretch``).
    """
    products = items.selectExpr(
        "*", "struct(buyers, product_id AS id, big_buyers, reach) AS product"
    )
    small_baskets = products.filter(f"basket <= {block_size}")
    block_pairs = _block_pairs(products.filter(f"basket > {block_size}"), block_size)
    # Size tasks by pair count, because a basket explodes into far more rows than its input size suggests.
    pair_estimates = small_baskets.selectExpr("basket DIV 2 AS pairs").union(
        block_pairs.selectExpr("bigint(size(near)) * size(far)")
    )
    num_pairs = pair_estimates.selectExpr("coalesce(sum(pairs), 0)").first()[0]
    num_tasks = max(
        num_pairs // TASK_PAIRS, items.sparkSession.sparkContext.defaultParallelism
    )
    small_baskets = (
        small_baskets.repartition(num_tasks, "customer_id")
        .groupBy("customer_id")
        .agg(F.expr("collect_list(product) AS near"))
    )
    pair_condition = (
        "one < other AND one.buyers <= other.reach AND other.buyers <= one.reach"
    )
    # Wrap in explode(array(...)) to evaluate the filter once; Spark would recompute a plain column at each use.
    partners_expr = f"explode(array(filter(if(place < size(near), far, near), other -> {pair_condition}))) AS partners"
    return (
        small_baskets.selectExpr("customer_id", "near", "near AS far", "false AS apart")
        .union(block_pairs)
        .selectExpr("*", "posexplode(if(apart, near || far, near)) AS (place, one)")
        .selectExpr(
            "one",
            f"pmod(xxhash64(customer_id), ceil(one.buyers / {STRETCH})) AS stretch",
            partners_expr,
        )
        .filter("size(partners) > 0")
        .selectExpr(
            "*",
            "one.id AS anchor",
            "one.buyers AS anchor_buyers",
            "one.big_buyers AS anchor_big",
        )
        .selectExpr(
            "* EXCEPT (one, partners)",
            "partners.id",
            "partners.buyers",
            "partners.big_buyers",
        )
        .repartition(num_tasks, "anchor", "stretch")
        .selectExpr(
            "anchor",
            "stretch",
            "struct(anchor AS id, anchor_buyers AS buyers, anchor_big AS big_buyers) AS one",
            "explode(arrays_zip(id, buyers, big_buyers)) AS other",
        )
        .selectExpr(
            "*",
            "if(one.id < other.id, one, other) AS a",
            "if(one.id < other.id, other, one) AS b",
        )
        .selectExpr(
            "a.id",
            "b.id",
            "a.buyers",
            "b.buyers",
            "a.big_buyers",
            "b.big_buyers",
            "anchor",
            "stretch",
        )
        .toDF(
            "product_a",
            "product_b",
            "customers_a",
            "customers_b",
            "big_a",
            "big_b",
            "anchor",
            "stretch",
        )
    )


def common_buyers(ranked: DataFrame, candidates: DataFrame, needed: str) -> DataFrame:
    """Return candidate pairs with at least ``needed`` common buyers, with the exact count as ``customers_both``.

    ``needed`` is a SQL expression over ``customers_a`` and ``customers_b``. ``candidates`` must contain a pair for
    exactly those baskets where both products have at least that many buyers remaining.
    """
    pair_columns = ["product_a", "product_b", "customers_a", "customers_b"]
    group_keys = [*pair_columns, "big_a", "big_b"]
    # A pair's skipped buyers are large-basket buyers of both products, and there are fewer than `needed` of them.
    may_qualify = f"count + least(big_a, big_b) >= {needed}"
    pair_counts = (
        candidates.groupBy(*group_keys, "anchor", "stretch")
        .count()
        .filter(f"least(customers_a, customers_b) > {STRETCH} OR {may_qualify}")
        .groupBy(*group_keys)
        .agg(F.expr("sum(count) AS count"))
    )
    pair_counts = materialize(
        pair_counts.filter(may_qualify).selectExpr("*", f"{needed} AS needed"), "pairs"
    )
    unpivot_expr = "stack(2, product_a, product_b, big_a, product_b, product_a, big_b) AS (product_id, partner, big)"
    skipped_ranks = (
        pair_counts.filter("least(big_a, big_b, needed - 1) > 0")
        .selectExpr("*", unpivot_expr)
        .selectExpr(
            *pair_columns,
            "needed",
            "product_id",
            "partner",
            "least(big, needed - 1) AS last",
        )
        .selectExpr("*", f"explode(sequence(1L, last, {STRETCH})) AS start")
        .hint("rebalance", "product_a", "product_b", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {STRETCH - 1}, last))) AS to_come",
        )
    )
    buyers = materialize(
        ranked.filter("is_big").select("product_id", "to_come", "customer_id"),
        "big-buyers",
    )
    partner_buyers = buyers.toDF("partner", "partner_to_come", "customer_id")
    # A buyer skipped for both products matches from both sides, so count only the product_a match.
    skipped_matches = (
        skew_join(skipped_ranks, buyers, ["product_id", "to_come"], spread_by="partner")
        .join(partner_buyers, ["partner", "customer_id"])
        .filter("product_id = product_a OR partner_to_come >= needed")
        .selectExpr(*pair_columns, "1L AS count", "needed")
    )
    partial_counts = pair_counts.select(skipped_matches.columns).union(skipped_matches)
    totals = partial_counts.groupBy(*pair_columns, "needed").agg(
        F.expr("sum(count) AS customers_both")
    )
    return totals.filter("customers_both >= needed").select(
        *pair_columns[:2], "customers_both", *pair_columns[2:]
    )


def bought_together(
    facts: DataFrame, min_customers: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all product pairs with at least ``min_customers`` common buyers, along with their lift."""
    ranked = rank_buyers(distinct_purchases(facts), block_size)
    items = ranked.filter(f"to_come >= {min_customers}").withColumn(
        "reach", F.lit(1 << 62)
    )
    pairs = common_buyers(
        ranked, candidate_pairs(items, block_size), needed=f"{min_customers}L"
    )
    num_customers = ranked.selectExpr("count(DISTINCT customer_id)").scalar()
    lift_expr = "CAST(customers_both AS double) * customers / (CAST(customers_a AS double) * customers_b) AS lift"
    return pairs.withColumn("customers", num_customers).selectExpr(
        "* EXCEPT (customers)", lift_expr
    )


def similar_products(
    facts: DataFrame,
    min_percent: int = 20,
    min_buyers: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all product pairs whose buyer sets have a Jaccard similarity of at least ``min_percent`` percent."""
    # Products with a and b buyers need an overlap of p * (a + b) / (100 + p). Solving for b gives `reach`, the
    # upper bound on the other product's buyer count.
    min_overlap_expr = f"({min_percent} * (customers_a + customers_b) + {99 + min_percent}) DIV {100 + min_percent}"
    reach_expr = f"{100 + min_percent} * to_come DIV {min_percent} - buyers AS reach"
    ranked = rank_buyers(distinct_purchases(facts), block_size)
    items = ranked.selectExpr("*", reach_expr).filter(
        f"least(buyers, reach) >= {min_buyers}"
    )
    similarity_expr = (
        "customers_both / (customers_a + customers_b - customers_both) AS similarity"
    )
    pairs = common_buyers(ranked, candidate_pairs(items, block_size), min_overlap_expr)
    return pairs.selectExpr("product_a", "product_b", "customers_both", similarity_expr)


def frequent_category_sets(
    sales: DataFrame, min_percent: int = 5, min_customers: int = 10
) -> DataFrame:
    """Find frequent sets of categories bought by the same customers, using parallel FP-growth.

    Infrequent categories are dropped before baskets are built, which keeps guest account baskets small.
    """
    pairs = (
        sales.filter(f"{HAS_EMAIL} AND category != ''")
        .select("email", "category")
        .distinct()
    )
    pairs = materialize(pairs, "customer-categories")
    num_rows, num_customers = pairs.selectExpr(
        "count(*)", "count(DISTINCT email)"
    ).first()
    min_count = max(-(-num_customers * min_percent // 100), min_customers)
    if num_customers < min_count:
        itemsets = pairs.limit(0).selectExpr("array(category) AS items", "0L AS freq")
    else:
        frequent_categories = (
            pairs.groupBy("category").count().filter(f"count >= {min_count}")
        )
        filtered_pairs = skew_join(
            pairs,
            frequent_categories,
            ["category"],
            "left_semi",
            spread_by="email",
            profile=TableProfile(pairs, num_rows),
        )
        baskets = filtered_pairs.groupBy("email").agg(
            F.expr("collect_list(category) AS items")
        )
        baskets = materialize(baskets.select("items"), "baskets")
        # Subtract 0.5 so floating-point rounding of the support fraction cannot change the count threshold.
        min_support = (min_count - 0.5) / max(baskets.count(), min_count)
        num_tasks = sales.sparkSession.sparkContext.defaultParallelism
        itemsets = (
            FPGrowth(minSupport=min_support, numPartitions=num_tasks)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.selectExpr(
        "sort_array(items) AS categories",
        "size(items) AS set_size",
        "freq AS customers",
        f"freq / {max(num_customers, 1)} AS support",
    )


def _block_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Return the pairs of blocks (``near``, ``far``) that could contain a candidate pair.

    Products are first grouped into buckets (``kind``), each covering a narrow range of ``buyers`` and ``reach``.
    """
    bucket_expr = "xxhash64(customer_id, floor(8 * ln(buyers)), floor(8 * ln(reach)), buyers <= reach) AS kind"
    items = items.selectExpr("*", bucket_expr)
    keys = ["customer_id", "kind"]
    agg_exprs = (
        f"ceil(count(*) / {block_size}) AS blocks",
        "min(buyers) AS buyers",
        "max(reach) AS reach",
    )
    buckets = items.groupBy(*keys, F.expr("buyers <= reach AS is_open")).agg(
        *map(F.expr, agg_exprs)
    )
    buckets = materialize(buckets, "kinds")
    blocks = (
        skew_join(items, buckets.select(*keys, "blocks"), keys, spread_by="product_id")
        .groupBy(*keys, F.expr("pmod(xxhash64(product_id), blocks) AS block"))
        .agg(F.expr("collect_list(product) AS near"))
    )
    # If both products have reach < buyers, they cannot both be within the other's reach.
    pair_condition = (
        "buyers <= other.reach AND other.buyers <= reach AND (is_open OR other.is_open)"
    )
    return (
        buckets.join(
            buckets.selectExpr("customer_id", "struct(*) AS other"), "customer_id"
        )
        .filter(f"kind <= other.kind AND {pair_condition}")
        .selectExpr(
            "*", "other.kind AS far_kind", "explode(sequence(0L, blocks - 1)) AS block"
        )
        .join(blocks, [*keys, "block"])
        .selectExpr(
            "*",
            "explode(sequence(if(kind = far_kind, block, 0L), other.blocks - 1)) AS far_block",
        )
        .join(
            blocks.toDF("customer_id", "far_kind", "far_block", "far"),
            ["customer_id", "far_kind", "far_block"],
        )
        .selectExpr(
            "customer_id",
            "near",
            "far",
            "kind != far_kind OR block != far_block AS apart",
        )
    )
