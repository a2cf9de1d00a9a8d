"""Graph algorithms as iterative joins. Each iteration is written to shared storage to truncate its lineage."""

from __future__ import annotations

import itertools
import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.ballots import (
    aggregate_votes,
    build_large_group_votes,
    node_salt_count,
    build_small_group_payloads,
    count_vote_tasks,
)
from tillstream.plans.scratch import Scratch, cached, materialize
from tillstream.plans.sizes import fits_broadcast
from tillstream.plans.skew import TableProfile, skew_join

# Number of PageRank steps planned as a single job between convergence checks.
STEPS_PER_PASS = 4

# Number of candidate labels a group proposes to its nodes per iteration. Standard label propagation proposes one.
LEADERS = 4

# Groups up to this size send all of their label counts to each member in a single row.
SMALL_GROUP = 256


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, given edges between ``node`` and ``other``.

    The smallest node itself has no output row. Alternates the large-star and small-star operations (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Each iteration roughly halves every path, never increases
    the edge count, and needs only each node's minimum neighbour rather than its full adjacency list.
    """
    checkpoints = Scratch(links.sparkSession, "components", newest=1)
    oriented = links.filter("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = checkpoints.keep(oriented.distinct())
    while True:
        symmetric = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        degrees = symmetric.groupBy("node").agg(
            F.expr("count(*) AS links"), F.expr("count_if(other < node) AS downward")
        )
        row_count, unconverged_count = degrees.selectExpr(
            "sum(links)", "count_if(downward > 0 AND links > 1)"
        ).first()
        if not unconverged_count:
            return edges.selectExpr("high AS node", "low AS component")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = _with_min_neighbour(
            symmetric.filter("other > node"),
            symmetric.filter("other < node"),
            TableProfile(symmetric, row_count),
        )
        relinked = checkpoints.keep(
            large_star.selectExpr("other AS node", "coalesce(lowest, node) AS other")
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        small_star = _with_min_neighbour(
            relinked, relinked, TableProfile(relinked, row_count // 2)
        )
        edges = checkpoints.keep(
            small_star.selectExpr(
                "if(other = lowest, node, other) AS high", "lowest AS low"
            ).distinct()
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each ``node`` with its ``out_weight`` and weighted PageRank ``score``, accurate to ``tolerance``.

    ``edges`` must have ``source``, ``target`` and ``weight`` columns and exactly one self-loop per node, of weight 0.
    The self-loop carries the node's previous score forward, so each step needs only one join and one aggregation.

    Teleportation and dangling nodes give every node the same base score b, and any b converges to the true scores
    up to a constant factor, so b can stay fixed during a pass. Once no score changes by more than e * b in a step,
    every score has a relative error of at most e. This bounds the error per node, not just the total error.
    """
    edges, profile = _with_out_weights(edges)
    transitions = edges.selectExpr(
        "source",
        "target",
        "out_weight",
        "coalesce(try_divide(weight, out_weight), 0) AS share",
    )
    checkpoints = Scratch(edges.sparkSession, "page-rank", newest=1)
    # Any initial scores converge, but a node's out-weight is a good estimate and saves a pass.
    self_loops = transitions.filter("source = target")
    scores = checkpoints.keep(
        self_loops.selectExpr(
            "source", "out_weight", "out_weight + 3d AS score", "0d AS before"
        )
    )
    base_score = 0.0
    while True:
        node_count, total_score, dangling_score, max_delta = scores.selectExpr(
            "count(*)",
            "sum(score)",
            "sum(if(out_weight = 0, score, 0))",
            "max(abs(score - before))",
        ).first()
        # Normalizing by the total score can double the error.
        if node_count == 0 or max_delta <= base_score * tolerance / (2 + tolerance):
            return scores.selectExpr(
                "source AS node",
                "out_weight",
                f"score / {total_score or 1!r}d AS score",
            )
        base_score = (
            (1 - damping) * total_score + damping * dangling_score
        ) / node_count
        # Spark cannot estimate the size of later steps' scores, but they have the same rows as the materialized ones.
        can_broadcast = fits_broadcast(scores)
        for _ in range(STEPS_PER_PASS):
            source_scores = scores.select("source", "score")
            if can_broadcast:
                contributions = transitions.join(F.broadcast(source_scores), "source")
            else:
                contributions = skew_join(
                    transitions,
                    source_scores,
                    ["source"],
                    spread_by="target",
                    profile=profile,
                )
            scores = contributions.groupBy(F.expr("target AS source")).agg(
                F.expr("max(if(source = target, out_weight, NULL)) AS out_weight"),
                F.expr(f"{base_score!r}d + {damping!r}d * sum(score * share) AS score"),
                F.expr("max(if(source = target, score, NULL)) AS before"),
            )
        scores = checkpoints.keep(scores)


def detect_communities(
    memberships: DataFrame, resolution: float = 2.0, min_gain: float = 0.03
) -> DataFrame:
    """Assign each ``node`` a ``community`` by label propagation over shared groups (Barber and Clark, 2009).

    ``memberships`` has one row per ``group`` and ``node``, with the group's ``size``. A group links each pair of its
    nodes with weight 1 / sqrt(size - 1), but the pairs are never generated. In each iteration, every group counts
    its nodes' labels and proposes the top ones as candidates. A node computes exact weights for its current label
    and each candidate across all of its groups, including those that did not propose the label. It adopts the label
    whose weight most exceeds ``resolution`` times the expected weight, which stops a hub from merging the graph into
    one community. Each iteration skips a quarter of the nodes, chosen by hash, because two neighbours could otherwise
    swap labels indefinitely. Iteration stops when the relative modularity gain falls below ``min_gain``.
    """
    profile = TableProfile(memberships)
    # Partition the memberships once so that, whatever their size, each iteration shuffles only the labels to them.
    salted = memberships.select(
        "group",
        "size",
        "node",
        F.pmod(F.hash("group"), node_salt_count(profile)).alias("part"),
    )
    # Spark does not treat a single partition as partitioned by key and would reshuffle it for every join.
    with cached(
        salted.repartition(
            max(count_vote_tasks(memberships, profile), 2), "node", "part"
        )
    ) as salted:
        return _propagate_labels(salted, profile, resolution, min_gain)


def _propagate_labels(
    memberships: DataFrame, profile: TableProfile, resolution: float, min_gain: float
) -> DataFrame:
    """Run the iterations of ``detect_communities`` on memberships partitioned by ``node`` and ``part``."""
    spark = memberships.sparkSession
    checkpoints = Scratch(spark, "communities", newest=1)
    # Weights are integer millionths, so sums are exact and ties do not depend on summation order.
    weight_sql = "bigint(1e6 / sqrt(greatest(size - 1, 1)))"
    degree_sql = f"sum(CAST({weight_sql} * (size - 1) AS decimal(20))) AS degree"
    degrees = materialize(
        memberships.groupBy("node").agg(
            F.expr(degree_sql), F.expr("count(*) AS count")
        ),
        "degrees",
    )
    nodes = degrees.selectExpr("node", "degree", "node AS community")
    node_count, total_degree = nodes.selectExpr("count(*)", "sum(degree)").first()
    expected_weight_sql = (
        f"{resolution}d * degree * (volume - if(is_own, degree, 0)) / {total_degree}"
    )
    best_modularity, evaluate_all = -math.inf, False
    for iteration in itertools.count() if total_degree else ():
        is_skipped = f"pmod(xxhash64(node, {iteration}), 4) = 0"
        with Scratch(spark, "tallies") as scratch:
            volumes = scratch.keep(
                nodes.groupBy("community").agg(F.expr("sum(degree) AS volume"))
            )
            with_volumes = partial(
                skew_join,
                table=volumes,
                keys=["community"],
                spread_by="node",
                profile=TableProfile(nodes, node_count),
            )
            labels = scratch.keep(
                with_volumes(nodes).selectExpr(
                    "node", "community", "double(volume) AS volume"
                )
            )
            labels = labels.withColumn(
                "part", F.explode(F.sequence(F.lit(0), node_salt_count(profile) - 1))
            )
            labelled = memberships.join(
                labels.hint("shuffle_hash"), ["node", "part"]
            ).drop("part")
            labelled, idle = labelled.withColumn("tie", F.expr(weight_sql)), (
                "false" if evaluate_all else is_skipped
            )
            votes = _votes(
                labelled,
                resolution / float(total_degree),
                profile,
                scratch,
                degrees,
                idle,
            )
            weights = votes.groupBy("node", "community", "is_own").agg(
                F.expr("sum(tally * tie) AS weight")
            )
            best_labels = (
                skew_join(
                    with_volumes(weights),
                    degrees,
                    ["node"],
                    spread_by="community",
                    profile=profile,
                )
                .selectExpr("*", f"weight - {expected_weight_sql} AS excess")
                .groupBy("node", "degree")
                .agg(
                    F.expr(
                        "max_by(community, (excess, is_own, xxhash64(community))) AS best"
                    ),
                    F.expr("max_by(community, is_own) AS own"),
                    F.expr("max_by(excess, is_own) AS held"),
                )
            )
            nodes = checkpoints.keep(
                best_labels.selectExpr("*", f"if({is_skipped}, own, best) AS community")
            )
        modularity, unconverged_count = nodes.selectExpr(
            f"sum(held) / {total_degree}", "count_if(best != own)"
        ).first()
        if (evaluate_all and not unconverged_count) or (
            modularity > 0 and modularity - best_modularity < min_gain * modularity
        ):
            break
        # Skipped nodes evaluate candidate labels only once all other nodes are stable, to confirm convergence.
        best_modularity = max(best_modularity, modularity)
        evaluate_all = not unconverged_count
    return nodes.select("node", "community")


def _votes(
    labelled: DataFrame,
    chance: float,
    profile: TableProfile,
    scratch: Scratch,
    degrees: DataFrame | None = None,
    idle: str = "false",
) -> DataFrame:
    """Return votes for each node's current and candidate labels. A label's weight is the sum of ``tally * tie``.

    If ``degrees`` provides each node's ``degree`` and group ``count``, candidates that cannot win are pruned.
    Nodes matching the SQL predicate ``idle`` evaluate only their current label.
    """
    if degrees is None:
        degrees = (
            labelled.groupBy("node").count().selectExpr("*", "double(NULL) AS degree")
        )
    large_groups = labelled.filter(f"size > {SMALL_GROUP}")
    large_groups = skew_join(
        large_groups,
        degrees.select("node", "count"),
        ["node"],
        spread_by="group",
        profile=profile,
    )
    # Each member of a large group either scans the group's labels or looks up its own candidates, whichever are fewer,
    # so that neither hub nodes nor very large groups cause a row explosion.
    large_groups = scratch.keep(
        large_groups.selectExpr(
            "* EXCEPT (count)", f"size > {LEADERS} * count AS looks_up"
        )
    )
    label_counts = scratch.keep(
        large_groups.groupBy("group", "size", "community", "volume").agg(
            F.expr("count(*) AS tally")
        )
    )
    small_group_payloads = build_small_group_payloads(
        labelled.filter(f"size <= {SMALL_GROUP}"), chance, LEADERS, idle, profile
    )
    large_group_votes = build_large_group_votes(
        large_groups, label_counts, chance, LEADERS, idle, profile
    )

    # A group adds size - 1 times as much to a label's volume as to its weight, which bounds the weight from lookups.
    lookup_members = large_groups.filter("looks_up")
    lookup_bounds = lookup_members.groupBy("node").agg(
        F.expr("1 / (min(size) - 1) AS slack")
    )
    pruning_factors = degrees.join(lookup_bounds, "node", "left").selectExpr(
        "node", f"{chance!r}d * degree AS pull", "coalesce(slack, 0) AS slack"
    )
    candidates = scratch.keep(
        aggregate_votes(
            small_group_payloads, large_group_votes, pruning_factors, profile
        )
    )
    lookups = skew_join(
        candidates,
        lookup_members.select("node", "group", "tie"),
        ["node"],
        spread_by="community",
        profile=profile,
    )
    matched = skew_join(
        lookups,
        label_counts.drop("size", "volume"),
        ["group", "community"],
        spread_by="node",
    )
    key_columns = ("node", "community", "is_own")
    lookup_votes = matched.selectExpr(
        *key_columns, "tie", "tally - int(is_own) AS tally"
    )
    return lookup_votes.union(
        candidates.selectExpr(*key_columns, "weight AS tie", "1L AS tally")
    )


def _with_out_weights(edges: DataFrame) -> tuple[DataFrame, TableProfile]:
    """Add each source's ``out_weight`` to the edges, materialize them for reuse, and return them with their profile."""
    with Scratch(edges.sparkSession, "edges") as scratch:
        edges = scratch.keep(edges)
        out_weights = edges.groupBy("source").agg(F.expr("sum(weight) AS out_weight"))
        weighted = materialize(
            skew_join(edges, out_weights, ["source"], spread_by="target"), "edges"
        )
    return weighted, TableProfile(weighted)


def _with_min_neighbour(
    edges: DataFrame, neighbours: DataFrame, profile: TableProfile
) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(F.expr("min(other) AS lowest"))
    return skew_join(
        edges, min_neighbours, ["node"], "left", spread_by="other", profile=profile
    )
