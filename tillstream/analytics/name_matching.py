"""Fuzzy matching of customers at the same address whose names differ by a typo.

Most addresses have only a few names, which are compared pairwise. A parcel depot can hold a third of all names,
so high-volume addresses use blocking to generate candidate pairs. No blocking step can miss a match:

1. Two edits affect at most two of a name's five segments, so the other three appear unchanged in any match.
2. If many names also share those three segments, as numbered accounts do, the remaining two are split again in
   the same way until the remainder is short.
3. Short remainders are matched by deletion signatures: two strings within the edit limit become equal after
   deleting at most two characters from each.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import folded, natural_key
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import TableProfile, skew_join

MAX_EDITS = 2
NAME_SEGMENTS = 5

# Blocks of up to this many names are compared pairwise without further filtering.
MAX_PAIRWISE_NAMES = 32
# The number of deletion signatures is quadratic in string length, so longer strings are segmented again first.
SHORT_TEXT_LENGTH = 16


def near_duplicate_customers(
    customers: DataFrame, max_pairwise_names: int = MAX_PAIRWISE_NAMES
) -> DataFrame:
    """Return all pairs of customers at the same address whose full names are at most two edits apart."""
    normalized_columns = {
        field: folded(f"customer_{field}")
        for field in ("first_name", "last_name", "zip_code", "street")
    }
    customer_names = (
        customers.withColumns(normalized_columns)
        .withColumn("address", natural_key(["street", "zip_code"]))
        .selectExpr(
            "customer_id", "address", "concat(first_name, ' ', last_name) AS name"
        )
    )
    customer_names = materialize(customer_names, "people").filter(
        "address IS NOT NULL AND name IS NOT NULL"
    )
    profile = TableProfile(customer_names)

    def with_customer_ids(pairs: DataFrame, alias: str) -> DataFrame:
        matched = skew_join(
            customer_names,
            pairs,
            ["address", "name"],
            spread_by="customer_id",
            profile=profile,
        )
        return matched.withColumnRenamed("customer_id", alias)

    similar_names = with_customer_ids(
        _find_similar_names(customer_names, profile, max_pairwise_names), "one"
    )
    pairs = with_customer_ids(
        similar_names.selectExpr("address", "other_name AS name", "edits", "one"),
        "other",
    )
    return pairs.filter("edits > 0 OR one < other").selectExpr(
        "least(one, other) AS customer_a", "greatest(one, other) AS customer_b", "edits"
    )


def _find_similar_names(
    customer_names: DataFrame, profile: TableProfile, max_pairwise_names: int
) -> DataFrame:
    """Return each similar ``name``/``other_name`` pair once per ``address``. A duplicated name pairs with itself."""
    distinct_names = customer_names.groupBy("address", "name").agg(
        F.expr("min(customer_id) AS id"), F.expr("count(*) AS copies")
    )
    shared_addresses = customer_names.groupBy("address").count().filter("count > 1")
    names = materialize(
        skew_join(
            distinct_names,
            shared_addresses,
            ["address"],
            spread_by="id",
            profile=profile,
        ),
        "names",
    )

    small_blocks = names.filter(f"count <= {max_pairwise_names}").selectExpr(
        "id", "xxhash64(address) AS signature"
    )
    candidates = _join_on_signature(small_blocks, small_blocks)
    large_blocks = names.filter(f"count > {max_pairwise_names}")
    if not large_blocks.isEmpty():
        candidates = candidates.union(
            find_candidates_by_signature(large_blocks, max_pairwise_names)
        )
    scored_pairs = (
        candidates.distinct()
        .join(names, "id")
        .join(
            names.selectExpr("id AS other_id", "address", "name AS other_name"),
            ["other_id", "address"],
        )
        .selectExpr(
            "address",
            "name",
            "other_name",
            f"levenshtein(name, other_name, {MAX_EDITS}) AS edits",
        )
    )
    return scored_pairs.filter("edits >= 0").union(
        names.filter("copies > 1").selectExpr("address", "name", "name", "0")
    )


def find_candidates_by_signature(
    names: DataFrame, max_pairwise_names: int = MAX_PAIRWISE_NAMES
) -> DataFrame:
    """Return candidate ``id``/``other_id`` pairs that cover all similar names at the same ``address``."""
    num_partitions = names.sparkSession.sparkContext.defaultParallelism
    candidate_dfs = []
    texts = names.selectExpr(
        "id", "name", "xxhash64(address) AS place", "length(name) AS size"
    )
    while True:
        signatures = _segment_signatures(texts.repartition(num_partitions, "id"))
        frequent_signatures = (
            signatures.filter("is_own")
            .groupBy("signature")
            .count()
            .filter(f"count > {max_pairwise_names}")
        )
        frequent_signatures = materialize(frequent_signatures, "common-pieces")
        signatures = skew_join(
            signatures, frequent_signatures, ["signature"], "left", spread_by="id"
        )
        rare_signatures = signatures.filter("count IS NULL")
        candidate_dfs.append(
            _join_on_signature(rare_signatures, rare_signatures.filter("is_own"))
        )
        if frequent_signatures.isEmpty():
            break
        texts = _strip_common_affixes(
            signatures.filter("count > 0").selectExpr(
                "id", "rest AS name", "signature AS place"
            )
        )
        deletions = _deletion_signatures(
            texts.filter(f"size <= {SHORT_TEXT_LENGTH + MAX_EDITS}").repartition(
                num_partitions, "id"
            )
        )
        candidate_dfs.append(_join_on_signature(deletions, deletions))
        texts = texts.filter(f"size > {SHORT_TEXT_LENGTH}")
        if texts.isEmpty():
            break
    return reduce(DataFrame.union, candidate_dfs)


def _strip_common_affixes(texts: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all strings in a block (``place``). Edit distances are unaffected."""

    def common_prefix_length_sql(text_sql: str) -> str:
        prefixes_match = f"left(min({text_sql}), n) = left(max({text_sql}), n)"
        return (
            f"array_max(filter(sequence(0, min(length(name))), n -> {prefixes_match}))"
        )

    texts = materialize(texts.distinct(), "look-alikes")
    aggregations = (
        f"{common_prefix_length_sql('name')} AS head",
        f"{common_prefix_length_sql('reverse(name)')} AS tail",
        "min(length(name)) AS shortest",
    )
    with_affixes = skew_join(
        texts,
        texts.groupBy("place").agg(*map(F.expr, aggregations)),
        ["place"],
        spread_by="id",
    )
    with_lengths = with_affixes.selectExpr(
        "*", "length(name) - least(head + tail, shortest) AS size"
    )
    return materialize(
        with_lengths.selectExpr(
            "id", "substr(name, head + 1, size) AS name", "place", "size"
        ),
        "look-alikes",
    )


def _segment_signatures(names: DataFrame) -> DataFrame:
    """Emit a ``signature`` for each way to derive a name from an equal-length or shorter one by editing two segments.

    ``is_own`` marks signatures where neither segment changes length. ``rest`` is the two segments concatenated.
    """
    edit_patterns = ", ".join(
        f"({first}, {second}, {first_delta}, {first_delta + second_delta})"
        for first, second in combinations(range(NAME_SEGMENTS), 2)
        for first_delta, second_delta in product(
            range(-MAX_EDITS, MAX_EDITS + 1), repeat=2
        )
        if abs(first_delta) + abs(second_delta) <= MAX_EDITS
        and first_delta + second_delta >= 0
    )

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * shorter DIV {NAME_SEGMENTS})"

    prefix = f"left(name, {offset_sql('first')})"
    infix = f"substr(name, {offset_sql('first + 1')} + shift + 1, {offset_sql('second')} - {offset_sql('first + 1')})"
    suffix = f"right(name, shorter - {offset_sql('second + 1')})"
    lengths = [
        f"{offset_sql(f'{segment} + 1')} - {offset_sql(segment)}"
        for segment in ("first", "second")
    ]
    remainder = f"""concat(substr(name, {offset_sql("first")} + 1, {lengths[0]} + shift),
        substr(name, {offset_sql("second")} + shift + 1, {lengths[1]} + growth - shift)) AS rest"""
    return (
        names.selectExpr(
            "*", f"inline(array({edit_patterns})) AS (first, second, shift, growth)"
        )
        .selectExpr("*", "size - growth AS shorter")
        .selectExpr(
            "id",
            remainder,
            "shift = 0 AND growth = 0 AS is_own",
            f"xxhash64(place, shorter, first, second, {prefix}, {infix}, {suffix}) AS signature",
        )
    )


def _deletion_signatures(names: DataFrame) -> DataFrame:
    """Emit a ``signature`` for each way to delete up to two characters from a name."""
    return (
        names.selectExpr("*", "explode(sequence(1, size + 1)) AS first")
        .selectExpr("*", "overlay(name, '', first, 1) AS shorter")
        .selectExpr(
            "id",
            "place",
            "shorter",
            "explode(sequence(first, greatest(first, size))) AS second",
        )
        .selectExpr(
            "id", "xxhash64(place, overlay(shorter, '', second, 1)) AS signature"
        )
    )


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ID pairs that share a signature, with ``id`` less than ``other_id``."""
    # Avoid broadcasting either side: Spark estimates their size from the names, but there are far more signatures.
    matched = left.hint("merge").join(
        right.selectExpr("id AS other", "signature"), "signature"
    )
    return matched.filter("id != other").selectExpr(
        "least(id, other) AS id", "greatest(id, other) AS other_id"
    )
