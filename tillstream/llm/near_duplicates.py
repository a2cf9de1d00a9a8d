"""Find near-duplicate documents as the connected components of a word-shingle similarity graph.

Documents with identical shingle sets are deduplicated before any comparison. The rest are candidates if they share
an LSH bucket, that is, one band of their MinHash signatures. Candidates are grouped into cells of bounded size and
verified per cell (see ``minhash``); a cell emits only edges that merge two components. There are two passes:

1. Each candidate is compared with its pivot, the lowest id in any of its buckets. This takes linear time and
   resolves most components.
2. Buckets that still span several components are partitioned and compared one partition pair at a time, skipping
   pairs within their largest component. This covers every candidate pair that could change the result, regardless
   of bucket size.

In both passes, the ``crowd`` column is the blocking key: it identifies a block of candidates to compare.

Pages built from the same template share buckets without being near duplicates. To avoid comparing them all pairwise,
large blocks are first pruned with an exact similarity bound that rules out pairs with too many exclusive shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.graphs import connected_components
from tillstream.llm.arrays import extend, slices
from tillstream.llm.corpus import filter_by_keys, frugal_execution, select_text_columns
from tillstream.llm.minhash import MinHash
from tillstream.plans.scratch import Scratch, materialize
from tillstream.plans.sizes import prefilter_by_keys
from tillstream.plans.skew import TableProfile, skew_join

# Target number of documents and shingles per partition of a candidate block. A cell holds one or two partitions.
PART_DOCS = 256
PART_SHINGLES = 500_000

# With at most this many partitions outside its largest component, a block is cheaper to compare than to prune first.
FEW_PARTS = 4


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), part_docs: int = PART_DOCS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's lowest id) and ``kept`` flag.

    Every edge is verified on the full shingle sets, and the threshold is inclusive. Texts without words and rows
    with a null id are never linked and always kept; the latter have a null component. Duplicate rows each get the
    same result. Different texts that share an id may cause their components to merge.
    """
    spark = docs.sparkSession
    rows = select_text_columns(docs)
    with Scratch(spark, "near-duplicates") as scratch, frugal_execution(spark):
        hashed = rows.mapInArrow(
            partial(_compute_signatures, minhash),
            "doc_id long, size long, digest binary, buckets array<long>",
        )
        hashed = scratch.keep(hashed)
        is_linkable = F.expr("size > 0 AND doc_id IS NOT NULL")
        set_aggs = [F.first(name).alias(name) for name in ("size", "buckets")]
        sets = scratch.keep(
            hashed.filter(is_linkable)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), *set_aggs)
        )
        members = scratch.keep(_shared_buckets(sets))

        cells = scratch.keep(_partition_by_pivot(members, part_docs))
        components = connected_components(_verify(cells, rows, minhash))
        unresolved = scratch.keep(_unresolved_members(members, components))
        if not unresolved.isEmpty():
            pair_cells = _build_partition_pairs(
                _prune_candidates(unresolved, rows, minhash, part_docs, scratch),
                part_docs,
                scratch,
            )
            edges = _verify(scratch.keep(pair_cells), rows, minhash)
            components = connected_components(edges.union(components))

        labels = sets.join(components, "node", "left").selectExpr(
            "digest", "coalesce(component, node) AS component_id"
        )
        labelled = skew_join(
            hashed.filter(is_linkable), labels, ["digest"], spread_by="doc_id"
        )
        result = labelled.unionByName(
            hashed.filter(~is_linkable).withColumn("component_id", F.col("doc_id"))
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "component_id",
            "doc_id <=> component_id AS kept",
        ]
        return materialize(result.selectExpr(*columns), "near-duplicates")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping a single copy of the row with the lowest id in each component."""
    labelled = find_near_duplicates(docs, minhash).filter("doc_id IS NOT NULL")
    ids = labelled.groupBy("doc_id").agg(
        F.expr("max(kept) AS kept"), F.expr("count(*) AS copies")
    )
    ids = materialize(ids.filter("NOT kept OR copies > 1"), "duplicates")
    unique_docs = filter_by_keys(
        docs, F.col("doc_id"), ids.select("doc_id"), "left_anti"
    )
    if ids.filter("kept").isEmpty():
        return unique_docs
    duplicates = filter_by_keys(
        docs, F.col("doc_id"), ids.filter("kept").select("doc_id"), "left_semi"
    )
    rows = duplicates.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    deduplicated = rows.groupBy("doc_id", "text_hash").agg(
        F.expr("min_by(row, xxhash64(to_json(row))) AS row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_signatures(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = minhash.shingle_sets(batch["text"])
        buckets = minhash.buckets(minhash.signatures(sets)).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1) * minhash.bands, buckets.ravel()
                ),
            }
        )


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, each with its bucket's lowest id as ``pivot``."""
    entries = sets.selectExpr("node", "size", "explode(buckets) AS bucket")
    bounds = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("highest")
    )
    return skew_join(
        entries,
        bounds.filter("pivot < highest").drop("highest"),
        ["bucket"],
        spread_by="node",
    )


def _parts(
    part_docs: int, docs_expr: str = "count(*)", shingles_expr: str = "sum(size)"
) -> Column:
    return F.expr(
        f"CAST(ceil(greatest(({docs_expr}) / {part_docs}, ({shingles_expr}) / {PART_SHINGLES})) AS int)"
    )


def _partition_by_pivot(members: DataFrame, part_docs: int) -> DataFrame:
    """Hash-partition each pivot's candidates and replicate the pivot to every partition."""
    blocks = (
        members.groupBy("node", "size")
        .agg(F.min("pivot").alias("crowd"))
        .filter("crowd != node")
    )
    part_counts = blocks.groupBy("crowd").agg(_parts(part_docs).alias("parts"))
    candidates = skew_join(blocks, part_counts, ["crowd"], spread_by="node")
    partitioned = candidates.selectExpr(
        "crowd", "node", "CAST(pmod(xxhash64(node), parts) AS int) AS part"
    ).union(
        part_counts.selectExpr(
            "crowd", "crowd AS node", "explode(sequence(0, parts - 1)) AS part"
        )
    )
    return partitioned.selectExpr(
        "xxhash64(crowd, part) AS cell", "node", "node AS component", "part"
    )


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, blocked by each bucket's lowest component."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    bounds = labelled.groupBy("bucket").agg(
        F.min("component").alias("crowd"), F.max("component").alias("highest")
    )
    unresolved = skew_join(
        labelled,
        bounds.filter("crowd < highest"),
        ["bucket"],
        spread_by="node",
        profile=TableProfile(members),
    )
    return unresolved.select("crowd", "node", "size", "component").distinct()


def _prune_candidates(
    unresolved: DataFrame,
    rows: DataFrame,
    minhash: MinHash,
    part_docs: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the members that may still match, flagging as ``is_remote`` those that cannot match one another.

    A document's exclusive (``own``) shingles appear in no other document of a large block, so they count towards
    every pairwise union and no intersection. Counting them takes linear time and is done only for blocks that would
    produce many partition pairs.
    """
    unpruned = unresolved.withColumn("is_remote", F.lit(False))
    large_blocks = scratch.keep(
        _plan_partitions(unpruned, part_docs)
        .filter(F.col("open") > FEW_PARTS)
        .select("crowd", "smallest")
    )
    if large_blocks.isEmpty():
        return unpruned
    large_block_members = scratch.keep(
        skew_join(unresolved, large_blocks, ["crowd"], spread_by="node")
    )
    with_counts = large_block_members.join(
        _count_exclusive_shingles(
            large_block_members.select("node").distinct(), rows, minhash
        ),
        "node",
    )

    def can_match(union_size: str) -> Column:
        return F.expr(
            f"(size - own) * {minhash.ratio.denominator}BD >= ({union_size}) * {minhash.ratio.numerator}BD"
        )

    candidates = with_counts.filter(
        can_match("greatest(size, smallest + own)")
    ).withColumn("is_remote", ~can_match("size + own"))
    small_block_members = skew_join(
        unpruned, large_blocks, ["crowd"], "left_anti", spread_by="node"
    )
    return scratch.keep(
        small_block_members.unionByName(candidates.select(*small_block_members.columns))
    )


def _count_exclusive_shingles(
    nodes: DataFrame, rows: DataFrame, minhash: MinHash
) -> DataFrame:
    """Count the shingles exclusive to each of the ``nodes``, taking the minimum if several texts share an id."""
    texts = prefilter_by_keys(rows.withColumnRenamed("doc_id", "node"), nodes).join(
        nodes, "node", "left_semi"
    )
    owners = texts.mapInArrow(
        partial(_shingle_owners, minhash),
        "shingle long, node long, low long, high long",
    )
    bounds = owners.groupBy("shingle").agg(
        *map(F.expr, ("min(node) AS node", "min(low) AS low", "max(high) AS high"))
    )
    counts_per_text = bounds.filter("low = high").groupBy("node", "low").count()
    return counts_per_text.groupBy("node").agg(F.expr("min(count) - 1 AS own"))


def _shingle_owners(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's distinct shingles with the minimum and maximum fingerprint of the texts containing them.

    Each text's fingerprint is added as a sentinel shingle, so texts with no exclusive shingles still get a count.
    """
    for batch in slices(batches):
        sets, nodes = minhash.shingle_sets(batch["text"]), batch["node"].to_numpy()
        fingerprints = extend(
            np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64),
            nodes.view(np.uint64),
        )
        shingles = np.concatenate([fingerprints, *sets]).view(np.int64)
        row_indices = np.arange(len(sets))
        order = np.argsort(shingles)
        owner = np.append(
            row_indices,
            np.repeat(row_indices, [len(shingle_set) for shingle_set in sets]),
        )[order]
        distinct, starts = np.unique(shingles[order], return_index=True)
        low, high = (
            ufunc.reduceat(fingerprints.view(np.int64)[owner], starts)
            for ufunc in (np.minimum, np.maximum)
        )
        yield pa.record_batch(
            {
                "shingle": distinct,
                "node": nodes[owner[starts]],
                "low": low,
                "high": high,
            }
        )


def _plan_partitions(unresolved: DataFrame, part_docs: int) -> DataFrame:
    """Compute each block's ``smallest`` set size, its largest component (``core``), and the partition counts for
    core members (``inside``), non-core members flagged ``is_remote`` (``remote``), and the rest (``open``).
    """
    sizes = unresolved.groupBy("crowd", "component").agg(
        F.expr("count(*) AS docs"),
        F.expr("sum(size) AS shingles"),
        F.expr("count_if(is_remote) AS remote_docs"),
        F.expr("sum(if(is_remote, size, 0)) AS remote_shingles"),
        F.expr("min(size) AS smallest"),
    )

    def get_core_value(expr: str) -> str:
        return f"max_by({expr}, struct(docs, shingles, component))"

    def sum_non_core(expr: str) -> str:
        return f"sum({expr}) - {get_core_value(expr)}"

    return sizes.groupBy("crowd").agg(
        F.min("smallest").alias("smallest"),
        F.expr(get_core_value("component")).alias("core"),
        _parts(part_docs, get_core_value("docs"), get_core_value("shingles")).alias(
            "inside"
        ),
        _parts(
            part_docs, sum_non_core("remote_docs"), sum_non_core("remote_shingles")
        ).alias("remote"),
        _parts(
            part_docs,
            sum_non_core("docs - remote_docs"),
            sum_non_core("shingles - remote_shingles"),
        ).alias("open"),
    )


def _build_partition_pairs(
    unresolved: DataFrame, part_docs: int, scratch: Scratch
) -> DataFrame:
    """Build a cell for each pair of partitions in a block, skipping core-core and remote-remote pairs.

    The ``open`` partitions are numbered first, then the ``remote`` ones, then those of the ``core``.
    """

    def build_case_expr(if_core: str, if_remote: str, otherwise: str) -> str:
        return f"CASE WHEN component = core THEN {if_core} WHEN is_remote THEN {if_remote} ELSE {otherwise} END"

    first_part = build_case_expr("open + remote", "open", "0")
    num_parts = build_case_expr("inside", "remote", "open")
    # Materialize the layouts so that Spark knows their size and can broadcast them when they are small.
    layouts = scratch.keep(_plan_partitions(unresolved, part_docs))
    partitioned = skew_join(
        unresolved, layouts, ["crowd"], spread_by="node"
    ).selectExpr(
        "*",
        f"{first_part} AS first",
        f"CAST({first_part} + pmod(xxhash64(node), {num_parts}) AS int) AS part",
        f"{build_case_expr('inside', 'remote', '0')} AS skipped",
    )
    replicated = partitioned.filter("open + remote > 0").selectExpr(
        "*", "explode(sequence(0, open + remote + inside - skipped - 1)) AS turn"
    )
    paired = replicated.selectExpr(
        "*", "if(turn < first, turn, turn + skipped) AS partner"
    )
    cell_expr = "xxhash64(crowd, least(part, partner), greatest(part, partner)) AS cell"
    return paired.selectExpr(cell_expr, "node", "component", "part")


def _verify(cells: DataFrame, rows: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the verified edges between the ``component``s of each cell. Only candidates' texts are shuffled."""
    texts = prefilter_by_keys(
        rows.withColumnRenamed("doc_id", "node"), cells.select("node")
    ).distinct()

    def find_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("part", "ascending"), ("node", "ascending")])
        components = cell["component"].to_numpy()
        parts = cell["part"].to_numpy()
        split_index = int(np.searchsorted(parts, parts[-1]))
        merged = minhash.merge_groups(
            minhash.shingle_sets(cell["text"].combine_chunks()), components, split_index
        )
        edges = np.unique(
            np.column_stack([components, merged])[components != merged], axis=0
        )
        return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

    return (
        cells.join(texts, "node")
        .groupBy("cell")
        .applyInArrow(find_edges, "node bigint, other bigint")
    )
