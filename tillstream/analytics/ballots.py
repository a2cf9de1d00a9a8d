"""Message passing from groups to their member nodes for one iteration of label propagation.

A vote message lists one group's ``labels`` for one ``node``, with their counts (``tallies``) and the group's edge
weight (``tie``). Candidate labels come first, and only they have ``volumes``. ``own`` is the index of the node's
current label, if present. Messages are shuffled as arrays and flattened in the aggregating task, which avoids
shuffling one row per node and label. Messages from small groups make up most of an iteration's data, so they are
packed into one compressed payload (``parcel``) per pair of source and destination tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.plans.skew import TableProfile, skew_join
from tillstream.plans.windows import top_n_per_group

# Target number of memberships per task when building or aggregating votes.
MEMBERSHIPS_PER_TASK = 1 << 17

# A label's hash is divided by this and added to its score. All groups then break near-ties the same way, which
# speeds up convergence.
_TIE_BREAK_SCALE = 6e19

_VOTE_COLUMNS = ["node", "tie", "own", "tallies", "volumes", "labels"]

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_vote_tasks(members: DataFrame, profile: TableProfile) -> int:
    """Return the number of tasks to use for the memberships described by ``profile``."""
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    return max(profile.count // MEMBERSHIPS_PER_TASK, min(profile.slices, parallelism))


def node_salt_count(profile: TableProfile) -> Column:
    """Return the number of salt buckets for each ``node``: 1 unless it is a hot key."""
    hot_nodes = profile.hot_keys(["node"])
    return (
        F.when(hot_nodes.matches, hot_nodes.ways).otherwise(1)
        if hot_nodes
        else F.lit(1)
    )


def build_small_group_payloads(
    members: DataFrame,
    volume_penalty: float,
    top_n: int,
    idle_expr: str,
    profile: TableProfile,
) -> DataFrame:
    """Build compressed vote messages for the members of small groups.

    Each member gets one message with all of its group's labels. Hot nodes get one message per label, and idle nodes
    get only their current label. Each output row holds a payload (``parcel``) and the ``task`` that aggregates it.
    """
    num_tasks = count_vote_tasks(members, profile)
    return (
        members.selectExpr(
            "group",
            "size",
            "bigint(tie) AS tie",
            "node",
            "community",
            "double(volume) AS volume",
        )
        .repartition(num_tasks, "group")
        .selectExpr(
            "*",
            "hash(node) AS home",
            "xxhash64(community) AS lot",
            f"{idle_expr} AS is_idle",
        )
        .withColumn("parts", node_salt_count(profile))
        .mapInArrow(
            lambda batches: _serialize_vote_batches(
                batches, volume_penalty, top_n, num_tasks
            ),
            "task int, parcel binary",
        )
    )


def build_large_group_votes(
    members: DataFrame,
    label_counts: DataFrame,
    volume_penalty: float,
    top_n: int,
    idle_expr: str,
    profile: TableProfile,
) -> DataFrame:
    """Build single-label vote messages for the members of large groups.

    Candidate labels are sent with zero weight. Members also receive all label counts unless ``looks_up`` is set.
    """
    top_labels = top_n_per_group(
        label_counts,
        by=["group"],
        order=[f"{_label_score_sql(volume_penalty)} DESC", "community"],
        count=top_n,
    )
    top_labels = top_labels.groupBy("group").agg(
        F.expr("collect_list((community, array(volume) AS volumes)) AS leaders")
    )
    members = members.selectExpr("group", "node", "tie", "looks_up", "community AS own")
    candidates = skew_join(
        members, top_labels, ["group"], spread_by="node", profile=profile
    ).selectExpr(
        "node",
        "own",
        "0L AS tie",
        "0L AS tally",
        "inline(leaders || array((own AS community, array() AS volumes)))",
    )
    weighted_votes = skew_join(
        members.filter("NOT looks_up"),
        label_counts,
        ["group"],
        spread_by="node",
        profile=profile,
    )
    return (
        candidates.union(
            weighted_votes.selectExpr(
                "node", "own", "tie", "tally", "community", "array()"
            )
        )
        .filter(f"community = own OR NOT ({idle_expr})")
        .selectExpr(
            "node",
            "tie",
            "if(community = own, 0, -1) AS own",
            "array(int(tally)) AS tallies",
            "CAST(volumes AS array<float>) AS volumes",
            "array(community) AS labels",
        )
    )


def aggregate_votes(
    payloads: DataFrame, votes: DataFrame, rates: DataFrame, profile: TableProfile
) -> DataFrame:
    """Sum the vote ``weight`` for each node's current label and for every candidate that could score highest.

    ``rates`` holds two coefficients per node. A candidate is penalized by ``pull`` times its volume (the weight
    expected by chance), and gains at most ``slack`` times its volume from groups that sent no counts. No candidates
    are pruned where ``pull`` is null.
    """
    num_tasks = count_vote_tasks(votes, profile)
    salt_count = node_salt_count(profile)
    salted_votes = votes.withColumn(
        "part", F.pmod(F.expr("xxhash64(labels[0])"), salt_count)
    )
    rates = rates.withColumn("part", F.explode(F.sequence(F.lit(0), salt_count - 1)))
    label_type = votes.schema["node"].dataType.simpleString()
    return (
        salted_votes.unionByName(rates, allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (part)", f"int(pmod(hash(node) + part, {num_tasks})) AS task"
        )
        .unionByName(payloads, allowMissingColumns=True)
        .repartitionById(num_tasks, "task")
        .mapInArrow(
            _sum_vote_batches,
            f"node {label_type}, community {label_type}, is_own boolean, weight bigint",
        )
    )


def _label_score_sql(volume_penalty: float) -> str:
    return f"tally - {volume_penalty!r}d * size * volume + xxhash64(community) / {_TIE_BREAK_SCALE!r}d"


def _serialize_vote_batches(
    batches: Iterable[pa.RecordBatch], volume_penalty: float, top_n: int, num_tasks: int
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    members = pa.concat_batches(batches)
    numeric_columns = ("size", "volume", "home", "lot", "is_idle", "parts")
    size, volume, node_hash, label_hash, is_idle, salt_count = (
        members[name].to_numpy(False) for name in numeric_columns
    )
    group, label = (
        pc.rank(members[name], tiebreaker="dense").to_numpy().astype(np.int64)
        for name in ("group", "community")
    )

    # An entry is a distinct (group, label), represented by one member row. Sort by group, then by descending score.
    _, entry_row, entry_idx, entry_count = np.unique(
        group << 32 | label, return_index=True, return_inverse=True, return_counts=True
    )
    score = (
        entry_count
        - volume_penalty * size[entry_row] * volume[entry_row]
        + label_hash[entry_row] / _TIE_BREAK_SCALE
    )
    entry_order = np.lexsort((-score, group[entry_row]))
    entry_row = entry_row[entry_order]
    current_entry = np.argsort(entry_order)[entry_idx]
    label_counts = pa.array(entry_count[entry_order].astype(np.int32))
    volumes = pa.array(volume[entry_row].astype(np.float32))
    labels = members["community"].take(entry_row)
    labels_per_group = np.bincount(group[entry_row])
    group_start = (np.cumsum(labels_per_group) - labels_per_group)[group]
    num_labels = labels_per_group[group]

    num_messages = np.where((salt_count > 1) & ~is_idle, num_labels, 1)
    member_idx = np.repeat(np.arange(len(members)), num_messages)
    start = _range_indices(np.where(is_idle, current_entry, group_start), num_messages)
    length = np.where((salt_count > 1) | is_idle, 1, num_labels)[member_idx]
    num_candidates = np.where(
        is_idle[member_idx],
        0,
        np.clip(group_start[member_idx] + top_n - start, 0, length),
    )
    task = (
        node_hash[member_idx] + label_hash[entry_row[start]] % salt_count[member_idx]
    ) % num_tasks
    message_order = np.lexsort((node_hash[member_idx], task))
    target_tasks, task_offsets = np.unique(task[message_order], return_index=True)
    payloads = []
    for message_idx in np.split(message_order, task_offsets[1:]):
        columns = [
            members["node"].take(member_idx[message_idx]),
            members["tie"].take(member_idx[message_idx]),
            (current_entry[member_idx[message_idx]] - start[message_idx]).astype(
                np.int32
            ),
            _gather_lists(label_counts, start[message_idx], length[message_idx]),
            _gather_lists(volumes, start[message_idx], num_candidates[message_idx]),
            _gather_lists(labels, start[message_idx], length[message_idx]),
        ]
        payloads.append(_serialize_votes(pa.record_batch(columns, _VOTE_COLUMNS)))
    yield pa.record_batch({"task": target_tasks.astype(np.int32), "parcel": payloads})


def _range_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _gather_lists(
    values: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)), values.take(_range_indices(starts, lengths))
    )


def _serialize_votes(votes: pa.RecordBatch) -> bytes:
    # Byte-shuffle first: the high bytes of IDs and counts barely vary, so they compress well when contiguous.
    byte_planes = np.frombuffer(votes.serialize(), np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _deserialize_votes(payload: bytes, schema: pa.Schema) -> pa.RecordBatch:
    byte_planes = np.frombuffer(
        pa.input_stream(pa.py_buffer(payload), "zstd").read(), np.uint8
    ).reshape(8, -1)
    return pa.ipc.read_record_batch(pa.py_buffer(np.stack(byte_planes, axis=1)), schema)


def _sum_vote_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    received = pa.concat_batches(batches)
    plain_rows = received.filter(received["parcel"].is_null())
    payloads = received["parcel"].drop_null().to_pylist()
    rows = plain_rows.select(_VOTE_COLUMNS)
    rows = pa.concat_batches(
        [rows, *(_deserialize_votes(payload, rows.schema) for payload in payloads)]
    )
    nodes = rows["node"].dictionary_encode()
    labels = rows["labels"].flatten().dictionary_encode()
    node_idx = nodes.indices.to_numpy().astype(np.int64)
    rate_rows = np.flatnonzero(plain_rows["slack"].is_valid())
    penalty_rate, max_gain_rate = np.zeros((2, len(nodes.dictionary)))
    penalty_rate[node_idx[rate_rows]] = plain_rows["pull"].to_numpy(False)[rate_rows]
    max_gain_rate[node_idx[rate_rows]] = plain_rows["slack"].to_numpy(False)[rate_rows]

    lengths, num_candidates = (
        rows[name].value_lengths().fill_null(0).to_numpy()
        for name in ("labels", "volumes")
    )
    position = np.arange(len(labels)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    is_own_vote = position == np.repeat(rows["own"].fill_null(0).to_numpy(), lengths)
    vote_weights = (rows["tallies"].flatten().to_numpy() - is_own_vote) * np.repeat(
        rows["tie"].fill_null(0).to_numpy(), lengths
    )
    keys = np.repeat(node_idx << 32, lengths) | labels.indices.to_numpy()
    pairs, pair_idx = np.unique(keys, return_inverse=True)
    node, label = pairs >> 32, pairs & 0xFFFFFFFF
    weight = np.zeros_like(pairs)
    is_own = np.zeros(len(pairs), bool)
    volume = np.full(len(pairs), np.nan)
    np.add.at(weight, pair_idx, vote_weights)
    is_own[pair_idx[is_own_vote]] = True
    volume[pair_idx[position < np.repeat(num_candidates, lengths)]] = (
        rows["volumes"].flatten().to_numpy()
    )

    # Volumes are shuffled as float32, so the bounds on a candidate's score include a rounding tolerance.
    is_candidate = ~is_own & ~np.isnan(volume)
    penalty = penalty_rate[node] * volume
    max_gain = max_gain_rate[node] * volume
    tolerance = 1e-6 * (weight + np.abs(penalty) + max_gain)
    best_lower_bound = np.full(len(penalty_rate), -np.inf)
    np.fmax.at(
        best_lower_bound,
        node[is_candidate],
        (weight - penalty - tolerance)[is_candidate],
    )
    keep_mask = is_own | (
        is_candidate
        & ~(weight - penalty + max_gain + tolerance < best_lower_bound[node])
    )
    yield pa.record_batch(
        {
            "node": nodes.dictionary.take(node[keep_mask]),
            "community": labels.dictionary.take(label[keep_mask]),
            "is_own": is_own[keep_mask],
            "weight": weight[keep_mask],
        }
    )
