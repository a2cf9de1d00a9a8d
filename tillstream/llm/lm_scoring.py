"""Score texts with an n-gram model trained on the same corpus, without pruning or loading the full model on any node.

1. The texts are tokenized once and persisted in blocks of bounded size.
2. Each block sends its distinct n-grams and their training counts to shards partitioned by hash range. Each shard
   sums the counts and responds to each block with the totals for the n-grams it requested. Even the most frequent
   n-gram contributes only one entry per block, which avoids shard skew.
3. Each block builds the automaton states and arcs reachable from its own texts and traverses them left to right.

The number of shards scales with the number of blocks, so per-task memory does not grow with the corpus. With more
than ``FAN_OUT`` blocks, each relay merges the requests of about that many senders and forwards them to finer-grained
shards. Each additional hop supports a corpus ``FAN_OUT`` times larger and produces the same counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    extend,
    hash_words,
    segment_positions,
    slices,
    segment_offsets,
)
from tillstream.llm.backoff_automaton import (
    BOUNDARY,
    BackoffAutomaton,
    NgramLevel,
    Smoothing,
)
from tillstream.llm.corpus import frugal_execution, select_text_columns
from tillstream.plans.scratch import Scratch, materialize

BLOCK_BYTES = 5 << 20

# Maximum number of shards a task writes to. Keeps messages large and their count linear in the corpus size.
FAN_OUT = 8192

# Words use 64-bit hashes. Longer n-grams, whose hashes make up most of the shuffle data, use 56 bits.
_NGRAM_MASK = np.uint64(0xFFFF_FFFF_FFFF_FF00)
_BOUNDARY_HASH = np.uint64(0x5851F42D4C957F2D)

_BLOCK_SCHEMA = "doc_ids array<bigint>, trains array<boolean>, lengths binary, hashes binary, tokens binary"
_REQUEST_SCHEMA = "length int, shard bigint, block bigint, gaps binary, counts binary"
_RESPONSE_SCHEMA = "length int, shard bigint, block bigint, counts binary"
_SCORES_SCHEMA = (
    "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows where ``trains`` is true, and score every row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended. In addition to
    ``doc_id`` and ``trains``, each output row contains:

    - ``n_tokens``, ``n_known`` and ``train_tokens``: the text's token count, how many of those tokens were seen in
      training, and the total number of training tokens;
    - ``score`` and ``perplexity``: the text's log10 probability under the model and its per-token perplexity;
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing.

    A null or empty text consists of only the end token. Duplicate rows and rows with a null id are used for training
    and scored like any other row. A null in ``trains`` is treated as false. If there are no training rows, every
    token maps to the single unknown word and scores 0.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("The order must be 1 or more, and the fan-out 2 or more.")
    spark = docs.sparkSession
    texts = select_text_columns(docs, F.coalesce(trains, F.lit(False)).alias("trains"))
    with Scratch(spark, "ngrams") as scratch, frugal_execution(spark):
        # Persist the blocks so their contents and ids stay stable across downstream task retries.
        blocks = texts.mapInArrow(partial(_make_blocks, block_bytes), _BLOCK_SCHEMA)
        blocks = scratch.keep(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        count_ngrams = partial(_count_ngrams, blocks, blocks.count(), fan_out, scratch)
        responses, totals, distinct_counts = zip(
            *(count_ngrams(length) for length in range(1, order + 1))
        )
        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, responses).groupBy("block")
        )
        scored = cogrouped.applyInArrow(
            lambda block, counts: _score_block(
                block, counts, order, smoothing, totals[0], distinct_counts[0]
            ),
            _SCORES_SCHEMA,
        )
        return materialize(scored, "scores").withColumn(
            "perplexity", F.expr("pow(10, -score / n_tokens)")
        )


def _count_ngrams(
    blocks: DataFrame, senders: int, fan_out: int, scratch: Scratch, length: int
) -> tuple[DataFrame, int, int]:
    """Return the responses for all blocks, plus the total and distinct training n-gram counts, for one length.

    Lengths are processed sequentially so that only one length's requests are on disk at a time.
    """
    n_shards, hops = min(senders, fan_out), []
    requests = blocks.mapInArrow(
        partial(_request_counts, length, n_shards), _REQUEST_SCHEMA
    )
    with Scratch(blocks.sparkSession, "relays") as relay_scratch:
        while senders > fan_out:
            senders = -(-senders // fan_out)
            split_factor = min(senders, fan_out)
            routed_requests = relay_scratch.keep(
                requests.withColumn("relay", F.pmod(F.xxhash64("block"), senders))
            )
            hops.append((routed_requests, split_factor))
            n_shards *= split_factor
            requests = _relay_requests(routed_requests, n_shards)
        aggregated = requests.groupBy("shard").applyInArrow(
            _aggregate_requests, f"{_RESPONSE_SCHEMA}, total bigint, size bigint"
        )
        aggregated = scratch.keep(aggregated)
        responses = aggregated.drop("total", "size")
        for routed_requests, split_factor in reversed(hops):
            routed_responses = responses.selectExpr(
                f"shard DIV {split_factor} AS shard",
                "block AS relay",
                "shard AS part",
                "counts",
            )
            cogrouped = routed_requests.groupBy("shard", "relay").cogroup(
                routed_responses.groupBy("shard", "relay")
            )
            responses = scratch.keep(
                cogrouped.applyInArrow(_relay_responses, _RESPONSE_SCHEMA)
            )
    return (
        responses,
        *aggregated.select("shard", "total", "size")
        .distinct()
        .agg(F.sum("total"), F.sum("size"))
        .first(),
    )


def _relay_requests(routed_requests: DataFrame, n_shards: int) -> DataFrame:
    def merge_and_reshard(requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(requests)
        length = requests["length"][0].as_py()
        sender_id = requests["relay"][0].as_py()
        return pa.table(
            _build_shard_requests(
                merged.keys, merged.counts, length, sender_id, n_shards
            )
        )

    return routed_requests.groupBy("shard", "relay").applyInArrow(
        merge_and_reshard, _REQUEST_SCHEMA
    )


class _Block:
    """A deserialized block. ``tokens`` index into ``hashes``, and each text starts and ends with a boundary token."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, row: int):
        self.doc_ids = batch["doc_ids"][row].values
        self.trains = batch["trains"][row].values
        self.hashes = np.frombuffer(batch["hashes"][row].as_py(), np.uint64)
        self.lengths = _decompress_ints(batch["lengths"][row].as_py()).astype(np.int64)
        self.tokens = _decompress_ints(batch["tokens"][row].as_py()).astype(np.int32)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, a mask of end positions, and each occurrence's hash index."""
        end_mask = segment_positions(self.lengths) >= length - 1
        if length == 1:
            keys, rank = np.unique(self.hashes, return_inverse=True)
            return keys, end_mask, rank[self.tokens]
        ngram_hashes = word_hashes = self.hashes[self.tokens]
        for _ in range(1, length):
            ngram_hashes = extend(np.roll(ngram_hashes, 1), word_hashes)
        keys, key_indices = np.unique(
            ngram_hashes[end_mask] & _NGRAM_MASK, return_inverse=True
        )
        return keys, end_mask, key_indices


def _make_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=block_bytes):
        words = hash_words(batch["text"])
        boundary_positions = np.concatenate(
            [segment_offsets(words.counts), np.cumsum(words.counts)]
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "trains": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["trains"]
                ),
                "lengths": [_compress_ints(words.counts + 2)],
                "hashes": [np.insert(words.hashes, BOUNDARY, _BOUNDARY_HASH).tobytes()],
                "tokens": [
                    _compress_ints(
                        np.insert(words.indices + 1, boundary_positions, BOUNDARY)
                    )
                ],
            }
        )


def _request_counts(
    length: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            block = _Block(batch, row)
            keys, end_mask, key_indices = block.ngrams(length)
            train_mask = np.repeat(
                block.trains.to_numpy(zero_copy_only=False), block.lengths
            )
            train_mask[segment_offsets(block.lengths)] = False
            counts = np.bincount(key_indices[train_mask[end_mask]], minlength=len(keys))
            yield _build_shard_requests(keys, counts, length, block_id, n_shards)


def _build_shard_requests(
    keys: np.ndarray, counts: np.ndarray, length: int, sender_id: int, n_shards: int
) -> pa.RecordBatch:
    """Partition the sorted keys by hash range and build one request per non-empty shard."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    partitions = [
        slice(start, end) for start, end in zip(shard_starts, [*shard_starts[1:], None])
    ]
    return pa.record_batch(
        {
            "length": np.full(len(shard_starts), length, np.int32),
            "shard": shard_ids[shard_starts],
            "block": np.full(len(shard_starts), sender_id),
            "gaps": pa.array(
                [
                    _compress_ints(np.diff(keys[part], prepend=np.uint64(0)))
                    for part in partitions
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [_compress_ints(counts[part]) for part in partitions], pa.binary()
            ),
        }
    )


class _MergedRequests:
    """The sorted, deduplicated ``keys`` of a group of requests, with their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        requested_keys = [
            np.cumsum(_decompress_ints(deltas))
            for deltas in requests["gaps"].to_pylist()
        ]
        self._requests = requests
        self._ends = np.cumsum([len(keys) for keys in requested_keys])
        self.keys, self._which = np.unique(
            np.concatenate(requested_keys), return_inverse=True
        )
        self.counts = np.bincount(self._which, _decode_counts(requests)).astype(
            np.int64
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        packed = [
            _compress_ints(part)
            for part in np.split(totals[self._which], self._ends[:-1])
        ]
        return self._requests.select(["length", "shard", "block"]).append_column(
            "counts", pa.array(packed)
        )


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    responses = merged.answers(merged.counts).append_column(
        "total", pa.repeat(merged.counts.sum(), len(requests))
    )
    return responses.append_column(
        "size", pa.repeat(np.count_nonzero(merged.counts), len(requests))
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(requests).answers(_decode_counts(answers.sort_by("part")))


def _decode_counts(messages: pa.Table) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, "<u8"), *map(_decompress_ints, messages["counts"].to_pylist())]
    ).view(np.int64)


def _score_block(
    block_table: pa.Table,
    answers: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    block = _Block(block_table, 0)
    normalizer = train_tokens + vocab_size + 1
    levels = list(_build_levels(block, answers.sort_by("shard"), order))
    unigram_counts = np.zeros(len(block.hashes), np.int64)
    unigram_counts[levels[0].word] = levels[0].count
    counts = unigram_counts[np.delete(block.tokens, segment_offsets(block.lengths))]
    n_tokens = block.lengths - 1
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trains": block.trains,
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(
                counts > 0, segment_offsets(n_tokens), dtype=np.int64
            ),
            "train_tokens": np.full(len(n_tokens), train_tokens),
            "base_score": np.add.reduceat(
                np.log10((counts + 1) / normalizer), segment_offsets(n_tokens)
            ),
            "score": BackoffAutomaton(levels, normalizer, smoothing).traverse(
                block.tokens, block.lengths
            ),
        }
    )


def _build_levels(block: _Block, answers: pa.Table, order: int) -> Iterator[NgramLevel]:
    """Yield one ``NgramLevel`` per n-gram length.

    Shards cover ascending hash ranges, so responses sorted by shard align with the block's sorted n-grams.
    """
    lower_order_indices = np.zeros(len(block.tokens), np.int32)
    for length in range(1, order + 1):
        keys, end_mask, key_indices = block.ngrams(length)
        counts = _decode_counts(answers.filter(answers["length"].to_numpy() == length))
        end_pos = np.empty(len(keys), np.int32)
        end_pos[key_indices] = np.flatnonzero(end_mask)
        yield NgramLevel(
            context=lower_order_indices[end_pos - 1],
            suffix=lower_order_indices[end_pos],
            word=block.tokens[end_pos],
            count=counts,
        )
        lower_order_indices[end_mask] = key_indices


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress integers. Grouping bytes by position makes high-order zeros compress well."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
    )
