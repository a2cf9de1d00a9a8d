"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import segment_positions, slices, segment_offsets
from tillstream.llm.bin_completion import complete_bins
from tillstream.llm.corpus import frugal_execution, select_text_columns
from tillstream.llm.vocabularies import BroadcastTokenizer
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import TableProfile

# Pieces are hash-partitioned into batches of about this size. Each batch leaves about half a sequence unused.
PIECES_PER_BATCH = 8192

# Search budget for improving on the best-fit packing, in steps per piece of a batch.
STEPS_PER_PIECE = 40


def split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of ``capacity`` ids; the last may be shorter.

    Each piece has a ``doc_id``, its index as ``piece``, its token offset in the document as ``start``, its
    ``length``, and its ``ids`` as little-endian uint32 values. A null or empty text yields only ``end_id``.
    Duplicate rows and rows with a null id are processed like any other.
    """
    split_fn = partial(
        _split_batches,
        BroadcastTokenizer(docs.sparkSession, tokenizer),
        capacity,
        end_id,
    )
    return select_text_columns(docs).mapInArrow(
        split_fn, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    lot_pieces: int = PIECES_PER_BATCH,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, with no gaps between pieces.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Each batch is packed by bin completion, and
    pieces of equal length are placed in id order, so the result does not depend on the partitioning.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", F.struct("*").alias("row")
    )
    with frugal_execution(pieces.sparkSession):
        rows = materialize(
            rows.withColumn("serial", F.monotonically_increasing_id()), "pieces"
        )
    count, min_length, max_length = rows.selectExpr(
        "count(*)", "min(coalesce(length, 0))", "max(length)"
    ).first()
    if count and not 0 < min_length <= max_length <= capacity:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    num_batches = max(math.ceil(count / lot_pieces), 1)

    # Rows with the same key would all hash to one batch, so salt null and hot keys with the materialized ``serial``.
    hot_keys = TableProfile(rows, count).hot_keys(["doc_id", "piece"])
    needs_salt = F.col("doc_id").isNull() | (
        hot_keys.matches if hot_keys else F.lit(False)
    )
    batched = rows.withColumn(
        "lot",
        F.pmod(
            F.xxhash64("doc_id", "piece", F.when(needs_salt, F.col("serial"))),
            num_batches,
        ),
    )
    schema = rows.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema
    packed = batched.groupBy("lot").applyInArrow(
        lambda batch: _pack_batch(batch, capacity, steps_per_piece), schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _split_batches(
    shared: BroadcastTokenizer,
    capacity: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = shared.load()
    end_bytes = end_id.to_bytes(4, "little")
    for batch in slices(batches):
        encoded = [
            ids.astype("<u4", copy=False).tobytes() + end_bytes
            for ids in tokenizer.encode(batch["text"])
        ]
        counts = np.array([-(-len(ids) // (4 * capacity)) for ids in encoded])
        pieces = [
            ids[offset : offset + 4 * capacity]
            for ids in encoded
            for offset in range(0, len(ids), 4 * capacity)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    np.repeat(np.arange(len(counts)), counts)
                ),
                "piece": segment_positions(counts).astype(np.int32),
                "start": segment_positions(counts) * capacity,
                "length": [len(piece) // 4 for piece in pieces],
                "ids": pieces,
            }
        )


def _pack_batch(batch: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    batch = batch.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "serial")]
    )
    bins = complete_bins(
        batch["length"].to_pylist(),
        capacity,
        steps_per_piece * max(batch.num_rows, 1000),
    )
    counts = np.array([len(items) for items in bins])
    lengths = np.array([length for items in bins for length in items])
    sequence_ids = (batch["lot"][0].as_py() << 32) + np.repeat(
        np.arange(len(bins)), counts
    )
    offsets = segment_offsets(lengths) - np.repeat(
        segment_offsets(lengths)[segment_offsets(counts)], counts
    )
    length_order = np.argsort(lengths, kind="stable")
    return pa.table(
        {
            "row": batch["row"],
            "sequence_id": sequence_ids[length_order],
            "offset": offsets[length_order],
        }
    )
