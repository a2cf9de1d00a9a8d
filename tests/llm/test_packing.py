from __future__ import annotations

import math
import struct
import zlib
from collections import defaultdict
from functools import cache

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_ROWS, make_df, sort_rows, read_rows
from tillstream.llm import queries
from tillstream.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from tillstream.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tillstream.llm.vocabularies import tokenizer_path

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@cache
def fewest_by_trying_all(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    options = [
        (*rooms[:i], remaining - sizes[0], *rooms[i + 1 :])
        for i, remaining in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_by_trying_all(sizes[1:], capacity, tuple(sorted(x)))
        for x in options
        if min(x) >= 0
    )


def reference_pieces(rows, capacity):
    tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_path(queries.PACKING_TOKENIZER)
    )
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def check_contiguous_sequences(packed, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(6, 15), min_size=6, max_size=11)
)
def test_bin_completion_minimizes_bin_count(sizes):
    bins = complete_bins(sizes, 30, 10**6)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        bin_count_lower_bound(sizes, 30)
        <= len(bins)
        == fewest_by_trying_all(tuple(sorted(sizes, reverse=True)), 30)
    )


def test_bin_completion_outperforms_best_fit_and_falls_back_with_zero_budget():
    sizes = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert (
        len(best_fit_decreasing(sizes, 100)),
        len(complete_bins(sizes, 100, 10_000)),
    ) == (11, 9)
    assert complete_bins(sizes, 100, 0) == best_fit_decreasing(sizes, 100)


def test_packs_corpus_into_minimum_number_of_sequences(spark, corpus_dir):
    packed = queries.packed_pieces(spark, str(corpus_dir)).collect()
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(corpus_dir, "documents")]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(rows, 4096)
    ]
    assert sort_rows(row[:5] for row in packed) == sort_rows(expected)
    assert len(check_contiguous_sequences(packed, 4096)) == math.ceil(
        sum(row.length for row in packed) / 4096
    )


def test_round_trips_edge_cases_and_handles_empty_input(odd_docs, no_docs):
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    packed = pack_pieces(split_into_pieces(odd_docs, path, 64, 1), 64, lot_pieces=200)
    rows = packed.collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        reference_pieces(EDGE_CASE_ROWS, 64)
    )
    expected = {
        sequence_id: b"".join(p.ids for p in pieces)
        for sequence_id, pieces in check_contiguous_sequences(rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == expected
    assert pack_pieces(split_into_pieces(no_docs, path, 64, 1), 64).collect() == []


def test_packing_is_independent_of_partitioning(spark):
    pieces = make_df(spark, [(i, 0, 1 + i * i % 37) for i in range(600)], PIECES_SCHEMA)
    single_partition, multi_partition = (
        pack_pieces(pieces.repartition(n), 50, lot_pieces=100).collect() for n in (1, 5)
    )
    assert sorted(single_partition) == sorted(multi_partition)


def test_duplicate_and_null_ids_do_not_skew_batches(spark, as_if_large):
    packed = pack_pieces(
        make_df(spark, [(7, 0, 10)] * 500 + [(None, 0, 10)] * 500, PIECES_SCHEMA),
        50,
        lot_pieces=100,
    )
    assert (
        packed.selectExpr("sequence_id >> 32 AS lot")
        .groupBy("lot")
        .count()
        .filter("count > 200")
        .isEmpty()
    )


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 50"):
        pack_pieces(make_df(spark, [(1, 0, 51)], PIECES_SCHEMA), 50)
