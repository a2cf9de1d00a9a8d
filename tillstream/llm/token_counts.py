"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

A chunk's first and last tokens may be wrong because the text is truncated there, but the encodings of adjacent
chunks quickly converge within their overlap. They are spliced at a token that both have at the same offset and
that the tokenizer marks as a safe splice point (see ``locate`` in ``vocabularies``). If a chunk boundary has no
such token, e.g. inside a long run of one character, the document is split again with a larger overlap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import slices
from tillstream.llm.corpus import select_text_columns
from tillstream.llm.vocabularies import BroadcastTokenizer
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import skew_join

CHUNK_GROWTH_FACTOR = 4

# Minimum distance between a splice point and a chunk edge, which may split a special token or a letter from its accent.
EDGE_CHARS = 32

# A marker packs a token's offset within the overlap into the upper 32 bits of a long, and its id into the lower 32.
_TOKEN_MARKERS_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_SCHEMA = "digest string, chunk bigint, is_last boolean, text string"
_ENCODED_CHUNK_SCHEMA = "digest string, chunk bigint, is_last boolean, tokens bigint, head map<long, long>, tail map<long, long>"


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap: int = 192,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of chunks encoded).

    The count matches encoding the whole text with the tokenizer at ``tokenizer_path``, without added special tokens,
    regardless of chunk size and initial overlap. Null or empty text has zero tokens. Duplicate rows and rows with a
    null id are counted like any other.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    shared = BroadcastTokenizer(docs_df.sparkSession, tokenizer_path)
    texts_df = select_text_columns(docs_df)
    is_long = F.length("text") > chunk_chars + overlap
    short_counts_df = texts_df.filter(~is_long).mapInArrow(
        partial(_count_unchunked, shared), "doc_id long, n_bytes long, n_tokens long"
    )

    long_docs_df = texts_df.filter(is_long).withColumn("digest", F.sha2("text", 256))
    digest_counts_df = _count_in_chunks(
        long_docs_df.select("digest", "text"), shared, chunk_chars, overlap
    )
    sizes_df = long_docs_df.select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest"
    )
    long_counts_df = skew_join(
        sizes_df, digest_counts_df, ["digest"], spread_by="doc_id"
    ).drop("digest")
    return short_counts_df.withColumn("n_chunks", F.lit(1).cast("bigint")).unionByName(
        long_counts_df
    )


def _count_in_chunks(
    pending_df: DataFrame, shared: BroadcastTokenizer, step: int, overlap: int
) -> DataFrame:
    """Count tokens per distinct text, retrying with a larger overlap for texts whose chunks do not align.

    Duplicate texts are encoded once. In the worst case, the loop ends when each text fits in a single chunk.
    """
    results = []
    while True:
        chunks_df = pending_df.mapInArrow(
            partial(_split_into_chunks, step, overlap), _CHUNK_SCHEMA
        ).distinct()
        counts_df = materialize(
            _merge_chunk_counts(
                chunks_df.mapInArrow(
                    partial(_encode_chunks, shared, step, overlap),
                    _ENCODED_CHUNK_SCHEMA,
                )
            ),
            "tokens",
        )
        results.append(counts_df.filter("n_tokens IS NOT NULL"))
        unaligned_df = counts_df.filter("n_tokens IS NULL").select("digest")
        if unaligned_df.isEmpty():
            return reduce(DataFrame.unionByName, results)
        pending_df = pending_df.join(unaligned_df, "digest", "left_semi")
        overlap *= CHUNK_GROWTH_FACTOR
        step = max(step, overlap)


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Sum chunk token counts per text. The total is null if any chunk boundary has no splice point.

    Each boundary adds the left chunk's tokens before the splice point and subtracts the right chunk's tokens before it.
    """
    boundaries_df = encoded_df.selectExpr(
        "*", "lead(head) OVER (PARTITION BY digest ORDER BY chunk) AS next_head"
    )
    boundaries_df = boundaries_df.selectExpr(
        "*", "array_min(array_intersect(map_keys(tail), map_keys(next_head))) AS mark"
    )
    deltas_df = boundaries_df.selectExpr(
        "digest", "if(is_last, tokens, tail[mark] - next_head[mark]) AS gain"
    )
    return deltas_df.groupBy("digest").agg(
        F.expr("if(count(gain) = count(*), sum(gain), NULL) AS n_tokens"),
        F.expr("count(*) AS n_chunks"),
    )


def _count_unchunked(
    shared: BroadcastTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = shared.load()
    for batch in slices(batches):
        token_counts = pa.array(map(len, tokenizer.encode(batch["text"])), pa.int64())
        byte_counts = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": byte_counts,
                "n_tokens": token_counts,
            }
        )


def _split_into_chunks(
    step: int, overlap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        chunks = []
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist()):
            starts = range(0, max(len(text) - overlap, 1), step)
            chunks += [
                {
                    "digest": digest,
                    "chunk": i,
                    "is_last": start == starts[-1],
                    "text": text[start : start + step + overlap],
                }
                for i, start in enumerate(starts)
            ]
        yield pa.RecordBatch.from_pylist(chunks)


def _encode_chunks(
    shared: BroadcastTokenizer,
    step: int,
    overlap: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk, keeping only its token count and the markers and indices of tokens in its two overlaps."""
    tokenizer = shared.load()
    for batch in slices(batches):
        token_counts, heads, tails = [], [], []
        for text in batch["text"].to_pylist():
            encoding = tokenizer.locate(text)
            token_counts.append(len(encoding[0]))
            heads.append(_token_markers(*encoding, 0, overlap))
            tails.append(_token_markers(*encoding, step, overlap))
        token_columns = {
            "tokens": pa.array(token_counts),
            "head": pa.array(heads, _TOKEN_MARKERS_TYPE),
            "tail": pa.array(tails, _TOKEN_MARKERS_TYPE),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("digest", "chunk", "is_last")}
            | token_columns
        )


def _token_markers(
    ids: list[int],
    spans: list[tuple[int, int]],
    can_splice: list[bool],
    start: int,
    length: int,
) -> list[tuple[int, int]]:
    low = start + EDGE_CHARS
    high = start + length - EDGE_CHARS
    indices = range(bisect_left(spans, (low,)), bisect_left(spans, (high,)))
    return [
        ((spans[i][0] - start) << 32 | ids[i], i)
        for i in indices
        if can_splice[i] and spans[i][1] <= high
    ]
