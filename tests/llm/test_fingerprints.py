from __future__ import annotations

from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    mutate_text,
    make_df,
    sort_rows,
    physical_plan,
    random_text,
    uses_python_udf,
)
from tillstream.llm.fingerprints import (
    anchors,
    fingerprint_documents,
    fingerprint_similarity,
    locate_passages,
)


def spark_xxhash64(words):
    """Reproduce Spark's xxhash64 over multiple strings: each hash seeds the next, and the result is signed."""
    hash_value = 42
    for word in words:
        hash_value = xxhash.xxh64_intdigest(word, hash_value)
    return hash_value - (hash_value >> 63 << 64)


def syncmer_positions(text, k, s):
    words = text.split()
    smer_hashes = [
        [spark_xxhash64(words[pos + i : pos + i + s]) for i in range(k - s + 1)]
        for pos in range(len(words) - k + 1)
    ]
    return [
        pos
        for pos, hashes in enumerate(smer_hashes)
        if min(hashes) in (hashes[0], hashes[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(6, 2), (9, 3), (2, 1)])
def test_anchors_match_closed_syncmers(spark, k, s):
    samples = [random_text(seed, 30 + 40 * seed) for seed in range(6)] + ["la " * 20]
    for row in fingerprint_documents(
        make_df(spark, enumerate(samples)), k, s
    ).collect():
        positions = [anchor.place for anchor in row.anchors]
        assert positions == syncmer_positions(samples[row.doc_id], k, s)
        assert max(curr - prev for prev, curr in pairwise(positions)) <= k - s


def test_locates_passage_regardless_of_surrounding_text(spark):
    passage = random_text(0, 60)
    rows = [
        (1, f"{random_text(1, 17)} {passage.upper()}, {random_text(2, 40)} {passage}"),
        (2, random_text(3, 200)),
    ]
    query_df, corpus_df = (
        fingerprint_documents(make_df(spark, data)) for data in ([(0, passage)], rows)
    )
    positions = syncmer_positions(passage, 6, 2)
    span = (positions[-1] - positions[0] + 6, len(positions))
    expected = [
        (0, 1, positions[0], positions[0] + offset, *span) for offset in (17, 117)
    ]
    assert sorted(locate_passages(query_df, corpus_df).collect()) == expected


def test_similarity_increases_with_text_overlap(spark):
    text = random_text(0, 600)
    pairs = [
        (text, text),
        (text, mutate_text(text, 10, 0)),
        (text, mutate_text(text, 80, 0)),
        (text, random_text(1, 600)),
    ]
    pairs += [(None, ""), ("word", None), ("Word!", "word"), ("?", "!")]
    anchors_df = make_df(spark, pairs, "a string, b string").select(
        anchors("a").alias("a"), anchors("b").alias("b")
    )
    scores = [
        row[0]
        for row in anchors_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert scores[0] == 1 > scores[1] > 0.7 > scores[2] > 0.1 > scores[3] == 0
    assert scores[4:] == [1, 0, 1, 0]


def test_moved_passages_match_but_scattered_anchors_do_not(spark):
    first = random_text(0, 300)
    second = random_text(1, 300)
    shingles = [
        " ".join(first.split()[pos : pos + 6])
        for pos in syncmer_positions(first, 6, 2)[::8]
    ]
    pairs = [
        (f"{first} {second}", f"{second} {first} {first}"),
        (first, "other " * 400 + " and ".join(shingles[::-1])),
    ]
    anchors_df = make_df(spark, pairs, "a string, b string").select(
        anchors("a").alias("a"), anchors("b").alias("b")
    )
    moved, scattered = anchors_df.select(
        fingerprint_similarity(F.col("a"), F.col("b")),
        F.array_intersect("a.hash", "b.hash"),
    ).collect()
    assert moved[0] > 0.95 and scattered[0] == 0 and len(scattered[1]) == len(shingles)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprints_df = fingerprint_documents(odd_docs)
    rows = fingerprints_df.collect()
    assert sort_rows((r.doc_id, bool(r.anchors)) for r in rows) == sort_rows(
        (i, bool(t)) for i, t in EDGE_CASE_ROWS
    )
    assert len({row.digest for row in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert not uses_python_udf(fingerprints_df) and "Exchange" not in physical_plan(
        fingerprints_df
    )
    assert fingerprint_documents(no_docs).collect() == []
