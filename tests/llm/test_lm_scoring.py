from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, make_df, reference_tokenize, read_rows
from tillstream.llm import queries
from tillstream.llm.backoff_automaton import Smoothing
from tillstream.llm.lm_scoring import score_texts

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def reference_scores(rows, is_training_doc, order):
    """Compute scores directly from n-gram counts, without the automaton. None is the boundary token."""
    smoothing, counts = Smoothing(), Counter()
    padded = [
        (doc_id, (None, *reference_tokenize(text), None)) for doc_id, text in rows
    ]
    for doc_id, tokens in padded:
        if is_training_doc(doc_id):
            ends = range(2, len(tokens) + 1)
            counts.update(
                tokens[end - n : end]
                for end in ends
                for n in range(1, min(order, end) + 1)
            )
    total = sum(count for ngram, count in counts.items() if len(ngram) == 1)
    smoothed_total = total + sum(len(ngram) == 1 for ngram in counts) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        weight = smoothing.strength * max(counts[ngram[:-1]], 1) ** smoothing.growth
        return (counts[ngram] + weight * probability(ngram[1:])) / (
            counts[ngram[:-1]] + weight
        )

    def score(tokens, length):
        return sum(
            math.log10(probability(tokens[max(end - length, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )

    return [
        (
            i,
            len(tokens) - 1,
            sum((t,) in counts for t in tokens[1:]),
            total,
            score(tokens, 1),
            score(tokens, order),
        )
        for i, tokens in padded
    ]


def assert_same_scores(result, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:2]))
        for rows in (result.collect(), expected)
    )
    assert [tuple(row[:4]) for row in actual] == [row[:4] for row in expected]
    assert [x for row in actual for x in row[4:]] == pytest.approx(
        [x for row in expected for x in row[4:]]
    )


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 100), (2, 100), (3, 100), (5, 100), (3, 2)]
)
def test_automaton_matches_reference_across_blocks_and_fan_outs(
    spark, data_root, order, fan_out
):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_rows(data_root / "sf0.001", "documents")[:60]
    ]
    result = score_texts(
        make_df(spark, rows),
        F.expr("doc_id % 3 > 0"),
        order,
        block_bytes=20_000,
        fan_out=fan_out,
    )
    assert_same_scores(
        result.select(*COLUMNS), reference_scores(rows, lambda i: i % 3 > 0, order)
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result = score_texts(odd_docs, F.expr("doc_id > 1"), block_bytes=100).select(
        *COLUMNS
    )
    assert_same_scores(
        result, reference_scores(EDGE_CASE_ROWS, lambda i: i is not None and i > 1, 3)
    )
    assert score_texts(no_docs, F.lit(True)).collect() == []


def test_scores_are_zero_without_training_rows(spark):
    result = score_texts(make_df(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert sorted(result.select(*COLUMNS).collect()) == [
        (1, 3, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    actual = queries.language_model_scores(spark, str(corpus_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in actual
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
