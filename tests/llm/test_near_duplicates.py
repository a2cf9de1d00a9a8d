from __future__ import annotations

from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    mutate_text,
    make_df,
    sort_rows,
    reference_tokenize,
    random_text,
)
from tillstream.llm import near_duplicates, queries
from tillstream.llm.minhash import MinHash
from tillstream.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def brute_force_duplicates(rows, width):
    words = {doc_id: tuple(reference_tokenize(text)) for doc_id, text in rows}
    shingles = {
        i: {w[pos : pos + width] for pos in range(max(len(w) - width + 1, 1))} - {()}
        for i, w in words.items()
    }
    groups = {i: i for i in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = {i: low if group == high else group for i, group in groups.items()}
    return [(i, len(shingles[i]), groups[i], i == groups[i]) for i in shingles]


@pytest.mark.parametrize("width", [2, 5])
def test_duplicate_groups_match_brute_force(spark, as_if_large, width):
    original = random_text(0, 60 * width)
    chain = [random_text(1, 60 * width)]
    for step in range(8):
        chain.append(mutate_text(chain[-1], 5, step))
    samples = [mutate_text(original, 1 + seed % 8, seed) for seed in range(90)] + [
        original,
        original.upper(),
        *chain,
    ]
    samples += [
        random_text(2, 80) + " " + random_text(seed, 14) for seed in range(100, 130)
    ] + ["one", " ONE ", "one two", "", ""]
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(samples)]
    result = find_near_duplicates(make_df(spark, rows), MinHash(width), part_docs=16)
    assert sort_rows(result.collect()) == sort_rows(brute_force_duplicates(rows, width))


@pytest.mark.parametrize("own_words", [17, 30])
def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch, own_words):
    row_counts, verify = [], near_duplicates._verify

    def verify_spy(cells, *args):
        row_counts.append(cells.count())
        return verify(cells, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    rows = [
        (doc_id, f"{random_text(0, 100)} {random_text(doc_id, own_words)}")
        for doc_id in range(1, 601)
    ]
    rows += [(1000 + doc_id, f"{text} more") for doc_id, text in rows[300:302]]
    actual = find_near_duplicates(make_df(spark, rows), part_docs=8).collect()
    assert sort_rows(actual) == sort_rows(brute_force_duplicates(rows, 5))
    # Tiling a single bucket containing every page would replicate each page 75 times.
    assert sum(not row.kept for row in actual) == 2 and sum(row_counts) < 25 * len(rows)


def test_pruning_large_buckets_preserves_matches_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_PARTS", 0)
    template = random_text(0, 84)
    rows = [
        (doc_id, f"{template} {random_text(doc_id, 21)}") for doc_id in range(1, 30)
    ]
    for left_length, right_length in ((10, 10), (20, 0)):
        # ID 50 also has a second text that is dissimilar to all others.
        suffixes = [
            (50, random_text(50, left_length)),
            (51, random_text(51, right_length)),
            (50, random_text(52, 60)),
        ]
        extra_rows = [(doc_id, f"{template} {suffix}") for doc_id, suffix in suffixes]
        duplicates = find_near_duplicates(make_df(spark, rows + extra_rows)).filter(
            "NOT kept"
        )
        assert duplicates.select("doc_id", "component_id").collect() == [(51, 50)]


def test_corpus_duplicate_groups_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert sort_rows(
        queries.near_duplicate_groups(spark, str(data_dir)).collect()
    ) == sort_rows(expected)
    assert not all(kept for *_, kept in expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows_with_id = [row for row in EDGE_CASE_ROWS if row[0] is not None]
    expected = [
        *brute_force_duplicates(rows_with_id, 5),
        (6, 36, 6, True),
        (None, 36, None, True),
        (None, 0, None, True),
    ]
    assert sort_rows(find_near_duplicates(odd_docs).collect()) == sort_rows(expected)
    assert find_near_duplicates(no_docs).collect() == []


def test_deduplicates_identical_rows_and_preserves_columns(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == sort_rows(
        set(EDGE_CASE_ROWS)
    )


def test_merges_pair_at_similarity_threshold():
    minhash = MinHash(1)
    shingles = minhash.shingle_sets(
        pa.array(["a b c d", "a b c d e", "u v w", "u v w x"])
    )
    assert minhash.merge_groups(shingles, np.arange(4)).tolist() == [0, 0, 2, 3]


@pytest.mark.parametrize(("shared", "survives"), [(160, True), (120, False)])
def test_posterior_filter_keeps_similar_pairs_and_prunes_dissimilar_pairs(
    shared, survives
):
    minhash, rng = MinHash(), np.random.default_rng(0)
    for _ in range(300):
        values = rng.integers(2**64, size=200, dtype=np.uint64)
        n_exclusive = (200 - shared) // 2
        signatures = minhash.signatures([values[n_exclusive:], values[:-n_exclusive]])
        assert len(minhash.survivors(signatures, 0, np.array([1]))) == survives
        assert np.equal(*minhash.buckets(signatures)).any() or not survives


def test_near_duplicates_need_linear_number_of_exact_comparisons(monkeypatch):
    minhash = MinHash()
    calls = []
    is_similar = MinHash.is_similar
    monkeypatch.setattr(
        MinHash, "is_similar", lambda *args: calls.append(1) or is_similar(*args)
    )
    shingles = minhash.shingle_sets(
        pa.array([mutate_text(random_text(0, 300), 1, seed) for seed in range(200)])
    )
    assert set(minhash.merge_groups(shingles, np.arange(200))) == {0}
    assert len(calls) == 199
