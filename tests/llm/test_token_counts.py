from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_ROWS, make_df, sort_rows, random_text, read_rows
from tillstream.llm import queries, vocabularies
from tillstream.llm.token_counts import count_tokens
from tillstream.llm.vocabularies import BroadcastTokenizer, tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"aAbé'sİΣ.,!<|> \n\t1",
    "é",
    "  ",
    "'ll",
    "🙂",
    "漢",
    "ß",
    " ",
    "­",
    "<s>",
    "<|endoftext|>",
]


def reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = random.Random(0)
    samples = [random_text(seed, 20 + 13 * seed) for seed in range(30)]
    samples += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=600)) for _ in range(60)]
    samples += [
        "x" + "a" * 3001,
        "word " + " " * 1501 + random_text(1, 50),
        "=" * 999 + "🙂" * 300,
        "漢字" * 700,
    ]
    encode = reference_encoder(name)
    counts = count_tokens(
        make_df(spark, enumerate(samples)), tokenizer_path(name), 151, 100
    ).collect()
    assert {row.doc_id: row.n_tokens for row in counts} == {
        i: len(encode(text)) for i, text in enumerate(samples)
    }
    assert max(row.n_chunks for row in counts) > 15


def test_overlap_widens_only_for_misaligned_chunks(spark):
    samples = [random_text(1, 400)[:2000], "x" + " " * 1999]
    counts = count_tokens(
        make_df(spark, enumerate(samples)),
        tokenizer_path("piece_bpe_32k.model"),
        151,
        100,
    )
    chunk_counts = dict(counts.select("doc_id", "n_chunks").collect())
    assert chunk_counts[0] == 13 and chunk_counts[1] < 13


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    path = tokenizer_path("piece_bpe_32k.model")
    encode = reference_encoder("piece_bpe_32k.model")
    expected = [
        (i, len((text or "").encode()), len(encode(text or "")))
        for i, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        count_tokens(odd_docs, path).drop("n_chunks").collect()
    ) == sort_rows(expected)
    assert count_tokens(no_docs, path).collect() == []


def test_corpus_token_counts_match_reference(spark, corpus_dir):
    encode = reference_encoder(queries.COUNTING_TOKENIZER)
    expected = {
        doc["doc_id"]: len(encode(doc["text"]))
        for doc in read_rows(corpus_dir, "documents")
    }
    actual = queries.token_counts(spark, str(corpus_dir)).collect()
    assert {row.doc_id: row.n_tokens for row in actual} == expected
    assert all(row.over_limit == (row.n_tokens > 4096) for row in actual)
    assert any(row.n_chunks > 1 for row in actual)


def test_cached_word_encoding_matches_full_text_encoding(spark):
    tokenizer = BroadcastTokenizer(spark, tokenizer_path("word_bpe_49k.json")).load()
    encode = reference_encoder("word_bpe_49k.json")
    characters = st.sampled_from(
        [*EDGE_CASE_FRAGMENTS, "<|ENDOFTEXT|>"]
    ) | st.characters(max_codepoint=0x17F)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(st.lists(characters, max_size=25).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_reference(samples):
        assert [ids.tolist() for ids in tokenizer.encode(pa.array(samples))] == [
            encode(text) for text in samples
        ]

    assert_matches_reference()


def test_case_and_punctuation_variants_share_cache_entry(spark, monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMO_WORDS", 12)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path("word_bpe_49k.json")).load()
    encode = reference_encoder("word_bpe_49k.json")
    merge = tokenizer._memo._merge
    merge_calls = []
    monkeypatch.setattr(
        tokenizer._memo, "_merge", lambda word: merge_calls.append(word) or merge(word)
    )
    words = ("till", "stream", "café")
    cases = (str.lower, str.upper, str.title)
    variants = " ".join(
        case(word) + suffix
        for suffix in ("", ".", ",", "?!")
        for case in cases
        for word in words
    )
    for _ in range(2):
        assert tokenizer.encode(pa.array([variants]))[0].tolist() == encode(variants)
    assert len(merge_calls) == len(words)
    for text in (random_text(1, 200), variants, ""):
        assert tokenizer.encode(pa.array([text]))[0].tolist() == encode(text)


def test_rejects_unknown_tokenizer_format(no_docs):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(no_docs, "vocabulary.txt")
