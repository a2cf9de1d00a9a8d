from __future__ import annotations

import struct

import tokenizers

import corpus_pipeline
from tests.llm.samples import mutate_text, store, read_rows, with_conflicting_columns
from tillstream.llm.corpus import read_corpus
from tillstream.llm.queries import PACKING_TOKENIZER
from tillstream.llm.vocabularies import tokenizer_path
from tillstream.plans.scratch import materialize

# Synthetic test value; not a real credential.
TOKEN = "3f9a1c07be52d846a0c3e91f7b24d65808ac1e3d"


def test_each_stage_affects_only_targeted_rows(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    items = read_rows(source_dir, "benchmark")
    words = [
        word
        for doc in read_rows(source_dir, "documents")
        if doc["lang"] == "en"
        for word in doc["text"].split()
    ]
    clean_texts = [
        " ".join(word for word in words[start::97][:300] if word.isalpha())
        for start in range(24)
    ]
    samples = dict(enumerate(clean_texts[:20])) | {
        100: None,
        101: "12 34 ?!",
        200: clean_texts[0],
        201: mutate_text(clean_texts[1], 2, 0),
        300: f"{clean_texts[20]} {items[0]['text']} {clean_texts[21]}",
        400: f'{clean_texts[22]} token = "{TOKEN}"',
    }
    rows = [
        {"doc_id": i, "text": text, "lang": "en", "n_chars": len(text or "")}
        for i, text in samples.items()
    ]
    store(
        tmp_path,
        "documents",
        [*rows, rows[5], {"text": clean_texts[23], "source": "web"}],
        source_dir,
    )
    store(tmp_path, "benchmark", items, source_dir)

    docs, remaining_ids = read_corpus(spark, tmp_path, "documents"), {*samples, None}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {200, 201}, {300}, set()]
    ):
        input_docs, docs = docs, materialize(
            stage(spark, with_conflicting_columns(docs), str(tmp_path)), "stage"
        )
        remaining_ids -= dropped_ids
        assert (
            docs.dtypes == input_docs.dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    expected = {
        **dict(enumerate(clean_texts[:20])),
        400: f'{clean_texts[22]} token = "<SECRET>"',
        None: clean_texts[23],
    }
    output_rows = docs.collect()
    assert (
        len(output_rows) == len(expected)
        and {row.doc_id: row.text for row in output_rows} == expected
    )
    assert all(row.n_chars in (len(row.text), None) for row in output_rows)

    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    pieces = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs), str(tmp_path)
    ).collect()
    assert {
        row.doc_id: list(struct.unpack(f"<{row.length}I", row.ids)) for row in pieces
    } == {doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected.items()}


def test_empty_tables_produce_no_sequences(spark, data_root, tmp_path):
    for table_name in ("documents", "benchmark"):
        store(tmp_path, table_name, [], data_root / "sf0.001")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
