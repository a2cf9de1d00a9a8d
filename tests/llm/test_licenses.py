from __future__ import annotations

import random
import re
from itertools import pairwise

import duckdb
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    mutate_text,
    make_df,
    sort_rows,
    random_text,
    read_rows,
)
from tillstream.llm import queries
from tillstream.llm.license_templates import TEMPLATES
from tillstream.llm.licenses import match_templates, scan_licenses


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_template_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    notices = [
        mutate_text(
            " ".join(reference_tokenize(t.text)), rng.randint(0, 3), rng.random()
        )
        for t in TEMPLATES * 3
    ]
    rows = [
        (i, f"{random_text(i, rng.randint(0, 70))} {text} {rng.choice(notices)}")
        for i, text in enumerate(notices)
    ]
    stride = max(len(reference_tokenize(template.text)) - 1 for template in TEMPLATES)
    expected = []
    for doc_id, text in rows:
        bigrams = list(pairwise(reference_tokenize(text)))
        for start in range(0, len(bigrams), stride):
            for template_id, template in enumerate(TEMPLATES):
                template_bigrams = set(pairwise(reference_tokenize(template.text)))
                overlap = len(
                    template_bigrams & set(bigrams[start : start + 2 * stride])
                )
                if 100 * overlap >= percent * len(template_bigrams):
                    expected.append(
                        (
                            doc_id,
                            start,
                            template_id,
                            template.label,
                            overlap / len(template_bigrams),
                        )
                    )
    result = match_templates(make_df(spark, rows), threshold=percent / 100).drop(
        "has_marker"
    )
    assert expected and sort_rows(result.collect()) == sort_rows(expected)


def test_distinguishes_similar_licenses(spark):
    cases = {
        "This library is free software; you can\n * redistribute it and/or modify it under the terms of the GNU Lesser"
        "\n * General Public License as published by the Free Software Foundation": "lgpl",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "// SPDX-License-Identifier: Apache-2.0\nAll Rights Reserved": "all-rights-reserved,apache-2",
        "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction": "mit",
        "Released under the terms of a driving license, all rights to MIT reserved.": "",
    }
    actual = scan_licenses(make_df(spark, enumerate(cases))).orderBy("doc_id").collect()
    assert [row.labels for row in actual] == list(cases.values())
    assert 0.8 <= actual[3].score < 1 and actual[4].score == 0


def test_corpus_license_labels_match_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(str(corpus_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(queries.LICENSE_PHRASES_SQL).fetchall()
    actual = queries.license_labels(spark, str(corpus_dir)).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    gpl_doc_ids = {
        doc["doc_id"]
        for doc in read_rows(corpus_dir, "documents")
        if "the GNU General Public" in doc["text"]
    }
    assert gpl_doc_ids and gpl_doc_ids == {
        row.doc_id for row in actual if "gpl" in row.labels
    }


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    expected = [
        (doc_id, len(reference_tokenize(text)), 0, None, None, "", "", 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(scan_licenses(odd_docs).collect()) == sort_rows(expected)
    assert scan_licenses(no_docs).collect() == []
    null_id_docs = make_df(
        spark, [(None, "CC BY NC, cc-by-nc"), (None, "all rights reserved")]
    )
    assert sort_rows(scan_licenses(null_id_docs).collect()) == [
        (None, 3, 0, None, None, "", "all-rights-reserved", 1.0),
        (None, 6, 2, 0, 3, "cc-by-nc", "cc-by-nc", 1.0),
    ]


def test_scans_input_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def count_read(row):
        reads.add(1)
        return row

    rows = [(1, "Released under the MIT License."), (2, random_text(2, 50)), (3, None)]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(count_read),
        "doc_id bigint, text string",
    )
    assert {row.doc_id: row.labels for row in scan_licenses(docs).collect()} == {
        1: "mit",
        2: "",
        3: "",
    }
    assert reads.value == len(rows)


@pytest.mark.parametrize(
    "phrases",
    [
        {},
        {
            "cc": "a",
            "CC BY": "a",
            "cc-by": "b",
            "cc by cc": "b",
            "ok mit": "c",
            "École 漢字 🙂": "d",
        },
    ],
)
def test_counts_phrases_per_row_regardless_of_id_case_and_separators(spark, phrases):
    # Synthetic texts. Unicode lowercasing maps the Kelvin sign to "k", but only ASCII A-Z may be lowercased.
    edge_case_texts = [
        "CC by CC\x00BY_cc",
        "...cc",
        "OK\nMIT!",
        "oK mit ok MİT ok",
        "ÉCOLE 漢字 🙂 école 漢字 🙂",
        "-",
        "",
        None,
    ]
    rows = [(doc_id, text) for doc_id in (1, 1, None, None) for text in edge_case_texts]
    expected = []
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matches = [
            (pos, label)
            for phrase, label in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + len(reference_tokenize(phrase))]
            == reference_tokenize(phrase)
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first = min(positions, default=None)
        last = max(positions, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                first,
                last,
                labels,
                labels,
                float(bool(matches)),
            )
        )
    assert sort_rows(
        scan_licenses(make_df(spark, rows), phrases=phrases).collect()
    ) == sort_rows(expected)
