from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    sort_rows,
    physical_plan,
    read_rows,
    uses_python_udf,
)
from tillstream.llm import queries
from tillstream.llm.secret_examples import generate_example_findings
from tillstream.llm.secret_features import build_feature_columns
from tillstream.llm.secret_scans import fit_forest, redact_secrets, scan_secrets

# All of these values are made up for the test; none is a real credential.
HEX = "3f9a1c07be52d846a0c3e91f7b24d65808ac1e3d"
RANDOM = "q7ZtB1xW9mKe4RvN0sLd8YhC2uGa5PjF"
PRIVATE_KEY = f"-----BEGIN RSA PRIVATE KEY-----\n{RANDOM * 2}\n{RANDOM[::-1]}==\n-----END RSA PRIVATE KEY-----"
SECRETS = [
    ('été 🙂 token = "', HEX, '" and so on'),
    ('TOKEN = "', HEX.upper(), '"!!'),
    ("export SERVICE_API_KEY=", RANDOM, "\n"),
    ('{"clientSecret": "', RANDOM, '"}'),
    ("Authorization: Bearer ", RANDOM, ""),
    ("someone pasted ", f"ghp_{RANDOM}x1Y2", " here"),
    ("and then ", "AKIA" + "QZ7TB1XW9MKE4RVN", "."),
    ("password: ", "Vexquor8812!", "\n"),
    ("postgres://app:", "r8Kq2zLw91", "@db.test/shop"),
    ("", PRIVATE_KEY, "\n"),
]
NON_SECRETS = [
    f"fixed in commit {HEX}",
    f'sha256 = "{HEX}{HEX[:24]}"',
    'api_key = "YOUR_API_KEY_HERE"',
    'token = "${ACCESS_TOKEN}"',
    f'secret = "{"x" * 32}"',
    "request id: 9b2f4c1e-77aa-4d03-b5e8-0c6d21f9a347",
    "call getDefaultSessionManager first",
    "parcel 7086638319846192 is late",
    "see https://site.test/blog/2021/release-report-page",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_forest(generate_example_findings(spark))


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    held_out = generate_example_findings(spark, 200).subtract(
        generate_example_findings(spark)
    )
    features = build_feature_columns(*map(F.col, ("value", "before", "after", "path")))
    features_df = held_out.select(
        "is_secret",
        F.array(F.struct(*(v.alias(k) for k, v in features.items()))).alias("one"),
    )
    prediction_expr = f"transform(one, features -> {forest.votes})[0] >= 0.5"
    accuracy, count = features_df.selectExpr(
        f"avg(int(({prediction_expr}) = is_secret))", "count(*)"
    ).first()
    assert count > 900 and accuracy > 0.95


def test_locates_and_redacts_secrets_and_preserves_non_secrets(spark, forest):
    samples = ["".join(parts) for parts in SECRETS] + NON_SECRETS
    docs = make_df(spark, enumerate(samples))
    findings = scan_secrets(docs, forest).collect()
    expected = [
        (i, len(prefix), len(value)) for i, (prefix, value, _) in enumerate(SECRETS)
    ]
    assert sorted(row[:3] for row in findings if row.is_secret) == expected
    assert {row.doc_id for row in findings} == set(range(len(samples)))
    redacted = [f"{prefix}<SECRET>{suffix}" for prefix, _, suffix in SECRETS]
    assert [
        row.text for row in redact_secrets(docs, forest).collect()
    ] == redacted + NON_SECRETS


def test_file_path_affects_classification(spark, forest):
    rows = [
        (1, "password: Vexquor8812!", "notes.txt"),
        (2, "password: Vexquor8812!", "tests/login.py"),
    ]
    findings = scan_secrets(
        make_df(spark, rows, "doc_id bigint, text string, file string"),
        forest,
        F.col("file"),
    )
    assert dict(findings.select("doc_id", "is_secret").collect()) == {1: True, 2: False}


def test_detects_corpus_tokens_without_false_positives(spark, corpus_dir):
    expected = [
        (doc["doc_id"], match.start(1), 40)
        for doc in read_rows(corpus_dir, "documents")
        for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', doc["text"])
    ]
    result = queries.secret_findings(spark, str(corpus_dir))
    assert expected and sorted(
        row[:3] for row in result.collect() if row.is_secret
    ) == sorted(expected)
    assert not uses_python_udf(result)


def test_handles_edge_cases_and_empty_input(spark, forest, odd_docs, no_docs):
    redacted = redact_secrets(odd_docs, forest, F.lit(None))
    assert redacted.columns == odd_docs.columns and "Exchange" not in physical_plan(
        redacted
    )
    assert sort_rows(row[:2] for row in redacted.collect()) == sort_rows(EDGE_CASE_ROWS)
    assert (
        scan_secrets(odd_docs, forest).collect()
        == scan_secrets(no_docs, forest).collect()
        == []
    )
    line = f'token = "{HEX}"\n'
    findings = scan_secrets(make_df(spark, [(None, line * 300)] * 2), forest).collect()
    assert sorted(row.start for row in findings if row.is_secret) == [
        9 + n * len(line) for n in range(300)
    ]


def test_explode_does_not_copy_document_text_per_candidate(forest, odd_docs):
    (passthrough_columns,) = re.findall(
        r"Generate .*, \[(.*?)\], true,", physical_plan(scan_secrets(odd_docs, forest))
    )
    assert re.findall(r"(\w+)#", passthrough_columns) == ["doc_id", "version"]


def test_fit_forest_rejects_unlabelled_findings(spark):
    with pytest.raises(ValueError, match="no labelled findings"):
        fit_forest(
            generate_example_findings(spark, 1).withColumn(
                "is_secret", F.lit(None).cast("boolean")
            )
        )
