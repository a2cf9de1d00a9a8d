from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, make_df, sort_rows, read_rows
from tillstream.llm import queries
from tillstream.llm.corpus import read_corpus
from tillstream.llm.language_id import (
    declared_language,
    fit_text_model,
    extract_host,
    identify_languages,
    filter_by_language,
)

DOCS_SCHEMA = "doc_id bigint, text string, tag string, site string"


@pytest.fixture(scope="module")
def twins(spark):
    """Fit a text model on two synthetic languages whose only shared word is "taxi"."""
    return fit_text_model(
        make_df(
            spark,
            [("aa", "taxi bobo"), ("zz", "taxi kuku")],
            "lang string, text string",
        )
    )


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    docs = read_corpus(spark, corpus_dir, "documents")
    result = identify_languages(
        docs.filter("doc_id % 2 = 1"), fit_text_model(docs.filter("doc_id % 2 = 0"))
    )
    correct, count = (
        result.join(docs, "doc_id")
        .selectExpr("count_if(accepted AND language = lang)", "count(*)")
        .first()
    )
    assert count == 500 and correct >= 0.98 * count


def test_metadata_determines_language_only_for_ambiguous_text(
    spark, twins, as_if_large
):
    hosts = [
        ("bobo", "www.one.example"),
        ("kuku", "shop.one.example"),
        ("kuku", "www.two.example"),
    ]
    hosts += [
        ("kuku", "www.three.co.zz"),
        ("bobo", "www.four.test"),
        ("bobo", "www.five.example"),
    ]
    unambiguous_rows = [
        (100, f"{word} " * 20, None, host) for word, host in hosts for _ in range(60)
    ]
    cases = [
        ("taxi", "ZZ-x", None, "zz"),
        ("taxi", "aa", None, "aa"),
        ("taxi", None, "WWW.one.example.", "aa"),
        ("taxi", None, "shop.one.example", "zz"),
        ("taxi", None, "new.two.example", "zz"),
        ("taxi", None, "unseen.co.zz", "zz"),
        ("taxi", None, "unseen.test", "aa"),
        ("bobo " * 20, "zz", "www.two.example", "aa"),
    ]
    rows = [
        *unambiguous_rows,
        *((i, *case[:3]) for i, case in enumerate(cases)),
        (50, "taxi", None, None),
    ]
    result = identify_languages(
        make_df(spark, rows, DOCS_SCHEMA), twins, F.col("tag"), F.col("site")
    )
    *resolved, unresolved = result.filter("doc_id < 100").orderBy("doc_id").collect()
    assert [(row.language, row.accepted) for row in resolved] == [
        (case[3], True) for case in cases
    ]
    assert not unresolved.accepted and unresolved.confidence == pytest.approx(
        0.5, abs=0.05
    )


def test_filter_drops_unknown_and_unselected_languages(spark, twins):
    rows = [
        (1, "bobo bobo", None, "a"),
        (1, "kuku kuku", None, "a"),
        (None, "совсем другой язык " * 9, "aa", "a"),
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    assert (
        sorted(
            filter_by_language(
                docs, twins, declared=F.col("tag"), host=F.col("site")
            ).collect()
        )
        == rows[:2]
    )
    assert filter_by_language(docs, twins, ["zz"]).collect() == [rows[1]]


def test_extracts_declared_language_and_host(spark):
    cases = [
        (
            "<HTML class=x LANG='de-AT'>",
            "https://me@www.site.test:8080/a?b",
            "de",
            "www.site.test",
        ),
        (
            '<html><meta content="fr" http-equiv="Content-Language">',
            "site.test/x",
            "fr",
            "site.test",
        ),
        ('<html lang=""><p lang="es">', "", None, ""),
        (None, None, None, None),
    ]
    pages = make_df(spark, [case[:2] for case in cases], "html string, url string")
    assert pages.select(declared_language("html"), extract_host("url")).collect() == [
        case[2:] for case in cases
    ]


def test_corpus_page_languages_match_url_paths(spark, corpus_dir):
    url_matches = {
        page["page_id"]: re.search(r"/([a-z]{2})/", page["url"])
        for page in read_rows(corpus_dir, "pages")
    }
    result = queries.corpus_languages(spark, str(corpus_dir))
    actual = result.filter("page_id IS NOT NULL").collect()
    assert (
        len(actual)
        == len(url_matches)
        == result.count() - len(read_rows(corpus_dir, "documents"))
    )
    assert sum(
        row.language == url_matches[row.page_id][1] for row in actual
    ) >= 0.98 * len(actual)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = fit_text_model(
        odd_docs.withColumn("lang", F.expr("if(doc_id > 10, 'aa', NULL)"))
    )
    actual = identify_languages(odd_docs, model, host=F.col("host")).collect()
    assert sort_rows([row.doc_id] for row in actual) == sort_rows(
        [doc_id] for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row[1:3] for row in actual if row.doc_id in (1, 2, 3)} == {("und", 0)}
    assert [row.accepted for row in actual if row.doc_id == 6] == [True, True]
    assert filter_by_language(odd_docs, model).columns == odd_docs.columns
    assert identify_languages(no_docs, model).collect() == []
    empty_model = fit_text_model(no_docs.withColumn("lang", F.lit("aa")))
    assert (
        identify_languages(odd_docs, empty_model)
        .filter("language != 'und' OR accepted")
        .isEmpty()
    )
