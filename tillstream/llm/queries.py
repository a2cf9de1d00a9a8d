"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import read_corpus
from tillstream.llm.decontamination import find_leaks
from tillstream.llm.html_extraction import extract_main_text, fit_block_classifier
from tillstream.llm.language_id import (
    declared_language,
    fit_text_model,
    extract_host,
    identify_languages,
)
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.lm_scoring import score_texts
from tillstream.llm.minhash import MinHash
from tillstream.llm.near_duplicates import find_near_duplicates
from tillstream.llm.packing import split_into_pieces, pack_pieces
from tillstream.llm.secret_examples import generate_example_findings
from tillstream.llm.secret_scans import fit_forest, scan_secrets
from tillstream.llm.token_counts import count_tokens
from tillstream.llm.vocabularies import tokenizer_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document leaks, verbatim or with different numbers, names or units."""
    matches = find_leaks(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return matches.filter("is_leak").drop("is_leak")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(
        read_corpus(spark, data_dir, "documents"), ~is_held_out.eqNullSafe(True)
    )
    return scores.withColumn("trains", ~F.col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document by name or license notice."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than a training sequence."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {SEQUENCE_TOKENS} AS over_limit",
        "n_chunks",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_block_classifier(pages))
    return articles.selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS bigint) AS n_chars",
        "n_blocks",
        "n_kept",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the sequence and offset of each document piece."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page (from main text, markup and URL) and document (from text and source).

    Each row has either a ``page_id`` or a ``doc_id``. Document labels are used only for training, not as features.
    """
    docs = read_corpus(spark, data_dir, "documents")
    pages = read_corpus(spark, data_dir, "pages").withColumn(
        "declared", declared_language("html")
    )
    articles = extract_main_text(pages).withColumnRenamed("page_id", "doc_id")
    model = fit_text_model(docs)
    page_languages = identify_languages(
        articles, model, declared=F.col("declared"), host=extract_host("url")
    )
    doc_languages = identify_languages(docs, model, host=F.col("source"))
    return doc_languages.unionByName(
        page_languages.withColumnRenamed("doc_id", "page_id"), allowMissingColumns=True
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word-bigram similarity and flag the one to keep in each group."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each potential credential in the documents, with the forest classifier's prediction."""
    forest = fit_forest(generate_example_findings(spark))
    return scan_secrets(
        read_corpus(spark, data_dir, "documents"), forest, path=F.col("source")
    )


# DuckDB reference queries for the results, limited to the columns that can be expressed in SQL.

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LICENSE_PHRASES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), phrases(phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'), (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')
), places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)),
        lambda i: words[i + 1 : i + len(phrase)] = phrase)) AS place
    FROM split JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, if(len(words) < 2, words,
        list_distinct(list_transform(list_zip(words[:-2], words[2:]), lambda p: p[1] || ' ' || p[2]))) AS shingles
    FROM split
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""
