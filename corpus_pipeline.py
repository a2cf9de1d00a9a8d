"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is written as Parquet
to the shared folder before the next one reads it. All but the last return the ``documents`` schema and ignore extra
columns. Every stage handles nulls, empty or very large texts, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <folder of tables> <output folder>
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import read_corpus
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.language_id import fit_text_model, filter_by_language
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tillstream.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from tillstream.llm.secret_examples import generate_example_findings
from tillstream.llm.secret_scans import fit_forest, redact_secrets
from tillstream.llm.vocabularies import tokenizer_path
from tillstream.plans.scratch import Scratch
from tillstream.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a corpus language. Drop texts that are null, empty or have no letters.

    The ``lang`` column supplies the training labels, so it is not also a feature. ``source`` is used as the host.
    """
    return filter_by_language(
        docs.select(*COLUMNS), fit_text_model(docs), host=F.col("source")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one lowest-id row per group and all null-id rows."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text length changed. No rows are dropped."""
    with_length_df = docs.select(*COLUMNS, F.length("text").alias("before"))
    redacted_df = redact_secrets(
        with_length_df,
        fit_forest(generate_example_findings(spark)),
        path=F.col("source"),
    )
    n_chars = F.when(F.length("text") != F.col("before"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and positions in the packed sequences.

    A null text produces only the end-of-document token.
    """
    pieces = split_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    A stage's intermediate tables are removed as soon as its output is written.
    """
    outputs = Scratch(spark, "corpus", newest=1)
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = outputs.keep_result(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus-pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
