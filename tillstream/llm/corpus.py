"""Corpus table schemas and DataFrame helpers shared across operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.plans.scratch import materialize
from tillstream.sources.folders import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# A word is a number, a single kana or Han character (these scripts do not use spaces), or a run of letters.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|[0-9]++(?:[.,][0-9]++){{0,6}}|[{_CJK_RANGES}]"

# Maximum number of eight-byte keys to broadcast. Larger key sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "9m",
}


def read_corpus(spark: SparkSession, base_path: Location, table_name: str) -> DataFrame:
    """Read ``<base_path>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{os.fspath(base_path)}/{table_name}.parquet"
    )


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 bytes and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_text_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitised ``text`` and ``extra_cols`` to avoid collisions with internal column names."""
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text"), *extra_cols
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    # For pure ASCII input, ``lower`` is equivalent to ``translate`` and several times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a surrogate key that also distinguishes rows with null or duplicate IDs."""
    return F.xxhash64("doc_id", "text")


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose ``key`` is (``left_semi``) or is not (``left_anti``) in the single-column DataFrame ``keys``.

    Triggers a count of the keys. Small key sets are broadcast to avoid shuffling the document text.
    """
    distinct_keys = materialize(keys.toDF("listed_key").distinct(), "keys")
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    lookup = (
        F.broadcast(distinct_keys)
        if distinct_keys.count() <= MAX_BROADCAST_IDS
        else distinct_keys
    )
    return keyed_docs.join(lookup, F.col("key") == F.col("listed_key"), how).select(
        "row.*"
    )


@contextmanager
def frugal_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size and enable shuffle file cleanup after each action."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for name, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
