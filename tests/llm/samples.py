"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchors at block bucket component count declared digest features found gaps host item key kept label
    length lot n_tokens node offset part path plain row score scores size trains values window word words""".split()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go ku la mer nos pi ra sul tev".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, n_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ÀÉÎ İstanbul Straße ǅ é 漢字かな 🙂 \x00 no break"),
    (6, random_text(6, 40)),
    (6, random_text(6, 40)),
    (None, random_text(7, 40)),
    (None, None),
    (-(2**62), random_text(8, 40)),
    (2**62, random_text(9, 30_000)),
    (10, "a" * 50_000),
]


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("other") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def read_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def store(data_dir: Path, table_name: str, rows: list[dict], schema_dir: Path) -> None:
    schema = pq.read_schema(schema_dir / f"{table_name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, schema), data_dir / f"{table_name}.parquet"
    )


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return re.search("Python|Pandas|InArrow", physical_plan(df)) is not None
