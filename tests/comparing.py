"""Comparing a query's rows with those of its SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.sources.datasets import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def normalize_rows(table: pa.Table) -> list[tuple]:
    """Timestamps become microseconds, so that time zones play no part. Floats are sorted on last."""
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    order = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(table.schema[i].type)
    )
    return sorted(
        zip(*columns), key=lambda row: [(row[i] is not None, row[i]) for i in order]
    )


def same_value(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """The same column names, types and rows, in any row order."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    for found, wanted in zip(normalize_rows(actual), normalize_rows(expected)):
        assert all(map(same_value, found, wanted)), (found, wanted)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
