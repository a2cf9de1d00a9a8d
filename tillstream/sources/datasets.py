"""Readers for plain Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillstream.model import WAREHOUSE_COLUMNS, Warehouse
from tillstream.schemas import SALE_FIELDS
from tillstream.sources.folders import Location

_SALE_COLUMNS = ", ".join(f"{field} string" for field in ("sale_id", *SALE_FIELDS))

SCHEMAS = {
    "sale_events": f"seq bigint, {_SALE_COLUMNS}, sent_at timestamp",
    "sale_messages": "seq bigint, msg_key string, msg_value string, sent_at timestamp",
    "sale_files": "file_id bigint, file_name string, file_text string",
    "report_messages": "seq bigint, topic string, msg_value string, sent_at timestamp",
    "db_sales": "sale_id bigint, customer_id string, product_id string",
    **{f"wh_{name}": columns for name, columns in WAREHOUSE_COLUMNS.items()},
}


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{os.fspath(data_dir)}/{name}.parquet"
    )


def read_warehouse_tables(spark: SparkSession, data_dir: Location) -> Warehouse:
    """Read the four ``wh_`` tables."""
    return Warehouse(
        *(read_table(spark, data_dir, f"wh_{name}") for name in Warehouse._fields)
    )
