"""Tests for the relational warehouse, using a database embedded in the Spark process."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillstream.sources.database import embedded_database
from tillstream.sources.datasets import read_warehouse_tables


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        database.create()
        yield database


def test_read_partitions_are_balanced_despite_id_gaps(
    spark, database, empty_dir, monkeypatch
):
    monkeypatch.setattr("tillstream.sources.database.ROWS_PER_CONNECTION", 50)
    ids = spark.range(400).selectExpr(f"if(id = 0, {1 << 56}, id) AS sale_id")
    sales = ids.selectExpr("sale_id", "1L AS customer_id", "1L AS product_id")
    database.append(read_warehouse_tables(spark, empty_dir)._replace(sales=sales))
    partition_sizes = [
        size
        for _, size in database.read()
        .sales.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 100
