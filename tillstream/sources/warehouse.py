"""Parquet-backed warehouse store, and helpers to create or read a warehouse on any supported backend."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.model import DIMENSIONS, WAREHOUSE_COLUMNS, Warehouse, get_max_ids
from tillstream.plans.concurrent import run_concurrently
from tillstream.sources.database import Database
from tillstream.sources.datasets import read_warehouse_tables
from tillstream.sources.folders import Location
from tillstream.sources.store import Snapshot, Table, TableStore, Transaction

# Key in a commit's progress metadata that holds each table's maximum id.
MAX_IDS_KEY = "highest_ids"

REJECTED = Table(
    "rejected",
    "seq bigint, msg_key string, msg_value string, status string, bad_fields string",
)
RELOADED = Table("reloaded", f"{WAREHOUSE_COLUMNS['sales']}, original_sale_id bigint")

# Lineage columns record each row's source message. Facts also record the category sent in that message, which
# may differ from the product's category. These columns are null for imported rows.
TABLES = (
    *(
        Table(
            dimension.table,
            f"{WAREHOUSE_COLUMNS[dimension.table]}, first_seq bigint",
            optional=["first_seq"],
        )
        for dimension in DIMENSIONS
    ),
    Table(
        "sales",
        f"{WAREHOUSE_COLUMNS['sales']}, seq bigint, sent_category_id bigint",
        optional=["seq", "sent_category_id"],
    ),
    REJECTED,
    RELOADED,
)


class WarehouseStore(TableStore):
    """Store for the four warehouse tables, rejected messages and reloaded facts. Commits track each table's max id."""

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location, TABLES)

    def current(self) -> Warehouse:
        """Read the four warehouse tables from a single consistent snapshot."""
        snapshot = self.snapshot()
        return Warehouse(*(snapshot.read(table) for table in Warehouse._fields))

    def import_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Import external rows into empty tables, preserving their ids."""
        txn = self.begin()
        non_empty_tables = [name for name in tables if not txn.base.is_empty(name)]
        if non_empty_tables:
            raise ValueError(
                f"Cannot import into tables that have been written to: {', '.join(non_empty_tables)}"
            )
        writes = (partial(txn.append, name, df) for name, df in tables.items())
        run_concurrently(self.spark, partial(record_ids, txn, tables), *writes)
        txn.commit()


def get_stored_max_ids(snapshot: Snapshot) -> dict[str, int]:
    """Return each table's id high-water mark from the commit metadata, without a table scan."""
    return snapshot.progress.get(MAX_IDS_KEY, {})


def record_ids(change: Transaction, added: Mapping[str, DataFrame]) -> None:
    """Advance the id high-water marks to cover the ``added`` rows."""
    stored_ids = get_stored_max_ids(change.base)
    updated_ids = {
        table: max(max_id, stored_ids.get(table, max_id))
        for table, max_id in get_max_ids(added).items()
    }
    change.progress[MAX_IDS_KEY] = stored_ids | updated_ids


def open_database(
    spark: SparkSession, location: Location | Database
) -> Database | None:
    """Return a ``Database`` if ``location`` is a connection or a JDBC URL, otherwise ``None``."""
    if isinstance(location, Database):
        return location
    return (
        Database(spark, os.fspath(location))
        if os.fspath(location).startswith("jdbc:")
        else None
    )


def create_warehouse(spark: SparkSession, location: Location | Database) -> None:
    """Create the four warehouse tables in a database or folder if they do not exist. Existing data is preserved."""
    (open_database(spark, location) or WarehouseStore(spark, location)).create()


def read_warehouse(spark: SparkSession, location: Location | Database) -> Warehouse:
    """Read a warehouse snapshot from a database, a ``WarehouseStore`` or a folder of ``wh_`` tables."""
    if database := open_database(spark, location):
        return database.read()
    store = WarehouseStore(spark, location)
    if not store.folder.exists():
        raise FileNotFoundError(f"There is no warehouse at {store.folder.path}")
    return store.current() if store.exists() else read_warehouse_tables(spark, location)
