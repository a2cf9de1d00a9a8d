"""JDBC storage for the warehouse. Each table has an integer primary key; all other columns are text."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillstream.model import (
    DIMENSIONS,
    PRIMARY_KEYS,
    WAREHOUSE_COLUMNS,
    Warehouse,
    cast_foreign_keys,
)
from tillstream.plans.concurrent import run_concurrently
from tillstream.schemas import MAX_TEXT_LENGTH
from tillstream.session import prefixed_settings

# Session settings with this prefix are passed to Spark's JDBC source as options, such as ``user`` and ``password``.
OPTION_PREFIX = "spark.tillstream.jdbcOption."
DEFAULT_PROPERTIES = {"batchsize": "5000", "fetchsize": "5000"}

ROWS_PER_CONNECTION = 20_000

# If an executor is lost just after its task commits, Spark's retry of that task fails with a primary key violation.
# The insert is then retried with only the missing rows.
INSERT_ATTEMPTS = 3


class Database:
    """The four warehouse tables at a JDBC ``url``; ``properties`` holds connection options such as credentials.

    At most ``max_connections`` tasks read or write a table concurrently, so that a large cluster does not
    overload the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ):
        self.spark = spark
        self.url = url
        self.properties = {
            **DEFAULT_PROPERTIES,
            **prefixed_settings(spark, OPTION_PREFIX),
            **(properties or {}),
        }
        self.max_connections = max_connections

    def create(self) -> None:
        """Create any missing tables, leaving existing data unchanged."""
        # Spark binds strings as CLOBs on Derby, which then rejects nulls for any other column type.
        text_type = (
            "CLOB"
            if self.url.startswith("jdbc:derby:")
            else f"VARCHAR({MAX_TEXT_LENGTH})"
        )
        with self.connection() as connection:
            existing_tables = _table_names(connection)
            for table, key in PRIMARY_KEYS.items():
                if table not in existing_tables:
                    columns = ", ".join(
                        f"{column} {text_type}" for column in _text_columns(table)
                    )
                    statement = (
                        f"CREATE TABLE {table} ({key} BIGINT PRIMARY KEY, {columns})"
                    )
                    connection.createStatement().executeUpdate(statement)

    def read(self) -> Warehouse:
        """Read all four tables, casting foreign keys to integers.

        Each read is bounded by the table's current max id, captured for facts first. A concurrent loader that
        appends dimensions before facts therefore cannot cause orphaned facts in the result.
        """
        return Warehouse(
            **{table: self.scan(table) for table in reversed(Warehouse._fields)}
        )

    def scan(self, table: str, from_id: int | None = None) -> DataFrame:
        """Read a table up to its current max id, optionally starting at ``from_id`` (inclusive)."""
        return self._read_ranges(table, self._id_ranges(table, from_id))

    def counts(self, tables: Sequence[str]) -> dict[str, int]:
        """Return each table's row count, computed in the database."""
        with self.connection() as connection:
            return {
                table: _numbers(connection, f"SELECT COUNT(*) FROM {table}")[0]
                for table in tables
            }

    def highest_ids(self) -> dict[str, int]:
        """Return each table's max id, or 0 for an empty table."""
        with self.connection() as connection:
            return {
                table: _numbers(connection, f"SELECT MAX({key}) FROM {table}")[0]
                for table, key in PRIMARY_KEYS.items()
            }

    def append(self, warehouse: Warehouse) -> dict[str, DataFrame]:
        """Insert rows with new ids and return, per table, the rows rejected for exceeding the max text length.

        Dimensions are inserted before facts. Each task uses one transaction, so retrying a failed call inserts
        only the missing rows. Raises ``ValueError`` if an id already exists with different values.
        """
        run_concurrently(
            self.spark,
            *(
                partial(self._insert, dimension.table, warehouse)
                for dimension in DIMENSIONS
            ),
        )
        self._insert("sales", warehouse)
        return {
            table: df.filter(_exceeds_max_length_sql(table))
            for table, df in warehouse._asdict().items()
        }

    @contextmanager
    def connection(self) -> Iterator[Any]:
        """Yield a ``java.sql.Connection`` for statements that Spark's JDBC source cannot execute."""
        # Use Spark's connection factory so that a JDBC driver supplied with --jars or --packages is found.
        jvm = self.spark._jvm
        scala_props = jvm.PythonUtils.toScalaMap(self.properties)
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "sales", scala_props
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def _insert(self, table: str, warehouse: Warehouse) -> None:
        key = PRIMARY_KEYS[table]
        valid_df = getattr(warehouse, table).filter(
            f"NOT {_exceeds_max_length_sql(table)}"
        )
        min_id, count = valid_df.selectExpr(f"min({key})", "count(*)").first()
        if count == 0:
            return
        cast_exprs = [
            f"CAST({column} AS string) AS {column}" for column in _text_columns(table)
        ]
        for attempts_left in reversed(range(INSERT_ATTEMPTS)):
            missing_df = self._missing(table, valid_df, min_id).selectExpr(
                key, *cast_exprs
            )
            sorted_df = missing_df.repartitionByRange(
                self._connections(count), key
            ).sortWithinPartitions(key)
            try:
                return sorted_df.write.jdbc(self.url, table, "append", self.properties)
            except Py4JJavaError:
                if not attempts_left:
                    raise

    def _missing(self, table: str, df: DataFrame, min_id: int) -> DataFrame:
        key = PRIMARY_KEYS[table]
        ranges = self._id_ranges(table, min_id)
        if not ranges:
            return df
        values_sql = f"struct({', '.join(_text_columns(table))})"
        joined_df = df.join(
            self._read_ranges(table, ranges).selectExpr(key, f"{values_sql} AS stored"),
            key,
            "left",
        )
        if (
            conflicts := joined_df.filter(
                f"stored IS NOT NULL AND NOT stored <=> {values_sql}"
            )
            .select(key)
            .take(1)
        ):
            raise ValueError(
                f"The database has a different row under {key} {conflicts[0][0]} in {table}."
            )
        return joined_df.filter("stored IS NULL")

    def _read_ranges(self, table: str, ranges: list[tuple[int, int]]) -> DataFrame:
        key = PRIMARY_KEYS[table]
        if not ranges:
            return self.spark.read.schema(WAREHOUSE_COLUMNS[table]).parquet().limit(0)
        predicates = [f"{key} BETWEEN {lower} AND {upper}" for lower, upper in ranges]
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )
        cast_exprs = (
            f"CAST({column} AS string) AS {column}" for column in _text_columns(table)
        )
        return cast_foreign_keys(
            df.selectExpr(f"CAST({key} AS bigint) AS {key}", *cast_exprs), table
        )

    def _id_ranges(self, table: str, from_id: int | None) -> list[tuple[int, int]]:
        """Return the inclusive id bounds of each read partition.

        Ids have gaps, so a fixed stride could skew nearly all rows into one partition. Instead, the bounds come
        from a single pass over the primary key, advancing by the same number of rows each step.
        """
        key = PRIMARY_KEYS[table]
        with self.connection() as connection:
            where = "" if from_id is None else f"WHERE {key} >= {from_id}"
            count, lower, upper = _numbers(
                connection,
                f"SELECT COUNT(*), MIN({key}), MAX({key}) FROM {table} {where}",
            )
            if count == 0:
                return []
            starts, num_partitions = [lower], self._connections(count)
            offset_sql = f"ORDER BY {key} OFFSET {count // num_partitions} ROWS FETCH FIRST 1 ROW ONLY"
            while len(starts) < num_partitions:
                starts += _numbers(
                    connection,
                    f"SELECT {key} FROM {table} WHERE {key} >= {starts[-1]} {offset_sql}",
                )
        return [(start, end - 1) for start, end in pairwise([*starts, upper + 1])]

    def _connections(self, row_count: int) -> int:
        return min(math.ceil(row_count / ROWS_PER_CONNECTION), self.max_connections)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database in the driver JVM, for testing exports. No port is opened."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Executors cannot reach an embedded database; give the URL of a shared one."
        )
    # Prevent Derby from writing a log file to the working directory.
    system_props = spark._jvm.java.lang.System.getProperties()
    system_props.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true", max_connections=4)
    finally:
        # Derby signals a successful drop by throwing an exception.
        with suppress(Py4JJavaError), Database(spark, f"{url};drop=true").connection():
            pass


def _text_columns(table: str) -> list[str]:
    return [column.split()[0] for column in WAREHOUSE_COLUMNS[table].split(",")][1:]


def _exceeds_max_length_sql(table: str) -> str:
    lengths = ", ".join(f"length({column})" for column in _text_columns(table))
    return f"greatest(0, {lengths}) > {MAX_TEXT_LENGTH}"


def _numbers(connection: Any, query: str) -> list[int]:
    result = connection.createStatement().executeQuery(query)
    result.next()
    return [
        result.getLong(index + 1)
        for index in range(result.getMetaData().getColumnCount())
    ]


def _table_names(connection: Any) -> set[str]:
    tables = connection.getMetaData().getTables(None, connection.getSchema(), "%", None)
    names = set()
    while tables.next():
        names.add(tables.getString("TABLE_NAME").lower())
    return names
