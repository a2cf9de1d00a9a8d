"""Parquet table store with atomic multi-table commits.

A micro-batch can be replayed or fail between writes, so plain appends would duplicate rows and expose
partial batches to readers. Instead, each write goes to a new folder and becomes visible only once a numbered
commit file references it::

    <location>/<table>/<commit number>-<random>/part-*.parquet
    <location>/_commits/<commit number>.json

The commit also records the writer's progress, keeping data and progress consistent. Files are never overwritten
or deleted, so existing snapshots stay valid. Each location supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.plans.concurrent import run_concurrently
from tillstream.plans.sizes import prefilter_by_keys
from tillstream.plans.skew import sort_key_sql
from tillstream.sources.folders import Folder, Location

# When a table exceeds this many segments, its newest small segments are compacted into one.
MAX_SEGMENTS = 24


@dataclass(frozen=True)
class Table:
    """Table definition: name, schema and write options.

    Tables with a ``key`` support upserts: the row with the highest ``version`` is current for each key, with ties
    resolved by the latest commit. Key comparison is null-safe, and an empty key defines a single-row table.
    ``optional`` columns default to null when omitted from a write. Each file is sorted by ``sorted_by``, so
    filters on those columns can skip most of its data.
    """

    name: str
    columns: str
    key: Sequence[str] | None = None
    version: Sequence[str] = ()
    optional: Sequence[str] = ()
    sorted_by: Sequence[str] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class Segment(NamedTuple):
    """A folder of data files produced by a single write to a table."""

    folder: str
    size: int


class TableStore:
    """A set of tables that share a location and a commit log."""

    def __init__(
        self, spark: SparkSession, location: Location, tables: Iterable[Table]
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.commits = self.folder / "_commits"
        self.tables = {table.name: table for table in tables}
        self._latest: Snapshot | None = None

    @classmethod
    def open(cls, spark: SparkSession, location: Location) -> TableStore:
        """Open the existing store at ``location``, loading table definitions from its latest commit."""
        store = cls(spark, location, [])
        if not store.exists():
            raise FileNotFoundError(
                f"Nothing has been committed at {store.folder.path}"
            )
        return store

    def exists(self) -> bool:
        return self.snapshot().number > 0

    def create(self) -> None:
        """Create the tables if the store does not exist. Existing data is preserved."""
        if not self.exists():
            for name in self.tables:
                (self.folder / name).create()
            self.begin().commit()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        if self._latest is None:
            commit_number = max(
                (
                    int(name[:-5])
                    for name in self.commits.names()
                    if name[:-5].isdigit()
                ),
                default=0,
            )
        else:
            commit_number = self._latest.number
        while (self.commits / _commit_file_name(commit_number + 1)).exists():
            commit_number += 1
        if self._latest is None or self._latest.number != commit_number:
            self._latest = self._load(commit_number)
        return self._latest

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def begin(self) -> Transaction:
        return Transaction(self.snapshot())

    def replace(self, table_dfs: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite multiple tables in a single commit."""
        txn = self.begin()
        run_concurrently(
            self.spark,
            *(partial(txn.replace, name, df) for name, df in table_dfs.items()),
        )
        return txn.commit()

    def unused_folders(self) -> list[str]:
        """List orphaned folders from failed or superseded writes, for a retention job to remove."""
        snapshot = self.snapshot()
        referenced_folders = {
            segment.folder
            for segments in snapshot.segments.values()
            for segment in segments
        }
        return [
            (self.folder / name / folder).path
            for name in self.tables
            for folder in (self.folder / name).names()
            if folder not in referenced_folders
            and folder < f"{snapshot.number + 1:010d}"
        ]

    def _load(self, commit_number: int) -> Snapshot:
        if commit_number == 0:
            return Snapshot(self, 0, {}, {})
        commit = json.loads(self.commits.read_text(_commit_file_name(commit_number)))
        for definition in commit["tables"]:
            self.tables.setdefault(definition["name"], Table(**definition))
        segments = {
            name: [Segment(*entry) for entry in entries]
            for name, entries in commit["segments"].items()
        }
        return Snapshot(self, commit_number, segments, commit["progress"])


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of a store at one commit, isolated from later commits."""

    store: TableStore
    number: int
    segments: dict[str, list[Segment]]
    progress: dict[str, Any]

    def is_empty(self, name: str) -> bool:
        """Return whether the table has never been written to."""
        return not self.segments.get(name)

    def read(
        self, name: str, near: DataFrame | None = None, where: str = "true"
    ) -> DataFrame:
        """Read the table's rows as of this snapshot.

        ``near`` holds lookup values for a subset of columns (key columns, if the table has a key).
        Non-matching rows may be prefiltered, so that a small batch does not shuffle a large table.
        The SQL predicate ``where`` is pushed down to the file scan, before deduplication. For a keyed table, a
        predicate that matches one version of a row must therefore match all later versions.
        """
        table = self.store.tables[name]
        segments = self.segments.get(name, [])
        df = _scan_segments(self.store, table, segments).filter(where)
        if near is not None:
            df = prefilter_by_keys(df, near)
        if table.key is None:
            return df
        latest_df = _get_latest_versions(df, table) if len(segments) > 1 else df
        return latest_df.filter("NOT _deleted").drop("_commit", "_deleted")


class Transaction:
    """Writes staged on top of a snapshot, invisible to readers until ``commit``.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        self.base = base
        self.spark = base.store.spark
        self.progress = dict(base.progress)
        self._store = base.store
        self._number = base.number + 1
        self._segments = {
            name: list(segments) for name, segments in base.segments.items()
        }

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table and return a DataFrame backed by the written files."""
        table = self._store.tables[name]
        return _scan_segments(
            self._store,
            table,
            [self._add(table, df.selectExpr(*_schema_cast_expressions(df, table)))],
        )

    def upsert(self, name: str, df: DataFrame, deleted: str = "false") -> None:
        """Upsert ``df``, which must have one row per key. Rows matching the SQL predicate ``deleted`` are tombstones."""
        table = self._store.tables[name]
        metadata_exprs = (f"{self._number}L AS _commit", f"{deleted} AS _deleted")
        self._add(
            table, df.selectExpr(*_schema_cast_expressions(df, table), *metadata_exprs)
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._segments[name] = []
        write = self.append if self._store.tables[name].key is None else self.upsert
        write(name, df)

    def commit(self) -> Snapshot:
        """Atomically commit all writes and progress. Fails if another writer has committed since the base snapshot."""
        for name, table in self._store.tables.items():
            if len(self._segments.get(name, ())) > MAX_SEGMENTS:
                self._compact(table)
        tables = [asdict(table) for table in self._store.tables.values()]
        commit = {
            "tables": tables,
            "segments": self._segments,
            "progress": self.progress,
        }
        self._store.commits.add_text(
            _commit_file_name(self._number), json.dumps(commit)
        )
        return Snapshot(self._store, self._number, self._segments, self.progress)

    def _add(self, table: Table, df: DataFrame) -> Segment:
        segment_name = f"{self._number:010d}-{uuid.uuid4().hex[:12]}"
        folder = self._store.folder / table.name / segment_name
        (
            df.sortWithinPartitions(*table.sorted_by) if table.sorted_by else df
        ).write.parquet(folder.path)
        segment = Segment(segment_name, folder.size())
        self._segments.setdefault(table.name, []).append(segment)
        return segment

    def _compact(self, table: Table) -> None:
        # Skip old segments that are larger than all newer ones combined, to limit write amplification.
        segments = self._segments[table.name]
        start = 0
        while start < len(segments) - 2 and segments[start].size > sum(
            s.size for s in segments[start + 1 :]
        ):
            start += 1
        df = _scan_segments(self._store, table, segments[start:])
        if table.key is not None:
            df = _get_latest_versions(df, table)
            df = df if start else df.filter("NOT _deleted")
        self._segments[table.name] = segments[:start]
        self._add(table, df)


def overwrite_tables(
    tables: Mapping[str, DataFrame], output: Location
) -> dict[str, DataFrame]:
    """Overwrite the named tables at ``output`` in a single commit and return the committed DataFrames."""
    spark = next(iter(tables.values())).sparkSession
    definitions = [
        Table(name, ", ".join(map(" ".join, df.dtypes))) for name, df in tables.items()
    ]
    snapshot = TableStore(spark, output, definitions).replace(tables)
    return {name: snapshot.read(name) for name in tables}


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"


def _schema_cast_expressions(df: DataFrame, table: Table) -> list[str]:
    """Build SQL expressions that cast ``df`` to the table schema, filling missing optional columns with null."""
    null_defaults = dict.fromkeys(set(table.optional) - set(df.columns), "NULL")
    return [
        f"CAST({null_defaults.get(field.name, field.name)} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    ]


def _scan_segments(
    store: TableStore, table: Table, segments: list[Segment]
) -> DataFrame:
    schema_ddl = (
        table.columns
        if table.key is None
        else f"{table.columns}, _commit bigint, _deleted boolean"
    )
    paths = [(store.folder / table.name / segment.folder).path for segment in segments]
    df = store.spark.read.schema(schema_ddl).parquet(*paths)
    return df if paths else df.limit(0)


def _get_latest_versions(df: DataFrame, table: Table) -> DataFrame:
    # Apply max_by per column so that all-numeric tables use hash aggregation and avoid a sort.
    version = sort_key_sql([*table.version, "_commit"])
    agg_exprs = (
        F.expr(f"max_by({name}, {version}) AS {name}")
        for name in df.columns
        if name not in table.key
    )
    return df.groupBy(*table.key).agg(*agg_exprs).selectExpr(*df.columns)
