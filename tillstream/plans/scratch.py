"""Intermediate tables materialized to shared storage so that they survive executor loss.

Materializing truncates lineage and gives downstream plans accurate size statistics and column pruning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A new, empty folder under ``spark.checkpoint.dir``. Only in local mode may that setting be missing.

    Intermediate rows can hold card numbers, so the folder is removed when the application ends.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] not in (
            "local",
            "local-cluster",
        ):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        root = f"file://{tempfile.gettempdir()}"
    return TemporaryFolder(Folder(spark, root), f"tillstream-{purpose}")


class Scratch:
    """Storage for one operation's intermediate tables. As a context manager, it deletes them on exit.

    For iterative jobs, ``newest`` is the number of recent tables to retain; older ones are deleted.
    """

    def __init__(self, spark: SparkSession, purpose: str, newest: int | None = None):
        self._spark = spark
        self._folder = create_scratch_folder(spark, purpose)
        self._numbers = count()
        self._newest = newest
        if scope := _SCOPE.get():
            scope.push(self)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and return a DataFrame that reads the written files."""
        path = self._next_folder().path
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_result(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Materialize the result of ``compute``, then delete any scratch tables it created."""
        with scratch_scope():
            return self.keep(compute())

    def keep_parts(
        self, rows: DataFrame, partition_column: str, values: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Materialize ``rows`` partitioned by ``partition_column`` and return one DataFrame per value.

        Each DataFrame has its own size statistics. ``values`` must not require escaping in a path.
        """
        folder = self._next_folder()
        rows.write.partitionBy(partition_column).parquet(folder.path)
        partitions = {value: folder / f"{partition_column}={value}" for value in values}
        for partition in partitions.values():
            partition.create()
        reader = self._spark.read.schema(rows.drop(partition_column).schema)
        return {
            value: reader.parquet(partition.path)
            for value, partition in partitions.items()
        }

    def _next_folder(self) -> Folder:
        index = next(self._numbers)
        if self._newest and index > self._newest:
            self._folder.discard(str(index - self._newest - 1))
        return self._folder / str(index)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    The table is deleted when the enclosing ``scratch_scope`` exits or, without one, when the application ends.
    """
    return Scratch(rows.sparkSession, purpose).keep(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables of every ``Scratch`` created in this block on exit, even after a failure.

    Results read those tables lazily, so write or collect them inside the block.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
