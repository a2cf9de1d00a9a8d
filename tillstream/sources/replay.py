"""Replay a stored table as a stream to rebuild a streaming job's tables from historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.plans.scratch import create_scratch_folder
from tillstream.plans.skew import TableProfile
from tillstream.plans.windows import values_at
from tillstream.sources.folders import Folder
from tillstream.sources.topics import FileBroker

MIN_ROWS_PER_FILE = 5000


def assign_approx_batches(
    df: DataFrame, batches: int, order_col: str = "seq"
) -> DataFrame:
    """Add ``batch_no``, splitting rows into roughly equal-sized batches by range of a unique integer column."""
    percentiles = ", ".join(f"{batch_no / batches}d" for batch_no in range(batches))
    upper_bounds = (
        df.selectExpr(
            f"percentile_approx({order_col}, array({percentiles}), 100)"
        ).first()[0]
        or []
    )
    return _assign_batches_by_bounds(
        df, order_col, [bound + 1 for bound in upper_bounds[1:]]
    )


def assign_equal_batches(
    df: DataFrame, batches: int, order_col: str = "seq"
) -> DataFrame:
    """Like ``assign_approx_batches``, but exact: zero-based rank r of n rows goes to batch ``batches * r // n``."""
    profile = TableProfile(df)
    start_ranks = [
        -(-batch_no * profile.count // batches) for batch_no in range(1, batches)
    ]
    bounds = values_at(
        df, order_col, [rank for rank in start_ranks if rank < profile.count], profile
    )
    return _assign_batches_by_bounds(df, order_col, bounds)


class Replay:
    """Feeds batches staged in ``batch_no=<n>`` folders to running streaming queries, one batch at a time."""

    def __init__(self, staging_folder: Folder, release: Callable[[Folder, str], None]):
        partitions = (name.partition("=") for name in staging_folder.names())
        self.batch_numbers = sorted(
            int(value) for column, _, value in partitions if column == "batch_no"
        )
        self.released: list[int] = []
        self._staged = staging_folder
        self._release = release

    @classmethod
    def into_topics(cls, messages: DataFrame, broker: FileBroker) -> Replay:
        """Create a replay from messages with ``topic`` and ``batch_no`` columns."""
        # A batch may come from only a few input files, so cap the rows per file to spread it across all cores.
        parallelism = messages.sparkSession.sparkContext.defaultParallelism
        batch_sizes = [
            size for _, size in messages.groupBy("batch_no").count().collect()
        ]
        rows_per_file = max(
            max(batch_sizes, default=0) // parallelism + 1, MIN_ROWS_PER_FILE
        )
        return cls(
            broker.stage(messages, "batch_no", rows_per_file=rows_per_file),
            broker.release,
        )

    @classmethod
    def as_stream(cls, df: DataFrame) -> tuple[Replay, DataFrame]:
        """Return a replay of any DataFrame with a ``batch_no`` column, and the streaming DataFrame it feeds."""
        spark = df.sparkSession
        broker = FileBroker(
            spark,
            create_scratch_folder(spark, "replay"),
            df.drop("batch_no").schema.toDDL(),
        )
        return cls.into_topics(
            df.withColumn("topic", F.lit("rows")), broker
        ), broker.stream("rows")

    def play(
        self,
        *queries: StreamingQuery,
        batches: int | None = None,
        after_each: Callable[[], None] | None = None,
    ) -> None:
        """Release the next ``batches`` batches (all remaining by default), then stop the queries.

        After each batch, wait for every query in order to finish processing it.
        """
        try:
            _process_all_available(queries)
            for batch_no in self.batch_numbers[len(self.released) :][:batches]:
                self.released.append(batch_no)
                self._release(
                    self._staged / f"batch_no={batch_no}",
                    f"{self._staged.name}-{batch_no}",
                )
                _process_all_available(queries)
                if after_each:
                    after_each()
        finally:
            for query in queries:
                query.stop()


def _assign_batches_by_bounds(
    df: DataFrame, order_col: str, bounds: list[int]
) -> DataFrame:
    """Add ``batch_no`` using inclusive lower ``bounds`` for batches 1 and up; earlier rows go to batch 0."""
    return df.withColumn(
        "batch_no",
        F.expr(
            " + ".join(["0", *(f"int({order_col} >= {bound})" for bound in bounds)])
        ),
    )


def _process_all_available(queries: tuple[StreamingQuery, ...]) -> None:
    for query in queries:
        query.processAllAvailable()
