"""Read and restore export files: UTF-8 JSON arrays of sales delivered to a landing folder.

The prefix of a name such as ``17_store4.json`` is the file's delivery number. Spark ignores names that start with
a dot or an underscore, so producers can upload under a hidden name and then rename.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstream.plans.skew import skew_join
from tillstream.schemas import BINARY_FILE_SCHEMA
from tillstream.sources.folders import Folder, Location
from tillstream.sources.topics import batch_bytes

# Files up to this many bytes are read whole by one task; larger files are read in chunks by many. Chunked reads cost
# several times as much in total, so the threshold is based on what fits in a task's memory.
WHOLE_FILE_SETTING = "spark.tillstream.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 256 << 20


def read_export_files(spark: SparkSession, location: Location) -> DataFrame:
    """Return one row per file: ``file_id`` (null without a delivery number), ``file_name`` and ``file_text``.

    ``file_text`` is null for large files; use ``read_pieces`` to read their contents.
    """
    files = spark.read.load(os.fspath(location), "binaryFile", recursiveFileLookup=True)
    # Zero-byte files appear in Spark's file index but produce no rows.
    if len(files._jdf.inputFiles()) == files.count():
        return _with_file_text(files)
    paths = spark.createDataFrame(pa.table({"uri": files.inputFiles()})).selectExpr(
        "replace(uri, ':///', ':/') path"
    )
    empty_files = paths.join(
        files.selectExpr("_metadata.file_path AS path"), "path", "left_anti"
    )
    return _with_file_text(files).union(
        empty_files.selectExpr(*_file_columns("path"), "''")
    )


def stream_export_files(spark: SparkSession, location: Location) -> DataFrame:
    """Stream the same rows as ``read_export_files``, ingesting each file once on arrival. Empty files are skipped."""
    folder = Folder(spark, location)
    folder.create()
    # By default Spark would ignore a file that arrives with a modification time of more than a week ago.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
    return _with_file_text(reader.load(folder.path, "binaryFile", BINARY_FILE_SCHEMA))


def read_pieces(
    spark: SparkSession, location: Location, selected_files: DataFrame
) -> DataFrame:
    """Read the large files whose ``file_name`` is in ``selected_files``, split into chunks at each closing brace.

    Each chunk has its ``text``, excluding the brace, and a ``place`` sort key that increases through the file.
    """
    files = spark.read.text(os.fspath(location), lineSep="}", recursiveFileLookup=True)
    # Filtering on the path range lets Spark prune files from earlier batches without opening them.
    in_range = F.col("_metadata.file_path").between(
        *selected_files.agg(F.min("file_name"), F.max("file_name")).first()
    )
    chunks = (
        files.filter(_is_large_file_sql(spark))
        .filter(in_range)
        .selectExpr(
            *_file_columns(),
            "_metadata.file_size AS file_size",
            "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS row) AS place",
            "value AS text",
        )
    )
    return skew_join(
        chunks, selected_files, ["file_name"], "left_semi", spread_by="place"
    )


def restore_export_files(
    archive: DataFrame, location: Location, split_by: str | None = None
) -> None:
    """Write archived exports (``file_id``, ``file_name``, ``file_text``) to a new folder, one file per row.

    If ``split_by`` is set, the output is partitioned into ``<column>=<value>`` folders. Tasks write the files
    directly because Spark's writers cannot set file names. Task retries are idempotent.
    """
    folder = Folder(archive.sparkSession, location)
    if folder.names():
        raise FileExistsError(folder.path)
    folder.create()
    root_uri = re.sub("^s3a:", "s3:", folder.uri)

    def write_files(rows: Iterator[Row]) -> None:
        from pyarrow.fs import FileSystem

        file_system, base_path = FileSystem.from_uri(root_uri)
        for partition_dir, name, content in rows:
            file_system.create_dir(base_path + partition_dir)
            with file_system.open_output_stream(
                f"{base_path}{partition_dir}/{name}", compression=None
            ) as stream:
                stream.write(content)

    stem_sql = r"left(regexp_replace(file_name, r'\.json$|[^A-Za-z0-9_-]', ''), 100)"
    archive.select(
        F.format_string(f"/{split_by}=%s", split_by) if split_by else F.lit(""),
        F.expr(f"format_string('%d_%s.json', file_id, {stem_sql})"),
        F.expr("CAST(concat(file_text, chr(10)) AS binary)"),
    ).foreachPartition(write_files)


def _with_file_text(files: DataFrame) -> DataFrame:
    is_large = _is_large_file_sql(files.sparkSession)
    small_files = files.filter(f"NOT {is_large}").selectExpr(
        *_file_columns(), "string(content) AS file_text"
    )
    return small_files.union(
        files.filter(is_large).selectExpr(*_file_columns(), "NULL")
    )


def _is_large_file_sql(spark: SparkSession) -> str:
    return f"_metadata.file_size > {int(spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)))}"


def _file_columns(path: str = "_metadata.file_path") -> tuple[str, str]:
    return (
        f"try_cast(regexp_extract({path}, '/(-?[0-9]+)_[^/]*$') AS bigint) AS file_id",
        f"{path} AS file_name",
    )
