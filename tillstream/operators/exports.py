"""Convert export files to sale messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import json_objects, json_keys_sql
from tillstream.operators.messages import decode_sales
from tillstream.plans.windows import row_number, sliced_window
from tillstream.schemas import NULL_KEY, SALE_FIELDS


def split_files(files_df: DataFrame) -> DataFrame:
    """Return one row per JSON array element: ``file_id``, ``file_name``, ``item_no``, ``msg_value`` and ``problem``.

    Non-object elements have ``problem`` set to ``not_object``. A file that is not one complete array yields a
    single ``not_array`` row, and a file with null text a single ``unread`` row. Each file is split by a single
    task, so the elements are rebalanced across partitions before further processing.
    """
    elements = F.coalesce(
        json_objects("file_text"),
        F.expr("array(if(file_text IS NULL, 'unread', 'not_array'))"),
    )
    items_df = files_df.select(
        "file_id", "file_name", F.posexplode(elements).alias("item_no", "item")
    )
    is_file_error = "item IN ('unread', 'not_array')"
    return items_df.hint("rebalance", "file_name", "item_no").selectExpr(
        "file_id",
        "file_name",
        f"if({is_file_error}, NULL, CAST(item_no AS bigint)) AS item_no",
        f"if({is_file_error}, NULL, item) AS msg_value",
        f"CASE WHEN {is_file_error} THEN item WHEN item IS NULL THEN 'not_object' END AS problem",
    )


def items_to_sales(items_df: DataFrame) -> DataFrame:
    """Decode the JSON object elements into flat sale rows with their source ``file_id`` and ``item_no``."""
    fields = ("sale_id", *SALE_FIELDS)
    return decode_sales(items_df.filter("msg_value IS NOT NULL"), fields).select(
        "file_id", "item_no", *fields
    )


def add_message_keys(items_df: DataFrame) -> DataFrame:
    """Add ``msg_key`` to each element. Objects without a ``sale_id`` field have ``problem`` set to ``no_sale_id``."""
    is_missing_id = f"sale_id IS NULL AND NOT array_contains({json_keys_sql('msg_value')}, 'sale_id')"
    return decode_sales(items_df, ["sale_id"]).selectExpr(
        "* EXCEPT (is_object, sale_id, problem)",
        f"coalesce(sale_id, '{NULL_KEY}') AS msg_key",
        f"coalesce(problem, if({is_missing_id}, 'no_sale_id', NULL)) AS problem",
    )


def items_to_messages(keyed_items_df: DataFrame, first_seq: int = 0) -> DataFrame:
    """Convert valid elements to messages, numbered consecutively in delivery order, with their source in headers."""
    numbered_df = sliced_window(
        keyed_items_df.filter("problem IS NULL"),
        order=["file_id", "file_name", "item_no"],
        seq=row_number(after=first_seq - 1),
    )
    headers_sql = (
        "map('file_id', CAST(file_id AS string), 'item_no', CAST(item_no AS string))"
    )
    return numbered_df.selectExpr(
        "seq", "msg_key", "msg_value", f"{headers_sql} AS headers"
    )
