"""Serialization, parsing and validation of JSON sale messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import encode, parse_json_object, json_keys_sql
from tillstream.schemas import MAX_TEXT_LENGTH, NULL_KEY, SALE_FIELDS

ACCEPTED_FILTER = "status = 'accepted'"


def encode_sales(sales: DataFrame) -> DataFrame:
    """Serialize ``sale_id`` and the sale fields into ``msg_key`` and ``msg_value``, preserving other columns."""
    payload_fields = ("sale_id", *SALE_FIELDS)
    return sales.withColumns(
        {
            "msg_key": F.coalesce("sale_id", F.lit(NULL_KEY)),
            "msg_value": encode(F.expr(f"struct({', '.join(payload_fields)})")),
        }
    ).drop(*payload_fields)


def decode_sales(messages: DataFrame, fields: Sequence[str] = SALE_FIELDS) -> DataFrame:
    """Parse ``fields`` from ``msg_value`` into string columns and add ``is_object``. Supports batch and streaming.

    A message that is not a single complete JSON object is retained with all fields null. Request only the
    fields you need: the parser skips the rest without allocating their strings.
    """
    return messages.withColumn(
        "_sale", parse_json_object("msg_value", fields)
    ).selectExpr(
        "* EXCEPT (_sale)",
        "_sale IS NOT NULL AS is_object",
        *(f"_sale.{field} AS {field}" for field in fields),
    )


def check_sales(messages: DataFrame) -> DataFrame:
    """Decode messages and validate them for the warehouse, adding ``status`` and ``bad_fields``.

    The status is the first match among ``no_value``, ``not_object``, ``missing_key``, ``too_long`` and
    ``accepted``. Null values are valid but missing keys are not, so the JSON keys are also parsed, though
    only for the few messages with a null field. Only rejected messages retain their ``msg_value``.
    """
    fields = sorted(SALE_FIELDS)
    any_null = " OR ".join(f"{field} IS NULL" for field in fields)
    missing_fields = f"array_except(array({', '.join(map(repr, fields))}), {json_keys_sql('msg_value')})"
    length_checks = ", ".join(
        f"if(length({field}) > {MAX_TEXT_LENGTH}, '{field}', NULL)" for field in fields
    )
    checked = decode_sales(messages).selectExpr(
        "*",
        f"if(is_object AND ({any_null}), array_join({missing_fields}, ','), '') AS _absent",
        f"concat_ws(',', {length_checks}) AS _overlong",
    )
    return checked.selectExpr(
        "* EXCEPT (msg_value, is_object, _absent, _overlong)",
        "if(is_object AND _absent = '' AND _overlong = '', NULL, msg_value) AS msg_value",
        """CASE WHEN msg_value IS NULL THEN 'no_value'
                WHEN NOT is_object THEN 'not_object'
                WHEN _absent != '' THEN 'missing_key'
                WHEN _overlong != '' THEN 'too_long'
                ELSE 'accepted' END AS status""",
        "CASE WHEN _absent != '' THEN _absent WHEN _overlong != '' THEN _overlong END AS bad_fields",
    )
