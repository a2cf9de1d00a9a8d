"""String normalization and key construction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(column: str) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return F.expr(f"nullif(lower(trim({column})), '')")


def card_number(column: str) -> Column:
    """Remove spaces from a card number, returning null if the result is empty."""
    return F.expr(f"nullif(replace({column}, ' ', ''), '')")


def natural_key(columns: Sequence[str], alone_by: str | None = None) -> Column:
    """Build a composite string key that matches if and only if all ``columns`` are equal and non-null.

    A row with a null component gets a null key, or a unique fallback key if the unique column ``alone_by`` is
    given. This lets one aggregation or equi-join handle both kinds of row, and avoids skew from null keys.
    """
    lengths = ", ".join(
        f"':', CAST(octet_length({column}) AS string)" for column in columns
    )
    key = f"concat({', '.join(columns)}, {lengths})"
    return F.expr(
        f"coalesce({key}, concat(CAST({alone_by} AS string), '#'))" if alone_by else key
    )
