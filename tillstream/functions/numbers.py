"""Column expressions for monetary amounts, integers and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Spark's built-in cast also accepts non-ASCII digits, and hangs or fails on very large exponents.
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?0*\d{1,4})?\s*$"
# Valid representations of 0.00 whose exponent is out of range for the cast, such as ``0e50`` and ``1e-99999``.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"^\s*[+-]?(?=\.?\d)(?:0*+\.?0*+[eE][+-]?\d+|\d*+\.?\d*+[eE]-0*[1-9]\d{4,})\s*$"
)
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def money(column: str) -> Column:
    """Parse a decimal string, rounding half away from zero to cents. Invalid input becomes null.

    A sign, an exponent and surrounding whitespace are allowed. Unlike floating point, decimals keep sums
    independent of how the rows are partitioned or batched.
    """
    # Fast path: nearly all prices are short, unpadded ASCII, which is safe to cast without the slower regex.
    byte_length = f"octet_length({column})"
    is_safe_to_cast = f"{byte_length} <= 7 AND {byte_length} = length({column}) AND {column} > '!' AND substr({column}, -1) > '!'"
    amount = f"try_cast(if({is_safe_to_cast} OR {column} RLIKE r'{_DECIMAL_PATTERN}', {column}, NULL) AS {MONEY_TYPE})"
    return F.expr(
        f"coalesce({amount}, if({column} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}', 0, NULL))"
    )


def whole_number(column: str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Invalid input and overflow become null."""
    return F.expr(
        f"try_cast(if({column} RLIKE r'{_INTEGER_PATTERN}', {column}, NULL) AS bigint)"
    )


def money_sum(amount: str, alias: str, *, or_zero: bool = False) -> Column:
    """Sum the SQL expression ``amount`` exactly, then cast the total to double for reporting."""
    total = f"coalesce(sum({amount}), 0)" if or_zero else f"sum({amount})"
    return F.expr(f"CAST({total} AS double) AS {alias}")


def percentage(numerator: str, denominator: str) -> Column:
    """Compute a percentage from two counts, using integer arithmetic to round half up to one decimal place."""
    return F.expr(
        f"((2000L * {numerator} + {denominator}) DIV (2L * {denominator})) / 10"
    )
