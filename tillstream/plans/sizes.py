"""Size estimates and the join optimizations that depend on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The table size above which lookups are prefiltered, and the maximum Bloom filter size in 64-bit words.
NARROW_ABOVE_BYTES = 16 << 20
FILTER_WORDS = 1 << 21

# Gives a false positive rate of about 0.5%.
KEYS_PER_WORD = 4


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Unknown sizes yield a very large value."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimated_bytes(table) <= threshold


def should_prefilter(table: DataFrame) -> bool:
    return estimated_bytes(table) > NARROW_ABOVE_BYTES


def prefilter_by_keys(
    table: DataFrame, lookup_keys: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Prefilter a large ``table`` with a Bloom filter built from the columns of ``lookup_keys``.

    All matching rows are retained, including matches on null, but other rows may pass too. Filtering during the
    scan avoids shuffling the whole table when it is joined to a batch. Small tables are returned unchanged.

    Each key sets four bits in one word, and only nonzero words are broadcast. A few keys produce a tiny, nearly
    exact filter, and ten million still reject 99% of non-matching rows. Passing ``key_count`` sizes the filter
    to the keys, which makes the broadcast up to four times smaller.
    """
    if not should_prefilter(table):
        return table
    key_hash = f"xxhash64({', '.join(lookup_keys.columns)})"
    num_words = (
        FILTER_WORDS
        if key_count is None
        else min(key_count // KEYS_PER_WORD + 1, FILTER_WORDS)
    )
    word_index = f"pmod({key_hash} >> 24, {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in range(0, 24, 6)
    )
    bloom_filter = lookup_keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return table.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0"),
        "left_semi",
    )
