"""Document fingerprints from closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

Here a k-mer is a sequence of k words. It is an anchor if its first or last s-mer (sequence of s words) has the lowest
hash of all its s-mers. Selection depends only on the k-mer, so a passage has the same anchors in every document that
contains it, and any 2k - s - 1 consecutive words include an anchor. Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import WORD_PATTERN, let, select_text_columns, sanitize_text

KMER_WORDS = 6
SMER_WORDS = 2


def anchors(text: Column | str, k: int = KMER_WORDS, s: int = SMER_WORDS) -> Column:
    """Return the text's fingerprint: an array of anchors with ``place`` (zero-based word offset) and ``hash``.

    Case and punctuation are ignored. A text too short to contain an anchor is hashed whole as a single anchor. Null
    or empty text has no anchors.
    """
    if not 0 < s < k:
        raise ValueError("The inner run must be shorter than the k-mer.")
    text, last_offset = sanitize_text(text), k - s

    def make_anchor(pos: Column, *hash_inputs: Column) -> Column:
        return F.struct(pos.alias("place"), F.xxhash64(*hash_inputs).alias("hash"))

    def find_closed_syncmers(smers: Column) -> Column:
        def get_smer_hashes(pos: Column) -> list[Column]:
            return [F.get(smers, pos + offset) for offset in range(last_offset + 1)]

        def is_closed(pos: Column) -> Column:
            hashes = get_smer_hashes(pos)
            return F.least(hashes[0], hashes[-1]) == F.least(*hashes)

        positions = F.when(
            F.size(smers) >= k, F.sequence(F.lit(0), F.size(smers) - k)
        ).otherwise(F.array())
        return F.transform(
            F.filter(positions, is_closed),
            lambda pos: make_anchor(pos, *get_smer_hashes(pos)),
        )

    def fingerprint_words(words: Column) -> Column:
        smers = F.transform(
            words,
            lambda word, pos: F.xxhash64(
                word, *(F.get(words, pos + n) for n in range(1, s))
            ),
        )
        fallback = F.array(
            make_anchor(
                F.lit(0), F.when(F.size(words) > 0, words).otherwise(F.array(text))
            )
        )
        return let(
            let(smers, find_closed_syncmers),
            lambda syncmers: F.when(
                (F.size(syncmers) > 0) | (text == ""), syncmers
            ).otherwise(fallback),
        )

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), fingerprint_words
    )


def digest(fingerprint: Column) -> Column:
    """Return a 32-character hex digest of a fingerprint's anchors and their positions."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), fingerprint)), 16, "0")
        for salt in range(2)
    )
    return F.lower(F.concat(*halves))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of two fingerprints' distinct anchors that match by position, from 0 to 1.

    A shared anchor matches if it has the same position in both, or the same shift as another shared anchor. This
    excludes short coincidental overlaps. Two empty fingerprints have a similarity of 1.
    """
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    has_overlap = F.size(F.array_intersect(left["hash"], right["hash"])) > 0

    def count_aligned(shifts: Column) -> Column:
        return F.size(
            F.filter(
                shifts,
                lambda x, i: x.isin(
                    F.lit(0), F.get(shifts, i - 1), F.get(shifts, i + 1)
                ),
            )
        )

    n_matches = F.when(
        has_overlap, let(F.sort_array(_anchor_shifts(left, right)), count_aligned)
    ).otherwise(0)
    return F.coalesce(F.try_divide(n_matches, union_size), F.lit(1.0))


def fingerprint_documents(
    docs: DataFrame, k: int = KMER_WORDS, s: int = SMER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``anchors`` and ``digest`` for each row, without a shuffle.

    Identical texts have identical fingerprints. Duplicate rows and rows with a null ID are processed like any other.
    """
    fingerprints = select_text_columns(docs).select(
        "doc_id", anchors("text", k, s).alias("anchors")
    )
    return fingerprints.withColumn("digest", digest(F.col("anchors")))


def locate_passages(
    queries: DataFrame, corpus: DataFrame, k: int = KMER_WORDS, min_anchors: int = 3
) -> DataFrame:
    """Locate passages from a small set of ``queries`` in ``corpus``. Both are outputs of ``fingerprint_documents``.

    A passage is a chain of overlapping anchors with the same word shift between the two texts. Each row has
    ``query_id``, ``doc_id``, the start offsets ``query_word`` and ``doc_word``, and the ``n_words`` spanned by its
    ``n_anchors``. Duplicate rows count once. Cost grows with the number of passages found, so use near-duplicate
    detection instead to compare an entire corpus with itself.
    """
    query_anchors = queries.selectExpr(
        "doc_id AS query_id", "inline(anchors) AS (query_word, hash)"
    )
    matches = corpus.selectExpr(
        "doc_id", "inline_outer(anchors) AS (doc_word, hash)"
    ).join(query_anchors, "hash")
    window_spec = "OVER (PARTITION BY query_id, doc_id, shift ORDER BY query_word)"
    return (
        matches.selectExpr(
            "query_id", "doc_id", "query_word", "doc_word - query_word AS shift"
        )
        .distinct()
        .selectExpr("*", f"query_word - lag(query_word) {window_spec} >= {k} AS is_new")
        .selectExpr("*", f"count_if(is_new) {window_spec} AS passage")
        .groupBy("query_id", "doc_id", "shift", "passage")
        .agg(
            F.expr("min(query_word) AS low"),
            F.expr("max(query_word) AS high"),
            F.expr("count(*) AS n_anchors"),
        )
        .filter(F.col("n_anchors") >= min_anchors)
        .selectExpr(
            "query_id",
            "doc_id",
            "low query_word",
            "low + shift doc_word",
            f"high - low + {k} n_words",
            "n_anchors",
        )
    )


def _anchor_shifts(left: Column, right: Column) -> Column:
    """Return the position shift between the first occurrences of each shared anchor.

    Positions in ``left`` are encoded as negatives, so sorting by hash and position makes those occurrences adjacent.
    """
    left_entries = F.transform(
        left, lambda x: F.struct(x["hash"].alias("hash"), (-1 - x["place"]).alias("at"))
    )
    right_entries = F.transform(
        right, lambda x: F.struct(x["hash"].alias("hash"), x["place"].alias("at"))
    )

    def compute_adjacent_shifts(merged: Column) -> Column:
        def compute_shift(entry: Column, index: Column) -> Column:
            next_entry = F.get(merged, index + 1)
            is_pair = (
                (entry["at"] < 0)
                & (next_entry["at"] >= 0)
                & (entry["hash"] == next_entry["hash"])
            )
            return F.when(is_pair, next_entry["at"] + entry["at"] + 1)

        return F.array_compact(F.transform(merged, compute_shift))

    return let(
        F.sort_array(F.concat(left_entries, right_entries)), compute_adjacent_shifts
    )
