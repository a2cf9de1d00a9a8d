"""Detect license notices with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams, and a block matches a template if it contains enough of the template's tokens. Tokens are
sorted by ascending corpus frequency, and three filters prune candidates with no false negatives (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008):

- prefix filter: the block must contain at least one of the template's rarest tokens;
- length filter: the block must contain enough tokens from the template vocabulary;
- positional filter: the block must have enough tokens remaining after the first shared token.

Templates are passed as an argument, so everything broadcast or collected is bounded by their size, not the corpus size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import ascii_lower, row_key, select_text_columns
from tillstream.llm.license_templates import PHRASES, TEMPLATES, Template
from tillstream.plans.scratch import materialize

# Words consist of digits, letters and non-ASCII characters. Separators are enumerated so Java tests them in one lookup.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_PATTERN_SCHEMA = "first string, second string, length int, wording string, token int, phrase int, label string"
_PREFIX_SCHEMA = "rank int, template int, label string, needed int, tokens array<int>, marker array<int>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and detected licenses.

    ``n_base`` counts exact matches of ``phrases``. ``first_word`` and ``last_word`` are the word offsets of the first
    and last match (null if none), and ``base_labels`` lists the matched labels. ``labels`` also includes matching
    templates whose marker is present. Both lists are sorted and comma-separated. ``score`` is the highest containment
    among those phrases and templates, or 0 if there are none.

    Null or empty text has no words and no labels. Each row is scanned on its own text, regardless of its id.
    """
    _check_arguments(templates, threshold)
    keyed = select_text_columns(docs).select("doc_id", row_key().alias("key"), "text")
    # Tokenization dominates the cost, so share one pass between the word count, phrase matching and template matching.
    positions = materialize(
        _find_match_positions(keyed, _build_vocabulary(templates), phrases), "places"
    )
    tokens = positions.selectExpr("key AS doc_id", "at", "token")
    matches = match_templates(tokens, templates, threshold, tokenized=True).filter(
        "has_marker"
    )
    all_matches = matches.withColumnRenamed("doc_id", "key").unionByName(
        _phrase_positions(positions), allowMissingColumns=True
    )
    matches_by_key = all_matches.groupBy("key").agg(
        F.collect_set("label").alias("matched"),
        F.max("containment").alias("containment"),
        F.collect_set("named").alias("named"),
    )
    joined = positions.filter("at = -1").join(
        materialize(matches_by_key, "licenses"), "key", "left"
    )
    return joined.withColumn("at", F.coalesce("named", _empty_positions())).selectExpr(
        "doc_id",
        "CAST(n_words AS bigint) AS n_words",
        "CAST(size(at) AS bigint) AS n_base",
        "CAST(array_min(at.place) AS bigint) AS first_word",
        "CAST(array_max(at.place) AS bigint) AS last_word",
        "array_join(array_sort(array_distinct(at.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(at.label, coalesce(matched, array()))), ',') AS labels",
        "if(size(at) > 0, 1d, coalesce(containment, 0d)) AS score",
    )


def match_templates(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    *,
    tokenized: bool = False,
) -> DataFrame:
    """Find every block that contains at least a ``threshold`` fraction of a template's tokens.

    Blocks are twice as long as the longest template and overlap by half, so every notice fits within one block
    regardless of line breaks. Each output row has ``doc_id``, the block's ``first_word``, the ``template`` index and
    ``label``, ``containment`` and ``has_marker``. Rows that share an id, including null, are treated as one document.

    If ``tokenized`` is true, ``docs`` has one row per ``token`` with its word offset ``at``, instead of a text column.
    """
    _check_arguments(templates, threshold)
    token_sets = [set(_bigrams(template.text)) for template in templates]
    spark = docs.sparkSession
    vocabulary = _build_vocabulary(templates)
    stride = max(len(_bigrams(template.text)) for template in templates)
    positions = (
        docs
        if tokenized
        else _find_match_positions(select_text_columns(docs), vocabulary, {})
    )
    blocks = materialize(_group_tokens_by_block(positions, stride), "blocks")

    frequency = dict(
        blocks.select(F.explode("found").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    by_frequency = sorted(
        range(len(vocabulary)), key=lambda token: (frequency.get(token, 0), token)
    )
    ranks = {vocabulary[token]: rank for rank, token in enumerate(by_frequency)}
    prefixes = []
    for template_id, (template, tokens) in enumerate(zip(templates, token_sets)):
        sorted_ranks = sorted(ranks[token] for token in tokens)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(sorted_ranks))
        entry = (
            template_id,
            template.label,
            min_overlap,
            sorted_ranks,
            [ranks[token] for token in _bigrams(template.marker)],
        )
        prefixes += [
            (rank, *entry)
            for rank in sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        ]

    rank_lookup = F.expr(
        f"array({', '.join(str(ranks[token]) for token in vocabulary)})"
    )
    ranked = blocks.withColumn(
        "found",
        F.array_sort(F.transform("found", lambda token: F.get(rank_lookup, token))),
    )
    candidates = (
        ranked.selectExpr("*", "posexplode_outer(found) AS (position, rank)")
        .join(F.broadcast(spark.createDataFrame(prefixes, _PREFIX_SCHEMA)), "rank")
        .filter("size(found) >= needed")
        .filter("size(found) - position >= needed")
    )
    # The join emits a pair once per shared prefix token. Deduplicate by keeping the row for the first one.
    verified = candidates.withColumn("shared", F.array_intersect("tokens", "found"))
    return verified.filter(
        "size(shared) >= needed AND rank = array_min(shared)"
    ).selectExpr(
        "doc_id",
        f"block * {stride} AS first_word",
        "template",
        "label",
        "size(shared) / size(tokens) AS containment",
        "size(array_except(marker, shared)) = 0 AS has_marker",
    )


def _check_arguments(templates: Sequence[Template], threshold: float) -> None:
    if not (
        0 < threshold <= 1
        and templates
        and all(_bigrams(template.text) for template in templates)
    ):
        raise ValueError(
            "Give a threshold above 0 and up to 1, and templates of two words or more."
        )


def _build_vocabulary(templates: Sequence[Template]) -> list[tuple[str, str]]:
    """Return the sorted distinct template bigrams. A bigram's index is its token id."""
    return sorted(
        {token for template in templates for token in _bigrams(template.text)}
    )


def _find_match_positions(
    docs: DataFrame, vocabulary: Sequence[tuple[str, str]], phrases: Mapping[str, str]
) -> DataFrame:
    """Explode each text into one row per ``token`` or ``phrase`` match, with its word offset ``at`` and ``n_words``.

    Every input row also emits a sentinel at offset -1, so rows with no matches are preserved.
    """
    patterns = [
        _make_pattern_row(bigram, token=token)
        for token, bigram in enumerate(vocabulary)
    ]
    patterns += [
        _make_pattern_row(_tokenize(text), phrase=index, label=phrases[text])
        for index, text in enumerate(phrases)
    ]
    patterns_df = F.broadcast(
        docs.sparkSession.createDataFrame(patterns, _PATTERN_SCHEMA)
    )
    candidates = (
        docs.withColumn("words", _words())
        .selectExpr(
            "*",
            "size(words) - 2 AS n_words",
            "posexplode_outer(words) AS (index, word)",
        )
        .withColumns({"at": F.col("index") - 1, "word": ascii_lower("word")})
        .filter(
            (F.col("at") == -1)
            | F.col("word").isin(sorted({first for first, *_ in patterns}))
        )
        .withColumn("next", ascii_lower(F.expr("get(words, index + 1)")))
    )
    is_prefix_match = F.expr("word = first AND (length = 1 OR next = second)")
    is_full_match = ascii_lower(
        F.expr("array_join(slice(words, index + 1, length), ' ')")
    ) == F.col("wording")
    positions = candidates.join(
        patterns_df, is_prefix_match & is_full_match, "left"
    ).filter("at = -1 OR wording IS NOT NULL")
    return positions.select(
        *docs.drop("text").columns, "n_words", "at", "token", "phrase", "label"
    )


def _make_pattern_row(
    words: Sequence[str],
    token: int | None = None,
    phrase: int | None = None,
    label: str | None = None,
) -> tuple:
    """Build a ``_PATTERN_SCHEMA`` row. The first two words prune most positions before the full pattern is compared."""
    first, *rest = words
    return (
        first,
        rest[0] if rest else None,
        len(words),
        " ".join(words),
        token,
        phrase,
        label,
    )


def _group_tokens_by_block(positions: DataFrame, stride: int) -> DataFrame:
    """Collect each block's template tokens into ``found``. Other tokens cannot match, so they are not shuffled."""
    block_expr = (
        f"explode(sequence(greatest(at DIV {stride} - 1, 0), at DIV {stride})) AS block"
    )
    block_tokens = positions.filter("token IS NOT NULL").selectExpr(
        "doc_id", "token", block_expr
    )
    return block_tokens.groupBy("doc_id", "block").agg(
        F.collect_set("token").alias("found")
    )


def _words() -> Column:
    """Split ``text`` into words, preserving case. The array is always padded with one empty string at each end."""
    return F.split(F.expr("concat(' ', text, ' ')"), _SEPARATOR_PATTERN)


def _tokenize(text: str) -> list[str]:
    return re.split(_SEPARATOR_PATTERN, f" {text} ".encode().lower().decode())[1:-1]


def _bigrams(text: str) -> list[tuple[str, str]]:
    return list(pairwise(_tokenize(text)))


def _phrase_positions(positions: DataFrame) -> DataFrame:
    """Select phrase matches. The phrase id keeps matches with the same label and offset distinct."""
    return positions.filter("phrase IS NOT NULL").selectExpr(
        "key", "struct(at AS place, phrase, label) AS named"
    )


def _empty_positions() -> Column:
    return F.array().cast("array<struct<place: int, phrase: int, label: string>>")
