"""Detect and redact credentials. A permissive regex finds candidates, and a random forest filters out false positives.

The forest is trained with MLlib on labelled findings and compiled to a single SQL expression. Scanning therefore uses
only built-in Spark functions, and redaction requires no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import let, select_text_columns, sanitize_text
from tillstream.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    build_feature_columns,
)
from tillstream.plans.scratch import cached

REDACTED = "<SECRET>"


@dataclass(frozen=True)
class ForestModel:
    """A random forest compiled to SQL, which can be stored as plain text.

    ``votes`` is a SQL expression for the fraction of trees that classify the ``features`` struct as a secret.
    """

    votes: str
    threshold: float = 0.5


def fit_forest(
    findings_df: DataFrame,
    max_findings: int = 50_000,
    num_trees: int = 25,
    max_depth: int = 10,
) -> ForestModel:
    """Train a random forest on findings with ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    Samples at most ``max_findings`` rows, taking those with the lowest hashes. Unlabelled rows are dropped, and
    other nulls are treated as empty strings. Training is deterministic for a given set of findings.
    """
    input_columns = [F.col(name) for name in ("value", "before", "after", "path")]
    feature_columns = build_feature_columns(*input_columns)
    labelled_df = findings_df.filter("is_secret IS NOT NULL").select(
        F.xxhash64(*input_columns, "is_secret").alias("draw"),
        F.array(*feature_columns.values()).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    )
    sample_df = labelled_df.orderBy("draw").limit(max_findings).coalesce(1)
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
    )
    with cached(
        sample_df.withColumn("features", array_to_vector("features"))
    ) as training_df:
        if training_df.isEmpty():
            raise ValueError("There are no labelled findings to learn from.")
        model = classifier.fit(training_df)
    votes_sql = " + ".join(
        _tree_as_sql(tree.toDebugString, list(feature_columns)) for tree in model.trees
    )
    return ForestModel(f"({votes_sql}) / {num_trees}")


def scan_secrets(
    docs_df: DataFrame, forest: ForestModel, path: Column | None = None
) -> DataFrame:
    """Return one row per candidate with ``doc_id``, ``start`` (zero-based, in code points), ``length``, the model's
    ``score`` and ``is_secret``. The matched value is not returned.

    The score threshold is inclusive. ``path`` is the document's source path; null is treated as an unknown path.
    Null or empty text has no candidates. Duplicate rows are reported once; rows with a null id are also scanned.
    """
    matching_df = select_text_columns(docs_df, _path_column(path).alias("path")).filter(
        F.col("text").rlike(CANDIDATE_PATTERN)
    )
    # Hash before exploding; otherwise every candidate row would carry and hash the full text.
    candidates_df = _with_candidates(
        matching_df.withColumn("version", F.xxhash64("text", "path")), forest
    ).selectExpr(
        "doc_id",
        "version",
        "posexplode_outer(arrays_zip(transform(values, v -> length(v)), transform(gaps, g -> length(g)), scores))",
    )
    lengths_df = candidates_df.selectExpr(
        "doc_id",
        "version",
        "pos",
        "col.`0` AS length",
        "col.`1` AS gap",
        "col.scores AS score",
    )
    end_sql = "sum(gap + length) OVER (PARTITION BY doc_id, version ORDER BY pos)"
    offsets_df = (
        lengths_df.filter("length IS NOT NULL")
        .distinct()
        .selectExpr("*", f"{end_sql} - length AS start")
    )
    return offsets_df.selectExpr(
        "doc_id",
        "start",
        "CAST(length AS bigint)",
        "score",
        f"score >= {forest.threshold} AS is_secret",
    )


def redact_secrets(
    docs_df: DataFrame,
    forest: ForestModel,
    path: Column | None = None,
    mask: str = REDACTED,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and all other columns."""
    input_df = docs_df.select(
        F.struct("*").alias("row"),
        sanitize_text("text").alias("text"),
        _path_column(path).alias("path"),
    )
    masked_values = F.zip_with(
        "values",
        "scores",
        lambda value, score: F.when(score >= forest.threshold, mask).otherwise(value),
    )
    redacted_text = F.array_join(
        F.zip_with(
            "gaps", masked_values, lambda gap, value: F.concat_ws("", gap, value)
        ),
        "",
    )
    text = F.when(F.size("values") > 0, redacted_text).otherwise(F.col("row.text"))
    redacted_df = _with_candidates(input_df, forest).select("row", text.alias("text"))
    return redacted_df.select(
        *(
            name if name == "text" else F.col("row")[name].alias(name)
            for name in docs_df.columns
        )
    )


def _with_candidates(df: DataFrame, forest: ForestModel) -> DataFrame:
    """Add the candidates' ``values`` and ``scores``, and the ``gaps`` of text before, between and after them."""

    def extract_features(value: Column, index: Column) -> Column:
        before = F.concat_ws("", F.get("values", index - 1), F.get("gaps", index))
        context_expr = F.array(
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(F.get("gaps", index + 1), F.lit(CONTEXT_CHARS)),
        )

        def build_feature_struct(context: Column) -> Column:
            feature_columns = build_feature_columns(
                value, context[0], context[1], F.col("path")
            )
            return F.struct(
                *(feature.alias(name) for name, feature in feature_columns.items())
            )

        return let(context_expr, build_feature_struct)

    return (
        df.withColumn(
            "values", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
        )
        .withColumn(
            "gaps", F.when(F.size("values") > 0, F.split("text", CANDIDATE_PATTERN))
        )
        .withColumn("described", F.transform("values", extract_features))
        .withColumn(
            "scores", F.expr(f"transform(described, features -> {forest.votes})")
        )
    )


def _path_column(path: Column | None) -> Column:
    return F.lit("") if path is None else path.cast("string")


def _tree_as_sql(debug_string: str, feature_names: list[str]) -> str:
    """Convert an MLlib decision tree's debug string to a SQL expression.

    Each split is listed as an "If (feature n <= x)" line, the left subtree, an "Else" line and the right subtree.
    """
    lines = iter(debug_string.strip().splitlines()[1:])

    def parse_node() -> str:
        line = next(lines).strip()
        if leaf := re.fullmatch(r"Predict: (\S+)", line):
            return str(int(float(leaf[1])))
        feature_index, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left = parse_node()
        _ = next(lines)
        right = parse_node()
        return f"if(features.{feature_names[int(feature_index)]} <= {threshold}d, {left}, {right})"

    return parse_node()
