"""Product category classification from the words in a product's name.

Each word has a weight for every category it appears in. The weight grows steeply with the share of the word's
occurrences in that category, so one discriminative noun outweighs a common brand and adjective. The model is a
table of word weights applied with a join, so neither the vocabulary nor the categories must fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.learning.evaluation import Evaluation
from tillstream.learning.splits import holdout_condition
from tillstream.plans.scratch import materialize
from tillstream.plans.skew import skew_join


def product_labels(sales: DataFrame) -> DataFrame:
    """Return each product name with its ``first_seq`` and its earliest non-empty ``category``."""
    label = "min_by(category, if(category != '', seq, NULL)) AS category"
    named_sales = sales.filter("product_name IS NOT NULL")
    # Pre-aggregate on both columns with a hash aggregation, so the sort-based aggregation has few rows to sort.
    product_categories = named_sales.groupBy("product_name", "category").agg(
        F.expr("min(seq) AS seq")
    )
    return product_categories.groupBy("product_name").agg(
        F.expr(label), F.expr("min(seq) AS first_seq")
    )


def fit_word_weights(products: DataFrame) -> DataFrame:
    """Compute the weight (``vote``) of each ``word`` per ``category`` from labelled products."""
    return (
        _words(products)
        .groupBy("word", "category")
        .count()
        .selectExpr(
            "word",
            "category",
            "count / (sum(count) OVER (PARTITION BY word) + 1) AS share",
        )
        .selectExpr("word", "category", "ceil(1e12 * pow(share, 3)) AS vote")
    )


def predict_categories(
    products: DataFrame, word_weights: DataFrame, fallback: str | None
) -> DataFrame:
    """Add ``predicted_category`` to rows with a unique ``product_name``, using ``fallback`` if no word is known."""
    top_categories = (
        skew_join(
            _words(products.select("product_name")),
            word_weights,
            ["word"],
            spread_by="product_name",
        )
        .groupBy("product_name", "category")
        .agg(F.expr("sum(vote) AS votes"))
        .groupBy("product_name")
        .agg(F.expr("min_by(category, (-votes, category)) AS winner"))
    )
    predicted = F.coalesce("winner", F.lit(fallback)).alias("predicted_category")
    return products.join(top_categories, "product_name", "left").select(
        *products.columns, predicted
    )


def evaluate_categories(sales: DataFrame) -> Evaluation:
    """Train on the oldest 80% of labelled products, then predict the newest 20% and all unlabelled products."""
    products = materialize(product_labels(sales), "product-labels")
    labelled = products.filter("category IS NOT NULL")
    is_holdout = holdout_condition(labelled, "first_seq")
    training = labelled.filter(~is_holdout)
    majority_class = (
        training.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .first()
    )
    fallback = majority_class.category if majority_class else None

    to_predict = products.filter(is_holdout | F.isnull("category")).select(
        "product_name", "category"
    )
    predictions = materialize(
        predict_categories(to_predict, fit_word_weights(training), fallback),
        "categories",
    )
    accuracies = [
        F.avg((F.col("category") == predicted).cast("int"))
        for predicted in (F.col("predicted_category"), fallback)
    ]
    return Evaluation(
        predictions,
        "accuracy",
        *predictions.agg(*accuracies, F.count("category")).first(),
    )


def _words(products: DataFrame) -> DataFrame:
    words = r"array_distinct(regexp_extract_all(lower(product_name), r'[\p{L}\p{M}\p{N}]+', 0))"
    return products.selectExpr("*", f"explode({words}) AS word")
