"""Identity resolution for emails that belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.graphs import connected_components
from tillstream.functions.text import card_number, folded
from tillstream.plans.scratch import Scratch, materialize
from tillstream.plans.skew import skew_join


def resolve_email_identities(sales: DataFrame) -> DataFrame:
    """Map each normalized email to an identity, linking emails transitively through shared cards.

    Each email is linked only to the smallest email on the same card, so the edge count stays linear even when
    thousands of emails share a card. No card numbers remain in shared storage after this returns.
    """
    emails = Scratch(sales.sparkSession, "identities").keep_result(
        lambda: _build_identities(sales)
    )
    identity_totals = emails.groupBy("identity_email").agg(
        F.expr("count(*) AS identity_size"),
        F.expr("sum(purchases) AS identity_purchases"),
    )
    enriched = skew_join(emails, identity_totals, ["identity_email"], spread_by="email")
    return enriched.select(
        "email", "identity_email", "identity_size", "identity_purchases"
    )


def _build_identities(sales: DataFrame) -> DataFrame:
    email_cards = sales.select(
        folded("email").alias("email"), card_number("credit_card_number").alias("card")
    )
    email_cards = materialize(
        email_cards.filter("email IS NOT NULL").groupBy("email", "card").count(),
        "card-holders",
    )
    shared_cards = (
        email_cards.groupBy("card")
        .agg(F.expr("min(email) AS other"), F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    edges = skew_join(email_cards, shared_cards, ["card"], spread_by="email")
    components = connected_components(edges.selectExpr("email AS node", "other"))

    return (
        email_cards.groupBy("email")
        .agg(F.expr("sum(count) AS purchases"))
        .join(components.withColumnRenamed("node", "email"), "email", "left")
        .selectExpr(
            "email", "coalesce(component, email) AS identity_email", "purchases"
        )
    )
