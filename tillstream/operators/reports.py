"""The six running reports, aggregated from the values on each sale. Supports batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import money
from tillstream.schemas import PRICES

# Aggregate expression for each monetary measure. Sums are computed exactly and only then cast to double.
AMOUNT_MEASURES = {
    "total_sales_amount": "CAST(sum(sale_price) AS double)",
    "total_cost_price": "CAST(sum(cost_price) AS double)",
    "total_profit": "CAST(sum(profit) AS double)",
    "average_purchase_amount": "try_divide(CAST(sum(sale_price) AS double), count(sale_price))",
}


@dataclass(frozen=True)
class Report:
    """A report definition: its name (also the topic name), grouping column and ordered measures."""

    name: str
    group: str | None
    measures: tuple[str, ...]

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.group,) if self.group else ()

    @property
    def count(self) -> str:
        """The name of this report's sales count column."""
        return next(
            measure for measure in self.measures if measure not in AMOUNT_MEASURES
        )

    @property
    def columns(self) -> str:
        measures = (
            f"{name} {'double' if name in AMOUNT_MEASURES else 'bigint'}"
            for name in self.measures
        )
        return ", ".join([*(f"{key} string" for key in self.keys), *measures])

    def from_stacked(self) -> list[str]:
        """Return SQL expressions that select this report's columns from ``compute_combined_reports`` output."""
        source_columns = {self.group: "group_key", self.count: "sales_count"}
        return [
            f"{source_columns.get(name, name)} AS {name}"
            for name in (*self.keys, *self.measures)
        ]


# Downstream consumers depend on these topic and field names.
_BREAKDOWN_MEASURES = ("total_sales_amount", "total_profit", "number_of_sales")
TOTAL_SALES_SUMMARY = Report(
    "total_sales_summary",
    None,
    ("total_sales_amount", "total_cost_price", "total_profit", "number_of_sales"),
)
SALES_BY_CATEGORY = Report("sales_by_category", "category", _BREAKDOWN_MEASURES)
SALES_BY_STATE = Report("sales_by_state", "state", _BREAKDOWN_MEASURES)
SALES_BY_CITY = Report("sales_by_city", "city", _BREAKDOWN_MEASURES)
CUSTOMER_INSIGHTS = Report(
    "customer_insights", "email", ("number_of_purchases", "average_purchase_amount")
)
CREDIT_CARD_USAGE = Report(
    "credit_card_usage",
    "credit_card_company",
    ("total_sales_amount", "number_of_transactions"),
)

REPORTS = (
    TOTAL_SALES_SUMMARY,
    SALES_BY_CATEGORY,
    SALES_BY_STATE,
    SALES_BY_CITY,
    CUSTOMER_INSIGHTS,
    CREDIT_CARD_USAGE,
)


def cast_prices(sales: DataFrame, columns: Sequence[str] = PRICES) -> DataFrame:
    """Cast string prices to decimals. Unparseable values become null."""
    return sales.withColumns({column: money(column) for column in columns})


def with_profit(sales: DataFrame) -> DataFrame:
    """Cast both prices to decimals and add ``profit``, which is null if either price is null."""
    return cast_prices(sales).selectExpr("*", "sale_price - cost_price AS profit")


def build_aggregates(*measures: str) -> list[Column]:
    """Build aggregates over ``with_profit`` output. Names not in ``AMOUNT_MEASURES`` become row counts."""
    return [
        F.expr(f"{AMOUNT_MEASURES.get(name, 'count(*)')} AS {name}")
        for name in measures
    ]


def compute_report(sales: DataFrame, report: Report) -> DataFrame:
    """Compute a single report in its own output schema."""
    return (
        with_profit(sales)
        .groupBy(*report.keys)
        .agg(*build_aggregates(*report.measures))
    )


def compute_combined_reports(
    sales: DataFrame, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Compute several reports with one scan and one shuffle.

    Returns ``report``, ``group_key``, ``sales_count`` and the monetary measures. Measures that a report does
    not define are null in its rows.
    """

    def build_stack_row(report: Report) -> str:
        """Build the ``stack`` arguments for one report. Unused values are null so that aggregation skips them."""
        cost = "cost_price" if "total_cost_price" in report.measures else "NULL"
        profit = "profit" if "total_profit" in report.measures else "NULL"
        group = f"CAST({report.group or 'NULL'} AS string)"
        return f"'{report.name}', {group}, CAST({cost} AS {dtypes['cost_price']}), CAST({profit} AS {dtypes['profit']})"

    sales_with_profit = with_profit(sales)
    dtypes = dict(sales_with_profit.dtypes)
    stack_expr = f"stack({len(reports)}, {', '.join(map(build_stack_row, reports))}) AS (report, group_key, cost_price, profit)"
    totals = (
        sales_with_profit.selectExpr(stack_expr, "sale_price")
        .groupBy("report", "group_key")
        .agg(*build_aggregates("sales_count", *AMOUNT_MEASURES))
    )

    def null_if_unused(measure: str) -> str:
        has_measure = " OR ".join(
            f"report = '{report.name}'"
            for report in reports
            if measure in report.measures
        )
        return f"if({has_measure or 'false'}, {measure}, NULL) AS {measure}"

    return totals.selectExpr(
        "report", "group_key", "sales_count", *map(null_if_unused, AMOUNT_MEASURES)
    )
