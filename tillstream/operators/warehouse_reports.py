"""Warehouse reports. Sales are valued at the product's stored price, and ``total_sales`` is a count.

Facts are pre-aggregated by foreign key before joining. The shuffle then carries one row per product or customer
instead of one per sale, so a hot key such as a popular product or guest account cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import money, money_sum, percentage
from tillstream.functions.states import state_code
from tillstream.model import Warehouse
from tillstream.plans.skew import TableProfile, skew_join

CUSTOMER_LABEL_COLUMNS = (
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_job",
)
CUSTOMER_GROUP_COLUMNS = ("customer_state", "customer_city", "customer_cc_company")

# The grouping column for each of the five count reports.
COUNT_REPORTS = {
    "sales_by_category": "category_name",
    "sales_by_state": "customer_state",
    "sales_by_city": "customer_city",
    "customer_insights": "customer_id",
    "cc_usage_report": "customer_cc_company",
}


def product_sales(warehouse: Warehouse) -> DataFrame:
    """Count sales per ``product_id`` and add prices and category. Sales with no matching product are retained."""
    counts = warehouse.sales.groupBy("product_id").agg(F.expr("count(*) AS sales"))
    return counts.join(
        _cast_product_prices(warehouse.products).drop("product_name"),
        "product_id",
        "left",
    )


def customer_sales(warehouse: Warehouse) -> DataFrame:
    """Count sales per existing customer and add the label and grouping columns. Excludes the card number."""
    counts = warehouse.sales.groupBy("customer_id").agg(F.expr("count(*) AS sales"))
    customers = warehouse.customers.selectExpr(
        "customer_id", *CUSTOMER_LABEL_COLUMNS, *CUSTOMER_GROUP_COLUMNS
    )
    return counts.join(customers, "customer_id")


def totals(per_product: DataFrame) -> DataFrame:
    """Compute the overall sales count, revenue, cost and profit.

    Profit is total revenue minus total cost, so a product with only one parseable price still contributes.
    """
    revenue = "sum(sale_price * CAST(sales AS decimal(18)))"
    cost = "sum(cost_price * CAST(sales AS decimal(18)))"
    return per_product.selectExpr(
        "coalesce(sum(sales), 0) AS total_sales",
        f"CAST({revenue} AS double) AS total_sales_amount",
        f"CAST({cost} AS double) AS total_cost_price",
        f"CAST({revenue} - {cost} AS double) AS total_profit",
    )


def sales_by_category(per_product: DataFrame, categories: DataFrame) -> DataFrame:
    """Count sales per category name, combining categories that share a name."""
    per_category = per_product.groupBy("category_id").agg(F.expr("sum(sales) AS sales"))
    return _sum_sales_by(per_category.join(categories, "category_id"), "category_name")


def sales_by_state(per_customer: DataFrame) -> DataFrame:
    """Count sales per customer state and add the state's postal abbreviation."""
    return _sum_sales_by(per_customer, "customer_state").withColumn(
        "state_abbrev", state_code("customer_state")
    )


def sales_by_city(per_customer: DataFrame) -> DataFrame:
    """Count sales per customer city, regardless of state."""
    return _sum_sales_by(per_customer, "customer_city")


def customer_insights(per_customer: DataFrame) -> DataFrame:
    """Return each customer's name, email, job and purchase count."""
    return per_customer.selectExpr(
        "customer_id", *CUSTOMER_LABEL_COLUMNS, "sales AS total_purchases"
    )


def card_usage(per_customer: DataFrame) -> DataFrame:
    """Count sales per card company."""
    return _sum_sales_by(per_customer, "customer_cc_company")


def card_share(per_customer: DataFrame) -> DataFrame:
    """Count sales per card company and add each company's percentage of the total."""
    usage = card_usage(per_customer)
    grand_total = usage.selectExpr("sum(total_sales)").scalar()
    shares = usage.withColumn("whole", grand_total).withColumn(
        "share_pct", percentage("total_sales", "whole")
    )
    return shares.drop("whole")


def combined_count_reports(warehouse: Warehouse) -> DataFrame:
    """Return all five count reports as ``report``, ``group_key`` and ``total_sales``, joining each dimension once."""
    per_customer = customer_sales(warehouse)
    groups = [
        f"'{name}', CAST({key} AS string)"
        for name, key in COUNT_REPORTS.items()
        if key in per_customer.columns
    ]
    stacked = per_customer.selectExpr(
        f"stack({len(groups)}, {', '.join(groups)}) AS (report, group_key)", "sales"
    )
    by_category = sales_by_category(product_sales(warehouse), warehouse.categories)
    return _sum_sales_by(stacked, "report", "group_key").union(
        by_category.selectExpr("'sales_by_category'", "*")
    )


def table_counts(
    warehouse: Warehouse, tables: Sequence[str] = ("sales", "products", "categories")
) -> DataFrame:
    """Return one row with a ``<table>_count`` for each table, without reading any data columns."""
    tagged = [
        getattr(warehouse, table).selectExpr(f"{index} AS source")
        for index, table in enumerate(tables)
    ]
    count_exprs = (
        f"count_if(source = {index}) AS {table}_count"
        for index, table in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged).selectExpr(*count_exprs)


def sales_with_products(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Join sales to the product dimension."""
    return skew_join(
        warehouse.sales,
        warehouse.products.drop("first_seq"),
        ["product_id"],
        how,
        spread_by="sale_id",
    )


def sales_with_categories(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Enrich sales with product columns and ``category_name``. The two dimensions are joined first."""
    categories = warehouse.categories.drop("first_seq")
    products = skew_join(
        warehouse.products, categories, ["category_id"], how, spread_by="product_id"
    )
    return sales_with_products(warehouse._replace(products=products), how)


def sales_with_customers(
    warehouse: Warehouse, facts: DataFrame | None = None
) -> DataFrame:
    """Join sales to the customer dimension.

    ``facts`` may be the output of ``sales_with_products`` or ``sales_with_categories``.
    """
    sales = warehouse.sales if facts is None else facts
    customers = warehouse.customers.drop("first_seq")
    return skew_join(
        sales,
        customers,
        ["customer_id"],
        spread_by="sale_id",
        profile=TableProfile(warehouse.sales),
    )


def sale_details(warehouse: Warehouse) -> DataFrame:
    """Denormalize sales that have a matching product, category and customer. Excludes the card number."""
    typed_warehouse = warehouse._replace(
        products=_cast_product_prices(warehouse.products)
    )
    details = sales_with_customers(
        typed_warehouse, sales_with_categories(typed_warehouse)
    )
    return details.selectExpr(
        "sale_id",
        "product_id",
        "customer_id",
        "product_name",
        "category_name",
        "customer_email",
        *CUSTOMER_GROUP_COLUMNS,
        "sale_price",
        "cost_price",
        "sale_price - cost_price AS profit",
    )


def sales_cube(warehouse: Warehouse) -> DataFrame:
    """Compute a cube of sales count, distinct buyers and revenue over category, state and card company.

    ``rolled_up`` is a bitmask of the omitted dimensions: 4 for category, 2 for state and 1 for card company.
    Each customer has one state and one card company, so buyer counts are additive across those dimensions.
    Only category needs a distinct count, so each customer's rows are expanded to two copies instead of the
    eight that a plain cube would shuffle.
    """
    facts = sales_with_categories(
        warehouse._replace(products=_cast_product_prices(warehouse.products)), "left"
    )
    per_customer = facts.groupingSets(
        [["customer_id", "category_name"], ["customer_id"]],
        "customer_id",
        "category_name",
    ).agg(
        F.expr("grouping(category_name) AS any_category"),
        F.expr("count(*) AS sales"),
        F.expr("sum(sale_price) AS amount"),
    )
    category_cols = ["any_category", "category_name"]
    customer_cols = ["customer_state", "customer_cc_company"]
    base_aggregates = (
        per_customer.join(
            warehouse.customers.select("customer_id", *customer_cols),
            "customer_id",
            "left",
        )
        .groupBy(*category_cols, *customer_cols)
        .agg(
            *map(
                F.expr,
                (
                    "sum(sales) AS sales",
                    "count(customer_id) AS buyers",
                    "sum(amount) AS amount",
                ),
            )
        )
    )
    cube = base_aggregates.groupingSets(
        [
            category_cols + subset
            for subset in (customer_cols, customer_cols[:1], customer_cols[1:], [])
        ],
        *category_cols,
        *customer_cols,
    )
    return cube.agg(
        F.expr(
            "2 * grouping(customer_state) + grouping(customer_cc_company) AS any_place"
        ),
        F.expr("sum(sales) AS total_sales"),
        F.expr("sum(buyers) AS buyers"),
        money_sum("amount", "total_sales_amount"),
    ).selectExpr(
        "4 * any_category + any_place AS rolled_up",
        "* EXCEPT (any_category, any_place)",
    )


def _cast_product_prices(products: DataFrame) -> DataFrame:
    prices = (
        money("product_sale_price").alias("sale_price"),
        money("product_cost_price").alias("cost_price"),
    )
    return products.select("product_id", "product_name", "category_id", *prices)


def _sum_sales_by(counts: DataFrame, *columns: str) -> DataFrame:
    return counts.groupBy(*columns).agg(F.expr("sum(sales) AS total_sales"))
