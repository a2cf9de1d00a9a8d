"""The warehouse schema: ``sales`` references ``customers`` and ``products``; ``products`` references ``categories``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstream.functions.numbers import whole_number


class Warehouse(NamedTuple):
    """A snapshot of the four tables. Only their primary keys are guaranteed to be unique and non-null."""

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    sales: DataFrame


@dataclass(frozen=True)
class Dimension:
    """A dimension table. ``key`` (the natural key) and ``attributes`` map its columns to their source sale fields."""

    table: str
    id: str
    key: Mapping[str, str]
    attributes: Mapping[str, str]

    @property
    def fields(self) -> dict[str, str]:
        return {**self.key, **self.attributes}

    @property
    def columns(self) -> str:
        return ", ".join(
            [f"{self.id} bigint", *(f"{column} string" for column in self.fields)]
        )


CATEGORIES = Dimension(
    "categories", "category_id", key={"category_name": "category"}, attributes={}
)

PRODUCTS = Dimension(
    "products",
    "product_id",
    key={"product_name": "product_name"},
    attributes={"product_cost_price": "cost_price", "product_sale_price": "sale_price"},
)

CUSTOMERS = Dimension(
    "customers",
    "customer_id",
    key={
        "customer_first_name": "first_name",
        "customer_last_name": "last_name",
        "customer_email": "email",
    },
    attributes={
        "customer_job": "job_title",
        "customer_cc_number": "credit_card_number",
        "customer_cc_expiration": "credit_card_expiration_date",
        "customer_cc_company": "credit_card_company",
        "customer_zip_code": "zipcode",
        "customer_state": "state",
        "customer_city": "city",
        "customer_street": "street",
    },
)

DIMENSIONS = (CATEGORIES, PRODUCTS, CUSTOMERS)

WAREHOUSE_COLUMNS = {
    "categories": CATEGORIES.columns,
    "products": f"{PRODUCTS.columns}, category_id bigint",
    "customers": CUSTOMERS.columns,
    "sales": "sale_id bigint, customer_id bigint, product_id bigint",
}

PRIMARY_KEYS = {
    **{dimension.table: dimension.id for dimension in DIMENSIONS},
    "sales": "sale_id",
}
FOREIGN_KEYS = {"products": ("category_id",), "sales": ("customer_id", "product_id")}


def cast_foreign_keys(df: DataFrame, table: str) -> DataFrame:
    """Cast a table's string foreign keys to integers. Non-integer values become null."""
    return df.withColumns(
        {key: whole_number(key) for key in FOREIGN_KEYS.get(table, ())}
    )


def get_max_ids(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the maximum primary key of each table, computed in one job. Empty tables are omitted."""
    id_dfs = [
        df.selectExpr(f"'{name}' AS name", f"{PRIMARY_KEYS[name]} AS id")
        for name, df in tables.items()
    ]
    return dict(reduce(DataFrame.union, id_dfs).groupBy("name").max("id").collect())
