"""DuckDB SQL fragments shared by the ``..._SQL`` constants."""

from __future__ import annotations

from tillstream.schemas import SALE_FIELDS

FIELD_LIST = ", ".join(SALE_FIELDS)
FIELD_NAMES = repr(sorted(SALE_FIELDS))

UTC_TIME = "make_timestamp(epoch_us(sent_at))"
UTC_DAY = f"CAST({UTC_TIME} AS DATE)"


def parse_money(column: str) -> str:
    pattern = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"
    return f"TRY_CAST(regexp_extract({column}, '{pattern}', 1) AS DECIMAL(18,2))"


def json_of_type(json_col: str, expected_type: str) -> str:
    return f"CASE WHEN json_type(CASE WHEN json_valid({json_col}) THEN {json_col} END) = '{expected_type}' THEN {json_col} END"


def extract_sale_fields(json_col: str) -> str:
    return ", ".join(
        f"json_extract_string({json_col}, '$.{field}') AS {field}"
        for field in SALE_FIELDS
    )


def with_prices_and_profit(sales: str) -> str:
    prices = f"{parse_money('sale_price')} AS sale_price, {parse_money('cost_price')} AS cost_price"
    profit = "CAST(CAST(sale_price AS DECIMAL(19,2)) - cost_price AS DECIMAL(19,2)) AS profit"
    return f"(SELECT *, {profit} FROM (SELECT * REPLACE ({prices}) FROM {sales}))"


def unnest_json_objects(table: str, json_col: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (items), unnest(items) AS doc, CAST(generate_subscripts(items, 1) - 1 AS BIGINT) AS item_no
            FROM (SELECT * EXCLUDE ({json_col}), json_extract({json_of_type(json_col, "ARRAY")}, '$[*]') AS items FROM {table})
        ) WHERE json_type(doc) = 'OBJECT')"""


def with_validation_status(sales: str) -> str:
    return f"""(
        SELECT *,
               list_filter({FIELD_NAMES}, lambda name: NOT list_contains(json_keys(doc), name)) AS absent,
               list_filter({FIELD_NAMES}, lambda name: length(json_extract_string(doc, name)) > 255) AS overlong
        FROM {sales})"""


def accepted(sales: str) -> str:
    return f"(SELECT seq, {FIELD_LIST} FROM {with_validation_status(sales)} WHERE doc IS NOT NULL AND absent = [] AND overlong = [])"


def storable_rows(table: str) -> str:
    """Build a subquery selecting rows whose values all fit the database's 255-character column limit."""
    return f"(SELECT * FROM {table} WHERE coalesce(length(CAST(COLUMNS(*) AS VARCHAR)), 0) <= 255)"


def loaded_sales_cte(sales: str, incremental: bool = False) -> str:
    """Build the ``loaded`` CTE: each sale with its four surrogate keys and ``adds_<dimension>`` insert flags."""
    existing_filter = f"WHERE {incremental}"
    dimensions = {
        "category": ("wh_categories", {"category": "category_name"}),
        "product": ("wh_products", {"product_name": "product_name"}),
        "customer": (
            "wh_customers",
            {
                field: f"customer_{field}"
                for field in ("first_name", "last_name", "email")
            },
        ),
    }
    lookup_exprs = []
    first_seq_exprs = []
    insert_flag_exprs = []
    id_exprs = []
    for name, (table, natural_key) in dimensions.items():
        join_condition = " AND ".join(
            f"stored.{column} = sale.{field}" for field, column in natural_key.items()
        )
        null_key_partition = f"CASE WHEN {' OR '.join(f'{field} IS NULL' for field in natural_key)} THEN seq END"
        max_id = f"(SELECT coalesce(max({name}_id), 0) FROM {table} {existing_filter})"
        lookup_exprs.append(
            f"(SELECT min({name}_id) FROM {table} stored {existing_filter} AND {join_condition}) AS stored_{name}"
        )
        first_seq_exprs.append(
            f"min(seq) OVER (PARTITION BY {', '.join(natural_key)}, {null_key_partition}) AS first_{name}"
        )
        insert_flag_exprs.append(
            f"stored_{name} IS NULL AND seq = first_{name} AS adds_{name}"
        )
        rank = f"dense_rank() OVER (PARTITION BY stored_{name} IS NULL ORDER BY first_{name})"
        id_exprs.append(f"coalesce(stored_{name}, {max_id} + {rank}) AS {name}_id")
    return f"""loaded AS MATERIALIZED (
        SELECT *, {", ".join(insert_flag_exprs + id_exprs)},
               (SELECT coalesce(max(sale_id), 0) FROM wh_sales {existing_filter}) + row_number() OVER (ORDER BY seq) AS sale_id
        FROM (SELECT seq, {FIELD_LIST}, {", ".join(lookup_exprs + first_seq_exprs)} FROM {sales} sale))"""


def combined_reports_sql(sales: str) -> str:
    return f"""(
        SELECT report,
               CASE report WHEN 'sales_by_category' THEN category WHEN 'sales_by_state' THEN state
                           WHEN 'sales_by_city' THEN city WHEN 'customer_insights' THEN email
                           WHEN 'credit_card_usage' THEN credit_card_company END AS group_key,
               count(*) AS sales_count,
               CAST(sum(sale_price) FILTER (report != 'customer_insights') AS DOUBLE) AS total_sales_amount,
               CAST(sum(cost_price) FILTER (report = 'total_sales_summary') AS DOUBLE) AS total_cost_price,
               CAST(sum(profit) FILTER (report NOT IN ('customer_insights', 'credit_card_usage')) AS DOUBLE)
                   AS total_profit,
               avg(sale_price) FILTER (report = 'customer_insights') AS average_purchase_amount
        FROM (SELECT *, unnest({REPORT_NAMES}) AS report FROM {with_prices_and_profit(sales)})
        GROUP BY ALL)"""


REPORT_NAMES = (
    "['total_sales_summary', 'sales_by_category', 'sales_by_state', 'sales_by_city', 'customer_insights', "
    "'credit_card_usage']"
)

PRICED_EVENTS = with_prices_and_profit("sale_events")

MESSAGE_SALES = f"""(
    SELECT *, {extract_sale_fields("doc")} FROM (SELECT *, {json_of_type("msg_value", "OBJECT")} AS doc FROM sale_messages))"""

FILE_OBJECTS = unnest_json_objects("sale_files", "file_text")

FILE_SALES = f"""(
    SELECT row_number() OVER (ORDER BY file_id, item_no) - 1 AS seq, doc, {extract_sale_fields("doc")}
    FROM {FILE_OBJECTS} WHERE list_contains(json_keys(doc), 'sale_id'))"""

PRICE_LIST = f"""(
    SELECT product_id, product_name,
           {parse_money("product_sale_price")} AS stored_price, {parse_money("product_cost_price")} AS stored_cost
    FROM wh_products QUALIFY product_id = min(product_id) OVER (PARTITION BY product_name))"""
