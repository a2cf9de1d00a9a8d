"""Test data builders. All people, card numbers and malformed messages are synthetic."""

from __future__ import annotations

import json
import random
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillstream.model import CUSTOMERS
from tillstream.operators.reports import AMOUNT_MEASURES, REPORTS
from tillstream.schemas import SALE_FIELDS
from tillstream.sources.datasets import SCHEMAS

START = datetime(2025, 10, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_sale(seq: int, seconds: float = 0, **overrides) -> dict:
    defaults = {
        **dict.fromkeys(SALE_FIELDS, "x"),
        "sale_id": str(seq),
        "sale_price": "10.00",
        "cost_price": "4.00",
    }
    return {
        "seq": seq,
        "sent_at": START + timedelta(seconds=seconds),
        **defaults,
        **overrides,
    }


def sale_payload(event: dict) -> dict:
    return {
        name: value for name, value in event.items() if name not in ("seq", "sent_at")
    }


def make_message(event: dict) -> dict:
    key = str(event["sale_id"])
    value = json.dumps(sale_payload(event))
    return {
        "seq": event["seq"],
        "msg_key": key,
        "msg_value": value,
        "sent_at": event["sent_at"],
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_sales_facts(spark, purchases) -> DataFrame:
    rows = [
        {"sale_id": sale_id, "customer_id": customer_id, "product_id": product_id}
        for sale_id, (customer_id, product_id) in enumerate(purchases)
    ]
    return make_df(spark, "wh_sales", rows)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_sample_sales() -> list[dict]:
    """Build sales covering address and price changes, a shared email, a duplicate, a null key and an invalid price."""
    columns = (
        "sale_id first_name last_name email credit_card_company category product_name sale_price cost_price state city"
    ).split()
    capital = "District of Columbia"
    rows = [
        (
            "101",
            "Ana",
            "Ruiz",
            "a@example.com",
            "Visa",
            "Books",
            "Atlas",
            "20.00",
            "12.00",
            "Oregon",
            "Portland",
        ),
        (
            "102",
            "Bo",
            "Lee",
            "b@example.com",
            "Amex",
            "Toys",
            "Kite",
            "10.00",
            "4.00",
            "Maine",
            "Portland",
        ),
        (
            "103",
            "Ana",
            "Ruiz",
            "a@example.com",
            "Amex",
            "Maps",
            "Atlas",
            "25.00",
            "13.00",
            "Texas",
            "Austin",
        ),
        (
            "104",
            "Cy",
            "Ruiz",
            "a@example.com",
            "Visa",
            "Toys",
            "Kite",
            "10.00",
            "4.00",
            capital,
            "Washington",
        ),
        (
            "102",
            "Bo",
            "Lee",
            "b@example.com",
            "Amex",
            "Toys",
            "Kite",
            "10.00",
            "4.00",
            "Maine",
            "Portland",
        ),
        (
            "105",
            "Di",
            "Orr",
            None,
            "Visa",
            "Toys",
            "Yo-yo",
            "n/a",
            "1.00",
            "Texas",
            "Austin",
        ),
        (
            "106",
            "Di",
            "Orr",
            None,
            "Visa",
            "Toys",
            "Yo-yo",
            "3.00",
            "1.00",
            "Texas",
            "Austin",
        ),
    ]
    return [make_sale(seq, **dict(zip(columns, row))) for seq, row in enumerate(rows)]


def make_edge_case_sales(
    rng: random.Random, count: int, first_seq: int = -40
) -> list[dict]:
    """Generate sales with skew in every field, nulls, near-identical strings, extreme prices and boundary times."""
    prices = [
        "5.495",
        "549e-2",
        " 7 ",
        "-3.00",
        "0",
        "n/a",
        "$5",
        "NaN",
        "30.00",
        "3.33",
        "12.00",
        "9" * 11,
        "9" * 17,
    ]
    choices = {
        **{
            field: ["a", "A", " a", "ab", "b", "é", "é", 'q"\\\n🎁']
            for field in SALE_FIELDS
        },
        "sale_id": [str(number) for number in range(count // 2)] + ["None"],
        "email": [
            f"{name}@example.com"
            for name in ("guest", "Guest", *"abcdefghijklmnopqrst")
        ],
        "product_name": [
            f"{brand} {item}"
            for brand in ("Acme", "Ｚed", "🎁")
            for item in ("kite", "mug", "pen")
        ],
        "credit_card_number": [
            "0000 01",
            "000001",
            " ",
            *(f"0000{number}" for number in range(10, 400)),
        ],
        "credit_card_expiration_date": [
            "10/25",
            "11/25",
            "01/00",
            "13/25",
            "1/26",
            "10/25\n",
            "１０/25",
        ],
        "state": ["Texas", "texas", "New York", "Puerto Rico"],
        "street": ["1 Way"] * 20 + ["🎁" * 255, "s" * 256],
        "sale_price": ["10.00", *prices],
        "cost_price": ["4.00", *prices],
    }
    short_gaps = [0, 0, 0, 0.000001, 10, 20, 30]
    gaps = short_gaps * 4 + [60, 60, 1800, 1800, 1800.000001, 3600, 86400]
    sales, seq, elapsed = [], first_seq, 0.0
    for i in range(count):
        in_burst = i % 50 < 12
        seq += rng.choice([1, 1, 2, 1000, 1 << 40])
        elapsed += (
            3600 - elapsed % 3600
            if rng.random() < 0.03
            else rng.choice(short_gaps if in_burst else gaps)
        )
        fields = {
            field: rng.choices(
                [values[0], rng.choice(values), "", None], [40, 52, 3, 5]
            )[0]
            for field, values in choices.items()
        }
        if in_burst:
            fields["credit_card_number"] = rng.choice(choices["credit_card_number"][:2])
        elif sales and rng.random() < 0.1:
            fields = sale_payload(rng.choice(sales))
        sales.append(
            make_sale(
                seq,
                elapsed
                - rng.choice([0] * 10 + [30, 1800, 90000, 86400 * 7, 86400 * 45]),
                **fields,
            )
        )
    return sales


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    malformed = [
        None,
        "",
        "oops",
        "17",
        "null",
        "[]",
        "{}",
        '{"city": "cut',
        '[{"city": "a"}]',
        '"{}"',
    ]

    def make_payload(event: dict) -> dict:
        extra = rng.choice(
            [{}] * 6
            + [
                {"sale_price": 19.9},
                {"cost_price": 15.0, "zipcode": 501},
                {"n": {"city": 1}},
            ]
        )
        dropped_field = rng.choice([None] * 30 + ["city", "email", "sale_id"])
        return {
            name: value
            for name, value in (sale_payload(event) | extra).items()
            if name != dropped_field
        }

    def to_noisy_json(payload: object) -> str | None:
        encoded = json.dumps(
            payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        return rng.choices(
            [f" {encoded}\n", encoded[:-1], f"{encoded} x", rng.choice(malformed)],
            [88, 3, 3, 6],
        )[0]

    def inject_non_objects(records: list[dict]) -> list:
        non_objects = [None, 0, [], "end", '{"sale_id": 1}']
        return [
            rng.choice(non_objects) if rng.random() < 0.1 else record
            for record in records
        ]

    def make_report_update(report) -> dict:
        values = {key: rng.choice(["a", "a", "A", "", None]) for key in report.keys}
        values |= {
            amount: rng.choice([0.1 + 0.2, 1e21, -3, None, "7", [1]])
            for amount in AMOUNT_MEASURES
        }
        values[report.count] = rng.choice([*range(12), 1 << 40, None, "3", 2.5])
        return {name: value for name, value in values.items() if rng.random() < 0.9}

    def make_foreign_key(max_id: int) -> int | None:
        return rng.choices([3, rng.randint(-2, max_id), None, 1 << 33], [35, 55, 5, 5])[
            0
        ]

    dimension_events = make_edge_case_sales(rng, 60)
    ids = [*range(-1, 58), 1 << 33]
    db_keys = [
        "3",
        " 007 ",
        "+5",
        "-1",
        "12.0",
        "None",
        "",
        "9" * 19,
        str((1 << 63) - 1),
        "３",
        None,
    ]
    db_rows = [
        {
            "sale_id": sale_id,
            "customer_id": rng.choice(db_keys),
            "product_id": rng.choice(db_keys),
        }
        for sale_id in range(780, 830)
    ]
    tables = {
        "sale_events": make_edge_case_sales(rng, 500),
        "sale_messages": [
            make_message(event)
            | {
                "msg_value": to_noisy_json(make_payload(event)),
                "msg_key": event["sale_id"],
            }
            for event in make_edge_case_sales(rng, 400)
        ],
        "sale_files": [
            {
                "file_id": i * 7 - 10,
                "file_name": rng.choice(["a.json", "_b c.json.gz", "../é", ""]),
                "file_text": to_noisy_json(
                    inject_non_objects(
                        [
                            make_payload(e)
                            for e in make_edge_case_sales(
                                rng, rng.choice([0, 2, 5, 60])
                            )
                        ]
                    )
                )
                or "",
            }
            for i in range(25)
        ],
        "report_messages": [
            {
                "seq": i * 3,
                "topic": "other" if i % 20 == 0 else report.name,
                "msg_value": to_noisy_json(
                    inject_non_objects(
                        [make_report_update(report) for _ in range(rng.randint(0, 4))]
                    )
                ),
                "sent_at": START,
            }
            for i, report in enumerate(rng.choices(REPORTS, k=200))
        ],
        "wh_categories": [
            {"category_id": i, "category_name": e["category"]}
            for i, e in zip(ids[:7], dimension_events)
        ],
        "wh_products": [
            {
                "product_id": product_id,
                "product_name": event["product_name"],
                "product_cost_price": event["cost_price"],
                "product_sale_price": event["sale_price"],
                "category_id": make_foreign_key(7),
            }
            for product_id, event in zip(ids[:20], dimension_events)
        ],
        "wh_customers": [
            {
                "customer_id": customer_id,
                **{column: event[field] for column, field in CUSTOMERS.fields.items()},
            }
            for customer_id, event in zip(ids, dimension_events)
        ],
        "wh_sales": [
            {
                "sale_id": 2 * i,
                "customer_id": make_foreign_key(70),
                "product_id": make_foreign_key(22),
            }
            for i in range(400)
        ],
        "db_sales": db_rows + db_rows[10:30],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
