from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product
from tillstream.functions.json_text import json_objects
from tillstream.functions.numbers import money, percentage, whole_number
from tillstream.functions.states import STATE_CODES, state_code
from tillstream.functions.text import card_number, folded, natural_key


def assert_maps_values(
    spark, column_fn, expected: dict, data_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert (
        dict(zip(expected, (row[0] for row in df.select(column_fn("value")).collect())))
        == expected
    )


def test_money_rounds_halves_away_from_zero(spark):
    cases = {
        "5.495": "5.50",
        "-5.495": "-5.50",
        "5.494999999999999999999": "5.49",
        "549e-2": "5.49",
        "1E+2": "100",
        "+.5": "0.50",
        "5.": "5",
        " \t7\n": "7",
        "9999999999999999.99": "9999999999999999.99",
        "1e-999999999": "0",
        "0e50": "0",
    }
    assert_maps_values(
        spark, money, {text: Decimal(value) for text, value in cases.items()}
    )


def test_money_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "n/a",
        "$5",
        "5,49",
        "NaN",
        "Infinity",
        "5d",
        "1_0",
        "0x1",
        "１２",
        "5\0",
        "e5",
        "- 5",
    ]
    assert_maps_values(
        spark,
        money,
        dict.fromkeys(
            [
                *invalid_inputs,
                "1e16",
                "9999999999999999.995",
                "1e999999999999",
                "9" * 9000,
            ]
        ),
    )


def test_whole_number_parses_only_valid_bigints(spark):
    valid_cases = {
        "12": 12,
        " 007\t": 7,
        "+5": 5,
        "-9223372036854775808": -(1 << 63),
        "0" * 30 + "1": 1,
    }
    assert_maps_values(
        spark,
        whole_number,
        valid_cases
        | dict.fromkeys(["12.0", "1e2", "None", "", "３", str(1 << 63), None]),
    )


def test_percentages_round_exact_halves_up(spark):
    assert_maps_values(
        spark,
        lambda numerator: percentage(numerator, "2000"),
        {1: 0.1, 0: 0.0, 23: 1.2, 2000: 100.0},
        "bigint",
    )


def test_state_code_requires_exact_state_name(spark):
    assert len(set(STATE_CODES.values())) == 50
    unknown_states = dict.fromkeys(
        ["texas", " Texas", "District of Columbia", "TX", None]
    )
    assert_maps_values(
        spark, state_code, {"New York": "NY", "Missouri": "MO", **unknown_states}
    )


def test_normalization_preserves_tabs_and_accents(spark):
    assert_maps_values(
        spark,
        folded,
        {" ÉVA ": "éva", "\tA": "\ta", "ΟΔΟΣ": "οδος", "  ": None, None: None},
    )
    assert_maps_values(
        spark, card_number, {" 00 01": "0001", "00-01": "00-01", " ": None}
    )


def test_natural_keys_match_only_when_all_components_match(spark):
    key_pairs = list(product(["", "a", "aa", ":1", "1#", None], repeat=2))
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(key_pairs * 2)],
        "id int, a string, b string",
    )
    null_key_count = sum(None in pair for pair in key_pairs)
    assert (
        df.select(natural_key(["a", "b"])).dropna().distinct().count()
        == len(key_pairs) - null_key_count
    )
    assert (
        df.select(natural_key(["a", "b"], alone_by="id")).distinct().count()
        == len(key_pairs) + null_key_count
    )


def test_json_objects_extracts_only_objects_from_single_valid_array(spark):
    # Synthetic JSON arrays, some deliberately malformed.
    valid_arrays = {
        ' [{"a": 1}, null, 3, [{}], "x", {}]\n': [
            '{"a":1}',
            None,
            None,
            None,
            None,
            "{}",
        ],
        r'["{}", "{}", {"a": "{"}]': [None, None, '{"a":"{"}'],
        "[]": [],
    }
    invalid_inputs = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{},]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
    ]
    assert_maps_values(
        spark, json_objects, valid_arrays | dict.fromkeys(invalid_inputs)
    )
