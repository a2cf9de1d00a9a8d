"""Tests for decoding, validation and publishing. All messages and files are synthetic, many deliberately malformed."""

from __future__ import annotations

import json
import logging
import random
import zlib
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from tests.builders import (
    sale_payload,
    make_df,
    make_message,
    collect_sorted_rows,
    make_sale,
    settings,
    read_rows,
)
from tillstream.jobs import publishing
from tillstream.operators.messages import check_sales, decode_sales, encode_sales
from tillstream.queries import ingestion
from tillstream.schemas import SALE_FIELDS
from tillstream.sources.exports import WHOLE_FILE_SETTING
from tillstream.sources.store import TableStore
from tillstream.sources.topics import open_topic
from tillstream.sources.warehouse import WarehouseStore


def make_messages_df(spark, values):
    return make_df(
        spark,
        "sale_messages",
        [{"seq": seq, "msg_value": value} for seq, value in enumerate(values)],
    )


def test_json_values_of_any_type_decode_to_strings_in_every_field(spark):
    cases = {
        "19.90": "19.9",
        "15.00": "15.0",
        "15": "15",
        "1e2": "100.0",
        "12345678.50": "12345678.5",
        "0.00025": "0.00025",
        "-1.5E7": "-15000000.0",
        "1e999": "1e999",
        "7" * 1200: "7" * 1200,
        '"1.5E7"': "1.5E7",
        '12345678.5, "note": "1.23456785E7"': "12345678.5",
        r'"\" 1.5E7, ", "n": 1.5E7': '" 1.5E7, ',
        "[12345678.5]": "[12345678.5]",
        "true": "true",
        '{"a": [1, 2]}': '{"a":[1,2]}',
        r'"é\n"': "é\n",
        '"first", "sale_price": "last"': "last",
        '"first", "sale_price": null': None,
        'null, "Sale_Price": "1", "till": {"sale_price": "2"}': None,
    }
    fields = ("sale_id", *SALE_FIELDS)
    payloads = [
        f' {{"sale_price": {value}}} '.replace("sale_price", field)
        for field in fields
        for value in cases
    ]
    decoded = (
        decode_sales(make_messages_df(spark, payloads), fields).orderBy("seq").collect()
    )
    assert [row[fields[row.seq // len(cases)]] for row in decoded] == list(
        cases.values()
    ) * len(fields)


def test_malformed_or_non_object_payloads_decode_to_nulls(spark):
    valid_json = '{"city": "a"}'
    payloads = [
        None,
        "",
        "oops",
        "17",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        '{"city": "a", "b"',
        "{'city': 'a'}",
    ]
    payloads += [
        valid_json + suffix for suffix in (" x", "}", "]", valid_json, f",{valid_json}")
    ]
    payloads += [
        valid_json + ',{"end_of_json_text":"end_of_json_text"}] junk',
        "{1e9: 2}",
        '{"city": 01e9}',
        '{"city": 1e9e}',
    ]
    assert set(
        collect_sorted_rows(
            decode_sales(make_messages_df(spark, payloads)), "is_object", "city"
        )
    ) == {(False, None)}


def test_filtering_decoded_fields_does_not_reparse_json(spark, awkward_dir, capsys):
    messages = spark.read.parquet(f"{awkward_dir}/sale_messages.parquet")
    decode_sales(messages).filter("city = 'a' AND email IS NOT NULL").explain(
        "formatted"
    )
    assert (
        sum("from_json(" in line for line in capsys.readouterr().out.splitlines()) == 1
    )


def test_message_is_rejected_by_first_failing_validation_rule(spark):
    def make_payload(*omitted_fields, **overrides):
        return json.dumps(
            {
                name: value
                for name, value in sale_payload(make_sale(0, **overrides)).items()
                if name not in omitted_fields
            }
        )

    cases = {
        None: ("no_value", None),
        "oops": ("not_object", None),
        make_payload("state", "city", street="s" * 256): ("missing_key", "city,state"),
        make_payload(street="s" * 256, email="é" * 256): ("too_long", "email,street"),
        make_payload("city", note=10**1200): ("missing_key", "city"),
        make_payload(
            "sale_id", city=None, street="🎁" * 255, note="n" * 999, sale_price="$5"
        ): ("accepted", None),
        make_payload(city=None, note=10**1200): ("accepted", None),
    }
    results = collect_sorted_rows(
        check_sales(make_messages_df(spark, cases)),
        "seq",
        "status",
        "bad_fields",
        "msg_value",
    )
    assert [row[1:3] for row in results] == list(cases.values())
    assert [row[3] for row in results] == [*list(cases)[:-2], None, None]


@search(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.fixed_dictionaries(
            dict.fromkeys(("sale_id", *SALE_FIELDS), st.none() | st.text())
        ),
        min_size=5,
    )
)
def test_encode_decode_round_trip_preserves_arbitrary_text(spark, records):
    sales = make_df(
        spark,
        "sale_events",
        [make_sale(seq, **fields) for seq, fields in enumerate(records)],
    )
    decoded = decode_sales(encode_sales(sales), ("sale_id", *SALE_FIELDS))
    assert collect_sorted_rows(decoded, *sales.columns) == collect_sorted_rows(sales)


def test_published_archive_matches_source_rows(spark, awkward_dir):
    published = {
        row.seq: row for row in ingestion.publish_sales(spark, awkward_dir).collect()
    }
    events = read_rows(awkward_dir, "sale_events")
    assert len(published) == len(events)
    for event in events:
        row, payload = published[event["seq"]], sale_payload(event)
        assert json.loads(row.msg_value) == payload
        assert row.msg_key == str(event["sale_id"])
        assert row.null_members == list(payload.values()).count(None)
        assert (row.product_name, row.street) == (
            event["product_name"],
            event["street"],
        )


def test_publish_archive_rejects_seq_below_topic_end_offset(spark, tmp_path):
    publishing.publish_archive(
        make_df(spark, "sale_events", [make_sale(5)]), tmp_path / "sales"
    )
    with pytest.raises(ValueError, match="below 6"):
        publishing.publish_archive(
            make_df(spark, "sale_events", [make_sale(5), make_sale(9)]),
            tmp_path / "sales",
        )


@pytest.mark.parametrize("whole_file_bytes", ["1000000", "1000"])
def test_published_files_match_stdlib_json_parsing(
    spark, awkward_dir, as_if_large, whole_file_bytes
):
    expected = []
    for file in sorted(
        read_rows(awkward_dir, "sale_files"), key=lambda file: file["file_id"]
    ):
        try:
            document = json.loads(file["file_text"])
        except ValueError:
            continue
        for item_no, item in enumerate(document if isinstance(document, list) else []):
            if isinstance(item, dict) and "sale_id" in item:
                expected.append(
                    (
                        file["file_id"],
                        item_no,
                        len(expected),
                        str(item["sale_id"]),
                        item,
                    )
                )
    with settings(spark, {WHOLE_FILE_SETTING: whole_file_bytes}):
        published = collect_sorted_rows(
            ingestion.publish_sale_files(spark, awkward_dir)
        )
    assert [(*row[:4], json.loads(row[4])) for row in published] == expected
    assert len(expected) > 100


def test_publishing_quarantines_invalid_records_and_preserves_existing_data(
    spark, tmp_path, caplog
):
    inbox = tmp_path / "in box"
    card_number = "0000111122223333"
    inbox.mkdir()
    (inbox / "2_cut.json").write_text('[{"sale_id": 1}, {"sale')
    (inbox / "3_empty.json").touch()
    (inbox / "10_mixed.json").write_text(
        json.dumps([7, {"credit_card_number": card_number}, {"sale_id": None}])
    )
    (inbox / "unnumbered.json").write_text(
        json.dumps(
            [sale_payload(make_sale(3, credit_card_number=card_number))], indent=2
        )
    )
    warehouse = WarehouseStore(spark, tmp_path / "warehouse")
    topic = open_topic(spark, tmp_path / "sales")
    warehouse.import_tables(
        {"categories": make_df(spark, "wh_categories", [{"category_id": 4}])}
    )
    topic.publish(make_df(spark, "sale_messages", [make_message(make_sale(41))]))

    with caplog.at_level(logging.INFO, "tillstream"):
        publishing.publish_files(
            spark, inbox, topic, tmp_path / "warehouse", tmp_path / "aside"
        )

    assert collect_sorted_rows(topic.read(), "seq", "msg_key") == [
        (41, "41"),
        (42, "3"),
        (43, "None"),
    ]
    quarantined_df = TableStore.open(spark, tmp_path / "aside").read("set_aside")
    expected_errors = [
        (2, None, "not_array"),
        (3, None, "not_array"),
        (10, 0, "not_object"),
        (10, 1, "no_sale_id"),
    ]
    assert (
        collect_sorted_rows(quarantined_df, "file_id", "item_no", "problem")
        == expected_errors
    )
    assert collect_sorted_rows(
        publishing.read_sale_files(spark, inbox)[1], "file_id"
    ) == [(2,), (3,)]
    assert [table.count() for table in warehouse.current()] == [1, 0, 0, 0]
    assert "Published 2 sales" in caplog.text and card_number not in caplog.text


def test_chunked_read_matches_whole_file_read(spark, tmp_path, as_if_large):
    rng = random.Random(12)

    def make_json_value(depth: int):
        text = "".join(
            rng.choices(
                ['"', "\\", "{", "}", "[", "]", ",", "},{", "\n", "é", "🎁"],
                k=rng.randrange(6),
            )
        )
        if depth == 0 or rng.random() < 0.3:
            return rng.choice([text, text, None, 1.5])
        return (
            [make_json_value(depth - 1)]
            if rng.random() < 0.2
            else {"city": make_json_value(depth - 1), text: make_json_value(depth - 1)}
        )

    valid_documents = [
        json.dumps([make_json_value(3) for _ in range(size)], ensure_ascii=False)
        for size in (300, 40, 3, 1, 0)
    ]
    documents = [
        *valid_documents,
        "[1, 2]",
        "[{}]",
        " [ {} , 7 ] ",
        json.dumps([{}, *["}", 1.5] * 2000, {"city": "far"}]),
    ]
    documents += ["[{}]}", "[{}] x", "[{} {}]", "[{}.5]", "[{},]", "{}", "[{}][{}]"]
    for _ in range(25):
        offset = rng.randrange(1, len(valid_documents[1]))
        documents.append(
            valid_documents[1][:offset]
            + rng.choice(["", valid_documents[1][offset + 1 :]])
        )
    for file_id, text in enumerate(documents):
        (tmp_path / f"{file_id}_sales.json").write_text(text, encoding="utf-8")

    whole_file_results = [
        collect_sorted_rows(result)
        for result in publishing.read_sale_files(spark, tmp_path)
    ]
    with settings(
        spark, {WHOLE_FILE_SETTING: "0", "spark.sql.files.maxPartitionBytes": "3001"}
    ):
        assert [
            collect_sorted_rows(result)
            for result in publishing.read_sale_files(spark, tmp_path)
        ] == whole_file_results
    assert len(whole_file_results[0]) > 200 and len(whole_file_results[1]) > 15


def test_file_publisher_quarantines_large_file_with_unbalanced_quote(spark, tmp_path):
    inbox = tmp_path / "in box"
    valid_json = json.dumps([{"sale_id": sale_id} for sale_id in range(30)])
    inbox.mkdir()
    files = {
        "1_stray": valid_json.replace("3", '"', 1),
        "2_large": valid_json,
        "3_small": '[{"sale_id": 30}]',
    }
    for name, content in files.items():
        (inbox / name).write_text(content)
    with settings(spark, {WHOLE_FILE_SETTING: "100"}):
        paths = (tmp_path / name for name in ("sales", "aside", "checkpoint"))
        publishing.start_file_publisher(
            spark, inbox, *paths, availableNow=True
        ).awaitTermination()
    assert collect_sorted_rows(
        open_topic(spark, tmp_path / "sales").read(), "seq", "msg_key"
    ) == [(i, str(i)) for i in range(31)]
    quarantined_df = TableStore.open(spark, tmp_path / "aside").read("set_aside")
    assert collect_sorted_rows(quarantined_df, "file_id", "problem") == [
        (1, "not_array")
    ]


def test_publishing_preserves_numeric_precision(spark, tmp_path):
    text = (
        '[{"sale_id": 1, "a": 1e999, "b": [0.12345678901234567890123, -2.50], "c": "1e9,", "d": %s}]'
        % ("9" * 1200)
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1_sales.json").write_text(text)
    publishing.publish_files(
        spark, *(tmp_path / name for name in ("inbox", "sales", "warehouse", "aside"))
    )
    ((value,),) = collect_sorted_rows(
        open_topic(spark, tmp_path / "sales").read(), "msg_value"
    )
    assert json.loads(f"[{value}]", parse_float=Decimal) == json.loads(
        text, parse_float=Decimal
    )


def test_partitions_preserve_file_order_across_runs(spark, awkward_dir, as_if_large):
    next_offsets, expected = Counter(), []
    for *source_position, key, value in collect_sorted_rows(
        ingestion.publish_sale_files(spark, awkward_dir)
    ):
        partition = zlib.crc32(key.encode()) % 8
        expected.append(
            (*source_position, partition, next_offsets[partition], key, value)
        )
        next_offsets[partition] += 1
    published = ingestion.publish_partitioned_topic(spark, awkward_dir)
    assert collect_sorted_rows(published) == expected
    for path in published.inputFiles():
        file_rows = spark.read.parquet(path).select("partition", "seq").collect()
        assert file_rows == sorted(file_rows)
