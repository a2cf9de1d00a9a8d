from __future__ import annotations

import pytest

from tests.builders import (
    START,
    make_df,
    make_message,
    collect_sorted_rows,
    make_sale,
    settings,
)
from tillstream.cli import main
from tillstream.jobs.publishing import publish_archive
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sources.kafka import (
    OPTION_PREFIX,
    KafkaBroker,
    from_records,
    to_records,
)
from tillstream.sources.replay import assign_approx_batches, assign_equal_batches
from tillstream.sources.topics import open_topic, partition_by_key


def test_publish_is_idempotent_per_label(spark, tmp_path):
    topic = open_topic(spark, tmp_path / "sales")
    assert collect_sorted_rows(topic.read()) == [] and topic.next_seq() == 0
    for seq, label in [(3, "a-1"), (3, "a-1"), (8, "1")]:
        topic.publish(
            make_df(spark, "sale_messages", [make_message(make_sale(seq))]), label
        )
    topic.publish(make_df(spark, "sale_messages", []))
    assert collect_sorted_rows(topic.read(), "topic", "partition", "seq") == [
        ("sales", 0, 3),
        ("sales", 0, 8),
    ]
    assert topic.next_seq() == 9


@pytest.mark.parametrize("count", [1, 3, 8, 101])
def test_equal_batches_are_assigned_by_rank(spark, as_if_large, count):
    df = spark.range(count).selectExpr("id * id - 50 AS seq")
    assert [
        batch_no for _, batch_no in collect_sorted_rows(assign_equal_batches(df, 8))
    ] == [8 * rank // count for rank in range(count)]


def test_approx_batches_are_ordered_and_balanced(spark):
    batch_numbers = [
        batch_no
        for _, batch_no in collect_sorted_rows(
            assign_approx_batches(spark.range(900).selectExpr("id * id AS seq"), 3)
        )
    ]
    assert batch_numbers == sorted(batch_numbers)
    assert all(270 < batch_numbers.count(batch_no) < 330 for batch_no in range(3))


def test_same_key_maps_to_same_partition(spark):
    messages = spark.range(2000).selectExpr(
        "id AS seq", "nullif(CAST(id % 10 AS string), '0') AS msg_key"
    )
    assignments = set(
        collect_sorted_rows(partition_by_key(messages, 4), "msg_key", "partition")
    )
    assert len([key for key, _ in assignments if key]) == 9
    assert {partition for key, partition in assignments if key is None} == {0, 1, 2, 3}


def test_kafka_url_subscribes_from_earliest_offsets(spark):
    with settings(spark, {f"{OPTION_PREFIX}maxOffsetsPerTrigger": "500"}):
        topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/sales")
    assert topic.broker.read_options(topic.name) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_record_conversion_round_trips(spark):
    records = spark.createDataFrame(
        [
            (b"7", "é".encode(), "sales", 3, 2, START, [("a", b"1"), ("a", b"2")]),
            (None, None, "sales", 1, 2, START, None),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>",
    )
    messages = from_records(records)
    assert ", ".join(map(" ".join, messages.dtypes)) == MESSAGE_SCHEMA
    assert collect_sorted_rows(messages, "seq", "msg_key", "msg_value") == [
        (2 << 16 | 1, None, None),
        (2 << 16 | 3, "7", "é"),
    ]
    republished = to_records(messages).selectExpr(
        "*", "9L AS offset", "current_timestamp() AS timestamp"
    )
    preserved_columns = (
        "topic",
        "partition",
        "msg_key",
        "msg_value",
        "sent_at",
        "headers.a",
    )
    assert collect_sorted_rows(
        from_records(republished), *preserved_columns
    ) == collect_sorted_rows(messages, *preserved_columns)
    assert collect_sorted_rows(
        from_records(republished).selectExpr("bigint(headers.seq)")
    ) == collect_sorted_rows(messages, "seq")


def test_publishing_to_kafka_requires_partition_count(spark, tmp_path, monkeypatch):
    # Dummy broker address; the test never opens a connection.
    topic, sent = "kafka://one.example:9092/sales", []
    monkeypatch.setattr(
        KafkaBroker,
        "publish",
        lambda _, messages, label: sent.extend(to_records(messages).collect()),
    )
    sales = make_df(spark, "sale_events", [make_sale(seq) for seq in range(40)])
    with pytest.raises(ValueError, match="number of partitions"):
        publish_archive(sales, topic)
    common_args = [
        "--topic",
        topic,
        "--inbox",
        f"{tmp_path}/inbox",
        "--set-aside",
        f"{tmp_path}/aside",
    ]
    for command in (
        ["publish-files", "--warehouse"],
        ["watch-files", "--once", "--checkpoint"],
    ):
        with pytest.raises(ValueError, match="number of partitions"):
            main([*command, f"{tmp_path}/state", *common_args], spark)
    assert not sent and not list(tmp_path.iterdir())
    publish_archive(sales, topic, partitions=4)
    assert len(sent) == 40 and {record.partition for record in sent} == {0, 1, 2, 3}


def test_each_partition_is_sent_in_order_by_a_single_task(spark):
    messages = spark.range(3000).selectExpr(
        "'sales' AS topic", "id AS seq", "string(id) AS msg_key", "'' AS msg_value"
    )
    records = to_records(partition_by_key(messages, 8).repartition(7)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    sent = records.collect()
    for partition in range(8):
        seq_task_pairs = [
            (int(dict(record.headers)["seq"]), record.task)
            for record in sent
            if record.partition == partition
        ]
        assert (
            seq_task_pairs == sorted(seq_task_pairs)
            and len({task for _, task in seq_task_pairs}) == 1
        )
