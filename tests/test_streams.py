"""Test streaming jobs with a restart after every batch, and order-independent jobs with out-of-order input."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from operator import methodcaller

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_df,
    make_message,
    collect_sorted_rows,
    make_sale,
    read_rows,
)
from tests.comparing import assert_matches_sql
from tillstream.queries import streams as queries
from tillstream.sources.datasets import read_table
from tillstream.sources.replay import Replay
from tillstream.sources.store import TableStore
from tillstream.sources.topics import open_topic
from tillstream.streaming import (
    alerts,
    daily_close,
    dedup,
    heavy_hitters,
    totals,
    visits,
    windows,
)

HOUR = 3600


def iter_batch_snapshots(df, batch_no_expr: str, start_job, tmp_path, **options):
    """Restart the job for each micro-batch and yield a snapshot of its output after that batch."""
    replay, stream = Replay.as_stream(df.withColumn("batch_no", F.expr(batch_no_expr)))
    for _ in replay.batch_numbers:
        replay.play(
            start_job(stream, tmp_path / "output", tmp_path / "checkpoint", **options),
            batches=1,
        )
        yield TableStore(df.sparkSession, tmp_path / "output", []).snapshot()


ORDER_INDEPENDENT_JOBS = {
    "trending": (
        windows.start_trending_products,
        methodcaller("read", "trending_products"),
        queries.STREAM_TRENDING_PRODUCTS_SQL,
    ),
    "bursts": (
        alerts.start_card_burst_alerts,
        methodcaller("read", "card_alerts"),
        queries.STREAM_CARD_BURSTS_SQL,
    ),
    "visits": (
        visits.start_visits,
        visits.current_visits,
        queries.STREAM_CUSTOMER_SESSIONS_SQL,
    ),
}


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, awkward_dir, as_if_large, tmp_path, job
):
    start_job, read_result, sql = ORDER_INDEPENDENT_JOBS[job]
    *_, snapshot = iter_batch_snapshots(
        read_table(spark, awkward_dir, "sale_events"),
        "pmod(hash(seq), 4)",
        start_job,
        tmp_path,
    )
    assert read_result(snapshot).count() > 10
    assert_matches_sql(read_result(snapshot), sql, awkward_dir)


def test_late_sale_merges_two_sessions(spark, tmp_path):
    sales = make_df(
        spark,
        "sale_events",
        [
            make_sale(0, 0),
            make_sale(1, HOUR),
            make_sale(2, 1.5 * HOUR + 0.000001),
            make_sale(3, HOUR / 2),
        ],
    )
    snapshots = iter_batch_snapshots(sales, "seq DIV 3", visits.start_visits, tmp_path)
    sizes = [
        [
            size
            for _, size in collect_sorted_rows(
                snapshot.read("visits"), "first_at", "purchases"
            )
        ]
        for snapshot in snapshots
    ]
    assert sizes == [[1, 1, 1], [3, 1]]


def test_late_card_use_updates_counts_of_stored_events(spark, tmp_path):
    seconds = [70, 90, 119, 119, 119.000001, 59]
    sales = make_df(
        spark,
        "sale_events",
        [make_sale(seq, event_time) for seq, event_time in enumerate(seconds)],
    )
    snapshots = iter_batch_snapshots(
        sales, "seq DIV 5", alerts.start_card_burst_alerts, tmp_path
    )
    assert [
        collect_sorted_rows(snapshot.read("card_alerts"), "seq", "uses")
        for snapshot in snapshots
    ] == [[(4, 5)], [(2, 5), (3, 5), (4, 5)]]


@pytest.mark.parametrize("batch_no", ["0", "seq DIV 2"])
def test_daily_close_is_independent_of_batch_boundaries(spark, tmp_path, batch_no):
    seconds = [HOUR, 25 * HOUR - 0.000001, 2 * HOUR, 25 * HOUR, 3 * HOUR, -HOUR]
    sales = make_df(
        spark,
        "sale_events",
        [make_sale(seq, event_time) for seq, event_time in enumerate(seconds)],
    )
    *_, snapshot = iter_batch_snapshots(
        sales, batch_no, daily_close.start_daily_close, tmp_path
    )
    assert collect_sorted_rows(daily_close.daily_totals(snapshot)) == [
        (date(2025, 10, 29), 0, 0, 1, 10, True),
        (date(2025, 10, 30), 2, 20, 1, 10, True),
        (date(2025, 10, 31), 2, 20, 0, 0, False),
    ]
    assert collect_sorted_rows(snapshot.read("late_sales"), "seq") == [(4,), (5,)]


@pytest.mark.parametrize(("lateness", "first_hour"), [(None, 2), ("1 day", 1)])
def test_very_late_sale_is_counted_unless_watermark_is_set(
    spark, tmp_path, lateness, first_hour
):
    sales = make_df(
        spark,
        "sale_events",
        [
            make_sale(0, 0),
            make_sale(1, 100 * HOUR),
            make_sale(2, 100 * HOUR),
            make_sale(4, HOUR - 1),
        ],
    )
    *_, snapshot = iter_batch_snapshots(
        sales, "seq DIV 2", windows.start_hourly_sales, tmp_path, lateness=lateness
    )
    hourly_counts = collect_sorted_rows(
        snapshot.read("hourly_sales"), "hour_start", "number_of_sales"
    )
    assert [count for _, count in hourly_counts] == [first_hour, 2]


def test_state_recovers_when_batch_is_written_but_not_checkpointed(spark, tmp_path):
    sales = make_df(spark, "sale_events", [make_sale(seq) for seq in range(3)])
    for batch_id, snapshot in enumerate(
        iter_batch_snapshots(sales, "seq", windows.start_hourly_sales, tmp_path)
    ):
        assert collect_sorted_rows(
            snapshot.read("hourly_sales"), "number_of_sales"
        ) == [(batch_id + 1,)]
        # Simulate a crash between the sink commit and Spark's checkpoint commit.
        for name in (str(batch_id), f".{batch_id}.crc"):
            (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)


def test_deduplication_state_persists_across_restarts(spark, tmp_path):
    keys = ["a", "b", "a", None, "None", "A", "a", None, "None", "b", "c", "c"]
    messages = make_df(
        spark,
        "sale_messages",
        [
            make_message(make_sale(seq)) | {"msg_key": key}
            for seq, key in enumerate(keys)
        ],
    )
    list(
        iter_batch_snapshots(
            messages.orderBy(F.desc("seq")),
            "seq DIV 6",
            dedup.start_deduplication,
            tmp_path,
        )
    )
    forwarded = collect_sorted_rows(
        open_topic(spark, tmp_path / "output").read(), "seq"
    )
    assert [seq for (seq,) in forwarded] == [0, 1, 3, 4, 5, 7, 8, 10]


def test_archive_is_counted_once_across_restarts(spark, tmp_path):
    archive = make_df(
        spark,
        "sale_events",
        [
            make_sale(0, email="a", sale_price="40"),
            make_sale(1, email="b", sale_price="?"),
        ],
    )
    live = make_df(
        spark, "sale_events", [make_sale(0, email="a"), make_sale(1, email="a")]
    )
    *_, snapshot = iter_batch_snapshots(
        live,
        "seq",
        lambda *args: totals.start_customer_totals(archive, *args),
        tmp_path,
    )
    assert collect_sorted_rows(
        totals.customer_report(snapshot.read("customer_totals"))
    ) == [("a", 3, 2, 20), ("b", 1, 0, None)]


def test_heavy_hitters_error_bound_holds_with_few_counters(spark, tmp_path):
    rng = random.Random(5)
    names = [f"p{min(int(rng.paretovariate(0.3)), 5000)}" for _ in range(3000)] + [
        "latecomer"
    ] * 400
    sales = spark.createDataFrame(
        list(enumerate(names)), "seq bigint, product_name string"
    )
    for snapshot in iter_batch_snapshots(
        sales, "seq DIV 900", heavy_hitters.start_heavy_hitters, tmp_path, counters=40
    ):
        assert snapshot.read("counters").count() <= 40
    estimates = collect_sorted_rows(
        heavy_hitters.get_heavy_hitters(snapshot, one_in=20)
    )
    exact_counts = Counter(names)
    assert snapshot.progress["undercount"] > 0
    assert {name for name, _, _ in estimates} >= {
        name for name, count in exact_counts.items() if count * 20 >= len(names)
    }
    assert all(
        0 <= exact_counts[name] - estimate <= total / 41 and total == len(names)
        for name, estimate, total in estimates
    )


def test_heavy_hitters_on_archive_are_within_tolerance(spark, data_root):
    exact_counts = Counter(
        event["product_name"] for event in read_rows(data_root / "sf0.1", "sale_events")
    )
    del exact_counts[None]
    total = exact_counts.total()
    estimates = {
        row.product_name: row
        for row in queries.stream_heavy_hitters(
            spark, str(data_root / "sf0.1")
        ).collect()
    }
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for name, row in estimates.items():
        assert (
            exact_counts[name] >= 0.004 * total
            and abs(row.estimated_sales - exact_counts[name]) <= 0.001 * total
        )
        assert row.total_sales == total


def test_price_check_picks_up_products_added_after_query_start(spark, tmp_path):
    products = []
    topic = open_topic(spark, tmp_path / "alerts")
    replay, sales = Replay.as_stream(
        make_df(spark, "sale_events", [make_sale(0), make_sale(1)]).selectExpr(
            "*", "seq AS batch_no"
        )
    )
    query = alerts.start_price_check(
        sales,
        lambda: make_df(spark, "wh_products", products),
        topic,
        tmp_path / "checkpoint",
    )
    replay.play(
        query,
        after_each=lambda: products.append({"product_id": 1, "product_name": "x"}),
    )
    assert collect_sorted_rows(
        alerts.read_price_alerts(topic.read()), "seq", "alert"
    ) == [(0, "unknown_product")]
