from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows, settings
from tillstream.plans.concurrent import run_concurrently
from tillstream.plans.scratch import (
    CHECKPOINT_SETTING,
    Scratch,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tillstream.plans.skew import SLICE_ROWS_SETTING, TableProfile, skew_join
from tillstream.plans.windows import (
    following,
    group_sum,
    previous,
    row_number,
    running_max,
    running_sum,
    sliced_window,
    values_at,
)
from tillstream.streaming.batches import affected_slot_ranges


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: about a third of the rows share one hot key and another third have a null key."""
    rng = random.Random(1)
    ids = rng.sample(range(-(1 << 61), 1 << 61), 300) + list(range(300))
    rows = [
        (i, rng.choice(["hot", None, f"k{rng.randrange(40)}"]), rng.randrange(-5, 9))
        for i in ids
    ]
    return materialize(
        spark.createDataFrame(rows, "id bigint, key string, value bigint"), "test"
    )


@pytest.mark.parametrize(
    ("by", "order"), [([], ["id"]), (["key"], ["id"]), ([], ["-value", "key", "id"])]
)
def test_sliced_window_matches_native_window(lopsided, as_if_large, by, order):
    sliced_df = sliced_window(
        lopsided,
        by=by,
        order=order,
        number=row_number(after=1 << 40),
        so_far=running_sum("value"),
        total=group_sum("value"),
        before=previous("value"),
        after=following("id"),
        highest=running_max("id % 1000"),
    )
    partition_clause = "PARTITION BY key" if by else ""
    over_clause = f"OVER ({partition_clause} ORDER BY {', '.join(order)})"
    window_exprs = (
        f"{1 << 40} + row_number() {over_clause}",
        f"sum(value) {over_clause}",
        f"sum(value) OVER ({partition_clause})",
    )
    expected_df = lopsided.selectExpr(
        "*",
        *window_exprs,
        f"lag(value) {over_clause}",
        f"lead(id) {over_clause}",
        f"max(id % 1000) {over_clause}",
    )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, as_if_large, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("none", 5)], "key string, n int"
    )
    assert TableProfile(lopsided).hot_keys(["key"]).ways > 8
    salted_df = skew_join(lopsided, lookup_df, ["key"], how, spread_by="id")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        lopsided.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("threshold", "salted"), [("1m", False), ("1k", True)])
def test_skew_join_broadcasts_only_below_threshold(
    spark, lopsided, capsys, threshold, salted
):
    with settings(
        spark,
        {SLICE_ROWS_SETTING: "25", "spark.sql.autoBroadcastJoinThreshold": threshold},
    ):
        skew_join(
            lopsided, spark.range(1000).toDF("value"), ["value"], "left", spread_by="id"
        ).explain()
    plan = capsys.readouterr().out
    assert ("_salt" in plan, "BroadcastHashJoin" in plan) == (salted, not salted)


def test_skew_join_rejects_mismatched_key_types(spark, lopsided, as_if_large):
    with pytest.raises(TypeError, match="one type"):
        skew_join(
            lopsided,
            spark.range(9).selectExpr("int(id) AS value"),
            ["value"],
            spread_by="id",
        )


def test_skewed_join_and_sort_keys_yield_balanced_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id < 5, id - 1e15, id) AS id", "if(id % 3 = 0, 0, id) AS key"
    )
    large_table_conf = {
        SLICE_ROWS_SETTING: "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, large_table_conf):
        joined_df = skew_join(
            skewed_df, spark.range(60_000).toDF("key"), ["key"], spread_by="id"
        )
        numbered_df = sliced_window(
            skewed_df, order=["id"], number=row_number()
        ).filter("number > 0")
        for df in (joined_df, numbered_df):
            partition_sizes = [
                size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
            ]
            assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 9_000


def test_values_at_ranks_are_exact_despite_ties(lopsided, as_if_large):
    ranks = [0, 1, 299, 300, 300, 599]
    for column in ("id", "value"):
        sorted_values = [value for (value,) in collect_sorted_rows(lopsided, column)]
        assert values_at(lopsided, column, ranks) == [
            sorted_values[rank] for rank in ranks
        ]


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with Scratch(spark, "test", newest=1) as scratch:
        df, files = spark.range(3), []
        for _ in range(3):
            df = scratch.keep(df.selectExpr("id + 1 AS id"))
            files.append(Path(df.inputFiles()[0].removeprefix("file://")))
        assert collect_sorted_rows(df) == [(3,), (4,), (5,)]
        assert files[0].is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        assert [file.exists() for file in files] == [False, True, True]
    assert not files[-1].exists()
    assert Path(spark.conf.get(CHECKPOINT_SETTING)).exists()


def first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_keep_result_retains_output_and_deletes_intermediate_tables(spark):
    existing_df = materialize(spark.range(2), "test")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.extend(
            [
                materialize(existing_df, "test"),
                *run_concurrently(
                    spark, lambda: materialize(spark.range(2, 3), "test")
                ),
            ]
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    result_df = Scratch(spark, "test").keep_result(compute)
    assert collect_sorted_rows(result_df) == [(0,), (1,), (2,)]
    assert [
        first_input_file(df).exists() for df in (existing_df, *intermediate_dfs)
    ] == [True, False, False]


def test_nested_scratch_scopes_clean_up_after_failure(spark):
    with scratch_scope():
        with pytest.raises(ZeroDivisionError), scratch_scope():
            inner_df = materialize(spark.range(1), "test")
            raise ZeroDivisionError
        outer_df = materialize(spark.range(1), "test")
        assert (
            first_input_file(outer_df).exists()
            and not first_input_file(inner_df).exists()
        )
    assert not first_input_file(outer_df).exists()


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        "tillstream.plans.scratch.CHECKPOINT_SETTING", "spark.tillstream.unset"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        create_scratch_folder(spark, "test")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_late_row_adds_only_its_own_day_to_affected_ranges(spark, monkeypatch):
    hourly_slots = spark.range(1).selectExpr(
        "explode(array(-2000, 50, 240, 270, 300)) AS slot"
    )
    assert affected_slot_ranges(hourly_slots, "slot", 3600) == [
        (-2000, -2000),
        (50, 50),
        (240, 300),
    ]
    assert affected_slot_ranges(hourly_slots.limit(0), "slot", 3600) == []
    monkeypatch.setattr("tillstream.streaming.batches.MAX_RANGES", 2)
    assert affected_slot_ranges(hourly_slots, "slot", 3600) == [
        (-2000, -2000),
        (50, 300),
    ]
