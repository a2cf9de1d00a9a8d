from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException

from tests.builders import sort_rows, collect_sorted_rows
from tillstream.plans.sizes import prefilter_by_keys
from tillstream.sources.store import Table, TableStore
from tillstream.streaming.batches import add_to_totals, make_idempotent_handler

TABLE_SCHEMA = "name string, n bigint"
APPEND_TABLE = Table("log", TABLE_SCHEMA)
KEYED_TABLE = Table("keyed", TABLE_SCHEMA, key=("name",))
VERSIONED_TABLE = Table("highest", TABLE_SCHEMA, key=("name",), version=("n",))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(
        spark, tmp_path / "a store, here", [APPEND_TABLE, KEYED_TABLE, VERSIONED_TABLE]
    )


@pytest.fixture
def rows(spark):
    def build_df(*values):
        values_sql = ", ".join(
            f"({'NULL' if name is None else repr(name)}, {n}L)" for name, n in values
        )
        return spark.sql(
            f"SELECT CAST(col1 AS string) AS name, col2 AS n FROM VALUES {values_sql}"
        )

    return build_df


def test_writes_are_visible_only_after_commit_and_snapshots_are_immutable(
    spark, store, rows
):
    txn = store.begin()
    txn.append("log", rows(("a", 1)))
    txn.upsert("keyed", rows(("a", 1)))
    assert collect_sorted_rows(store.read("log")) == []
    first_snapshot = txn.commit()
    store.replace({"log": rows(("b", 2))})

    reopened = TableStore.open(spark, store.folder)
    assert collect_sorted_rows(first_snapshot.read("log")) == [("a", 1)]
    assert collect_sorted_rows(reopened.read("log")) == [("b", 2)]
    assert collect_sorted_rows(reopened.read("keyed")) == [("a", 1)]
    assert len(reopened.unused_folders()) == 1


def test_second_concurrent_commit_fails(store, rows):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.append("log", rows(("a", 1)))
    second_txn.append("log", rows(("b", 2)))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert collect_sorted_rows(store.read("log")) == [("a", 1)]


def test_write_with_missing_column_fails(store, rows):
    with pytest.raises(AnalysisException, match="`n`"):
        store.begin().append("log", rows(("a", 1)).drop("n"))


def test_opening_a_location_without_commits_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore.open(spark, tmp_path)


def test_upserts_and_deletes_match_reference_model_across_compactions(
    store, rows, monkeypatch
):
    monkeypatch.setattr("tillstream.sources.store.MAX_SEGMENTS", 2)
    rng, expected_keyed, expected_highest, expected_log = random.Random(3), {}, {}, []
    for step in range(7):
        names = [
            *rng.sample([None, *"abcd"], 3),
            *(f"bulk{i}{rng.random()}" for i in range(900 if step == 0 else 0)),
        ]
        batch = [(name, rng.randrange(9)) for name in names]
        txn = store.begin()
        txn.append("log", rows(*batch))
        txn.upsert("keyed", rows(*batch), deleted="n < 3")
        txn.upsert("highest", rows(*batch))
        snapshot = txn.commit()
        expected_log += batch
        expected_keyed = {
            name: n for name, n in (expected_keyed | dict(batch)).items() if n >= 3
        }
        expected_highest |= {
            name: max(n, expected_highest.get(name, n)) for name, n in batch
        }
        assert max(map(len, snapshot.segments.values())) <= 2
        assert collect_sorted_rows(snapshot.read("keyed")) == sort_rows(
            expected_keyed.items()
        )
    assert collect_sorted_rows(store.read("log")) == sort_rows(expected_log)
    assert collect_sorted_rows(store.read("highest")) == sort_rows(
        expected_highest.items()
    )


def test_lookup_with_many_duplicate_keys_prefilters_large_table(
    spark, store, rows, as_if_large
):
    snapshot = store.replace({"keyed": rows(("a", 1), ("b", 2), (None, 3))})
    lookup_keys = spark.range(1_500_000).selectExpr("if(id % 2 = 0, 'a', NULL) AS name")
    assert collect_sorted_rows(snapshot.read("keyed", near=lookup_keys)) == [
        (None, 3),
        ("a", 1),
    ]


def test_prefilter_stays_selective_with_more_keys_than_filter_words(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tillstream.plans.sizes.FILTER_WORDS", 200)
    filtered = prefilter_by_keys(spark.range(100_000), spark.range(1000))
    assert filtered.filter("id < 1000").count() == 1000 and filtered.count() < 3000


def test_redelivered_batch_is_applied_once(store, rows):
    handler = make_idempotent_handler(
        store, lambda batch, txn: add_to_totals(txn, KEYED_TABLE, batch)
    )
    batches = [rows(("a", 1), (None, 2)), rows((None, 10), ("b", 20))]
    for batch_id in (0, 0, 1, 1, 0):
        handler(batches[batch_id], batch_id)
    assert collect_sorted_rows(store.read("keyed")) == [(None, 12), ("a", 1), ("b", 20)]
