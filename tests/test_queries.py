"""Compare each built-in query with its reference SQL on the stored, edge-case and empty datasets."""

from __future__ import annotations

import pytest

from tests.comparing import assert_matches_sql
from tillstream.queries.catalogue import all_queries, sql_statement

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if sql_statement(query)]

# Physical operators for Python UDFs and for joins without an equi-join key.
SLOW_OPERATORS = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_stored_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), sql_statement(QUERIES[name]), data_dir
    )
    assert not spark.streams.active


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, as_if_large, capsys, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    plan = capture_plan(result_df, capsys)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_matches_sql(result_df, sql_statement(QUERIES[name]), awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in WITH_SQL:
        assert_matches_sql(result_df, sql_statement(QUERIES[name]), empty_dir)
    else:
        assert result_df.collect() == []


@pytest.mark.parametrize(
    ("name", "scanned"),
    [
        (
            "wh_sales_by_city",
            {"customer_id:bigint", "customer_id:bigint,customer_city:string"},
        ),
        ("wh_table_counts", {""}),
    ],
)
def test_reports_prune_unused_columns(spark, awkward_dir, capsys, name, scanned):
    plan_lines = capture_plan(QUERIES[name](spark, awkward_dir), capsys).splitlines()
    assert {line for line in plan_lines if line.startswith("ReadSchema")} == {
        f"ReadSchema: struct<{s}>" for s in scanned
    }
