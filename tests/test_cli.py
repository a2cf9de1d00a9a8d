from __future__ import annotations

import json

import pytest

from tests.builders import sale_payload, collect_sorted_rows, make_sample_sales
from tillstream.cli import main
from tillstream.sources.store import TableStore
from tillstream.sources.topics import open_topic
from tillstream.streaming.alerts import read_price_alerts


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str) -> None:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)

    return run_command


def write_inbox_file(tmp_path, name: str, sales: list[dict]) -> None:
    (tmp_path / "inbox").mkdir(exist_ok=True)
    (tmp_path / "inbox" / name).write_text(
        json.dumps([sale_payload(event) for event in sales])
    )


def test_deduplicated_topic_feeds_downstream_jobs(spark, tmp_path, run):
    write_inbox_file(
        tmp_path,
        "sales.json",
        [
            *make_sample_sales(),
            make_sample_sales()[0] | {"sale_id": "107", "first_name": "ANA "},
        ],
    )
    run(
        "watch-files --inbox @inbox --topic @raw --set-aside @aside --checkpoint @c0 --once"
    )
    run("deduplicate --topic @raw --output-topic @sales --checkpoint @c1 --once")
    run("load-warehouse --topic @sales --warehouse @warehouse --checkpoint @c2 --once")
    run(
        "check-prices --topic @sales --warehouse @warehouse --alert-topic @alerts --checkpoint @c3 --once"
    )
    run(
        "track --job heavy-hitters --topic @sales --output @best --checkpoint @c4 --once"
    )
    run("fold-customers --warehouse @warehouse")
    run("audit --warehouse @warehouse --output @audit")

    def read_stored_rows(location: str, table: str) -> list[tuple]:
        return collect_sorted_rows(
            TableStore.open(spark, tmp_path / location).read(table)
        )

    assert [fact[1] for fact in read_stored_rows("warehouse", "sales")] == [
        1,
        2,
        1,
        3,
        4,
        5,
        1,
    ]
    assert read_stored_rows("best", "counters") == [
        ("Atlas", 3),
        ("Kite", 2),
        ("Yo-yo", 2),
    ]
    expected_findings = [
        ("categories", 3, "unused"),
        ("customers", 4, "null_key"),
        ("customers", 5, "null_key"),
    ]
    assert read_stored_rows("audit", "findings") == expected_findings
    alerts = read_price_alerts(open_topic(spark, tmp_path / "alerts").read())
    assert collect_sorted_rows(alerts, "seq", "alert") == [
        (2, "price_moved"),
        (5, "no_price"),
    ]


def test_query_command_writes_output_and_rejects_unknown_names(
    spark, tmp_path, run, awkward_dir
):
    run(f"query --name wh_table_counts --data-dir {awkward_dir} --output @counts")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts"))) == [
        (400, 20, 7)
    ]
    with pytest.raises(SystemExit):
        run(f"query --name unknown --data-dir {awkward_dir}")
