from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.builders import make_edge_case_tables, settings, write_tables
from tillstream.plans.skew import SLICE_ROWS_SETTING
from tillstream.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillstream-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with a half-hour UTC offset and DST to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table query plans on small inputs: slicing, salting, narrowing and no automatic broadcast joins."""
    monkeypatch.setattr("tillstream.plans.sizes.NARROW_ABOVE_BYTES", 0)
    with settings(
        spark, {SLICE_ROWS_SETTING: "25", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
