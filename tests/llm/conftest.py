from __future__ import annotations

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, make_df, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(make_df(spark, []))


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return data_root / "sf0.01"
