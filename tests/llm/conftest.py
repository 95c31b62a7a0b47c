"""Shared fixtures for the corpus tests."""

import pytest

from lacuna.settings import BROADCAST_BYTES
from tests.helpers import configured
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    """Return edge-case documents with extra columns whose names collide with the operators' internal columns."""
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_TEXTS))


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test once with broadcast joins enabled, and once with them disabled to simulate a large corpus."""
    no_broadcast_options = {
        BROADCAST_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, no_broadcast_options if request.param == "shuffle" else {}):
        yield


@pytest.fixture
def no_python_tasks(monkeypatch):
    """Fail the test if it tries to send Python code to the executors."""
    monkeypatch.setattr(
        "pyspark.core.rdd._prepare_for_python_RDD",
        lambda *_: pytest.fail("Python on the executors"),
    )
