import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Return documents with nulls, empty and very long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
