"""Compare each query with its reference SQL, if any, on generated and hand-built tables."""

import importlib
import re
from importlib.util import find_spec

import pytest

from msgledger.operators import features
from msgledger.queries.catalog import Query, discover_queries
from tests.comparing import assert_matches_sql, get_physical_plan


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if not find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_generated_tables(spark, medium_dir, name):
    result = QUERIES[name](spark, medium_dir)
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )
    assert_matches_sql(result, medium_dir, get_reference_sql(QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables_with_large_input_plan(
    spark, nothing_is_small, monkeypatch, odd_dir, name
):
    monkeypatch.setattr(features, "MAX_BROADCAST_SENDERS", 2)
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), odd_dir, get_reference_sql(QUERIES[name])
    )
