"""Check that each query with reference SQL returns the same columns, types and rows as that SQL."""

from __future__ import annotations

import pytest

from tests.support.tables import assert_matches_sql
from tricktally.cli import discover_queries
from tricktally.reference_sql import read_reference_sql

QUERIES = [query for query in discover_queries().values() if read_reference_sql(query)]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), read_reference_sql(query), data_dir)
