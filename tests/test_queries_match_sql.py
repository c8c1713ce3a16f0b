"""Check that each query with reference SQL returns the same columns and rows as that SQL run in DuckDB."""

from __future__ import annotations

import re

import pytest

from feedwright.cli import get_builtin_queries
from feedwright.plans import (
    alpha_sql,
    archive_sql,
    feeds_sql,
    log_sql,
    rsvps_sql,
    streams_sql,
)
from tests.support import assert_matches_sql, get_executed_plan

QUERIES = get_builtin_queries()
SQL = {
    name: getattr(module, name.upper())
    for module in (alpha_sql, archive_sql, feeds_sql, log_sql, rsvps_sql, streams_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, tables_dir, name):
    result = QUERIES[name](spark, tables_dir)
    assert_matches_sql(result, SQL[name], tables_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_executed_plan(result),
    )
