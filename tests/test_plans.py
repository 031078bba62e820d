"""Check each built-in query against its reference SQL, or on empty tables if it has none."""

from __future__ import annotations

import pytest

from shelfwright.plans import get_all_plans, get_reference_sql
from tests.support import assert_matches_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in get_all_plans().items() if get_reference_sql(plan)
}
PLANS_WITHOUT_SQL = {
    name: plan for name, plan in get_all_plans().items() if not get_reference_sql(plan)
}


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_query_matches_reference_sql(spark, name, data_dir):
    plan = PLANS_WITH_SQL[name]
    assert_matches_sql(plan(spark, data_dir), get_reference_sql(plan), data_dir)


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, name, empty):
    assert PLANS_WITHOUT_SQL[name](spark, empty).collect() == []
