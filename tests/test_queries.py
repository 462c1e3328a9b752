"""Test each built-in query against its reference SQL."""

import pytest

from salesmart.catalog import discover_queries
from salesmart.expected import get_expected_sql
from tests.support import assert_matches_sql, settings

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_marketplace_tables(spark, small_tables, name):
    query = QUERIES[name]
    result_df = query(spark, small_tables)
    assert_matches_sql(result_df, get_expected_sql(query), small_tables)

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_tables, name):
    query = QUERIES[name]
    # Disable AQE partition coalescing so even this small dataset spans multiple partitions.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_sql(
            query(spark, awkward_tables), get_expected_sql(query), awkward_tables
        )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_models_and_sketches_return_no_rows_for_empty_input(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []
