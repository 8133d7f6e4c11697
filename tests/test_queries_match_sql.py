"""Test every query that has a SQL equivalent against DuckDB's result for that SQL."""

import pytest

from mailgauge.plans import sql
from mailgauge.plans.catalog import discover_queries
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = sql.load_sql_statements()
LOOKUP_QUERIES = (
    "label_both_ends",
    "kpi_history",
    "extract_lines_parse",
    "unusual_files",
    "redelivered_files",
    "joined_table_late_rows",
    "late_lane_clusters",
    "stream_weekly_rates",
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(compare_on_all_tables, name):
    compare_on_all_tables(QUERIES[name], STATEMENTS[name])


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_query_matches_sql_without_broadcast_lookups(spark, query, odd_tables):
    assert_matches_sql(QUERIES[query](spark, odd_tables), STATEMENTS[query], odd_tables)
