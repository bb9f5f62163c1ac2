"""Check that each query returns the same columns and rows as its DuckDB reference SQL, where defined."""

import sys

import duckdb
import pytest

from pickrank.queries import all_queries
from pickrank.schemas import INPUT_SCHEMAS
from tests.helpers import assert_same_rows, collect_rows

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


def assert_matches_sql(result, folder, name):
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(SQL_STATEMENTS[name])
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_STATEMENTS[name]])
@pytest.mark.parametrize("tables", ["sf0.001", "odd", "empty"])
def test_query_matches_sql(spark, folders, tables, name):
    assert_matches_sql(QUERIES[name](spark, folders[tables]), folders[tables], name)


@pytest.mark.parametrize(
    "name",
    [
        "scan_pages",
        "liquidity_from_trades",
        "consensus_point_in_time",
        "consensus_backtest",
        "stream_fetch_health",
    ],
)
def test_results_are_independent_of_session_time_zone(spark, settings, folders, name):
    settings({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    assert_matches_sql(QUERIES[name](spark, folders["odd"]), folders["odd"], name)


def test_both_consensus_lookups_are_sorted_by_rank(spark, folders):
    ranked = sorted(
        collect_rows(QUERIES["consensus_top_n"](spark, folders["sf0.001"])),
        key=lambda row: row[1],
    )
    expected = [
        (month, *row[2:])
        for month in ("2026-08", "")
        for row in ranked
        if month in (row[0], "")
    ]
    assert (
        collect_rows(QUERIES["consensus_lookup"](spark, folders["sf0.001"])) == expected
    )


LOAD_QUERIES = {"refresh_current_month", "backfill_history", "first_history_load"}


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if not SQL_STATEMENTS[name] and name not in LOAD_QUERIES],
)
def test_other_queries_return_no_rows_for_empty_tables(spark, folders, name):
    assert QUERIES[name](spark, folders["empty"]).count() == 0
