"""Check that queries match their DuckDB SQL equivalents, where defined, and that all queries handle empty tables."""

import inspect

import duckdb
import pytest

from pickrank.llm import queries
from pickrank.llm.tables import SCHEMAS
from tests.helpers import assert_same_rows
from tests.llm.made_up import write_tables

QUERY_NAMES = [
    name
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__
]


@pytest.mark.parametrize(
    "name", [name for name in QUERY_NAMES if hasattr(queries, f"{name.upper()}_SQL")]
)
def test_query_matches_sql(spark, folders, name):
    result_df = getattr(queries, name)(spark, folders["sf0.01"])
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folders['sf0.01']}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_tables(tmp_path)).collect() == []
