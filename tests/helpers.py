"""Helpers for building small DataFrames and comparing results."""

import math
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pickrank.schemas import INPUT_SCHEMAS
from tests.made_up import arrow_table


def make_input_df(spark, table_name, rows):
    """Build a DataFrame from tuples using the schema of the given input table."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_picks_df(spark, portfolios):
    """Build a picks DataFrame from `(month, broker, "TICKER TICKER ...")` tuples."""
    return make_input_df(spark, "picks", pick_rows(portfolios))


def pick_rows(portfolios):
    return [
        (broker, ticker, month)
        for month, broker, tickers in portfolios
        for ticker in tickers.split()
    ]


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp)


def read_table_rows(folder, table_name):
    """Read an input table as a list of tuples without using Spark."""
    return as_tuples(pq.read_table(f"{folder}/{table_name}.parquet"))


def as_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(result):
    """Collect a DataFrame or an iterable of rows into a list of tuples, preserving row order."""
    return (
        as_tuples(result.toArrow())
        if isinstance(result, DataFrame)
        else [tuple(row) for row in result]
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match as multisets, with a tolerance for floating-point summation order."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual, expected = (
        sorted(collect_rows(result), key=non_float_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert non_float_key(actual_row) == non_float_key(expected_row)
        float_pairs = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if isinstance(pair[1], float)
        ]
        assert all(
            math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-12) for pair in float_pairs
        ), (actual_row, expected_row)


def executed_plan(df):
    """Run the query and return its executed physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
