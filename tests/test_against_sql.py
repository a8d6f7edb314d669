"""Check that each query with a DuckDB SQL equivalent returns the same rows in Spark and DuckDB."""

from importlib.resources import files

import pytest

from porchlight.plans.history import queries as history
from porchlight.plans.mail import queries as mail
from porchlight.plans.market import queries as market
from porchlight.plans.statements import duckdb_sql
from porchlight.streaming import queries as streams
from tests.support.compare import assert_rows, run_duckdb_query

QUERIES = [
    getattr(module, name.removesuffix(".sql"))
    for module in (history, mail, market, streams)
    for name in sorted(
        file.name for file in (files(module.__package__) / "sql").iterdir()
    )
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_duckdb(spark, feed, query):
    result_df = query(spark, feed)
    expected = run_duckdb_query(duckdb_sql(query), feed)
    assert list(expected[0]) == result_df.columns
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "query",
    [
        market.comparable_listings,
        market.price_outliers,
        market.property_resolution,
        mail.mailbox_label_filter,
    ],
)
def test_query_matches_duckdb_without_broadcast_joins(spark, odd_feed, query):
    assert_rows(query(spark, odd_feed), run_duckdb_query(duckdb_sql(query), odd_feed))
