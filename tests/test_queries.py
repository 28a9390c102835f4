"""Compare each query's output with its SQL definition."""

import pytest

from milepost.queries.catalog import all_queries, sql_definitions
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL_DEFINITIONS = sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_edge_case_tables_with_slicing(spark, awkward_dir, as_if_large, name):
    n_rows = assert_matches_sql(
        QUERIES[name](spark, awkward_dir), SQL_DEFINITIONS[name], awkward_dir
    )
    assert n_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SQL_DEFINITIONS:
        assert_matches_sql(result, SQL_DEFINITIONS[name], empty_dir)
    else:
        assert result.collect() == []


@pytest.mark.parametrize(
    "name",
    ["all_reports", "speed_fines", "avg_speed_fines", "accidents", "stream_accidents"],
)
def test_sample_tables(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.01")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_DEFINITIONS[name], data_dir
        )
        > 100
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
