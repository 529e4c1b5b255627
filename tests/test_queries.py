"""Tests comparing each exact query with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rentmark.queries import discover_queries
from rentmark.queries.sql import sql_statements
from tests.support import LARGE_SCALE_CONF, data_dir, get_physical_plan, settings

QUERIES = discover_queries()
STATEMENTS = sql_statements()


@pytest.fixture(scope="module", params=["sample", "awkward_as_if_huge"])
def outcomes(request, spark, awkward_dir):
    """Return the input directory and a future for each query's rows and plan. Queries run concurrently to save time."""
    input_dir, conf = (
        (data_dir("sf0.001"), {})
        if request.param == "sample"
        else (awkward_dir, LARGE_SCALE_CONF)
    )

    def run_query(name):
        result_df = QUERIES[name](spark, input_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    with settings(spark, conf), ThreadPoolExecutor(6) as pool:
        return input_dir, {name: pool.submit(run_query, name) for name in STATEMENTS}


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
