"""Test every query that has a SQL equivalent against its DuckDB reference query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from starsift.queries.loading import load_reviews
from starsift.queries.registry import all_queries, get_query_sql
from starsift.queries.streams import (
    REVIEWS_IN_CONTEXT_SQL,
    STREAM_LOAD_REVIEWS_SQL,
    stream_serving_tables,
)
from starsift.schemas import REVIEW_VALUES
from tests.support import as_if_large, assert_matches_sql, get_executed_plan

QUERIES_WITH_SQL = [
    pytest.param(q, id=name) for name, q in all_queries().items() if get_query_sql(q)
]


def compare_selected_queries(request, spark, data_dir):
    """Compare each selected query with its reference SQL and return a completed future per query.

    The comparisons run concurrently because small jobs spend most of their time waiting.
    """

    def compare(query):
        result = query(spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin", get_executed_plan(result)
        )
        return assert_matches_sql(result, get_query_sql(query), data_dir)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in queries}


@pytest.fixture(scope="module")
def on_the_sample(request, spark, sample):
    return compare_selected_queries(request, spark, sample.folder)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward):
    with as_if_large(spark):
        return compare_selected_queries(request, spark, awkward.folder)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(on_the_sample, query):
    assert on_the_sample[query].result() > 0


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcasts(on_awkward_rows, query):
    assert on_awkward_rows[query].result() > 0


def test_loaded_reviews_match_accepted_lines_and_have_unique_ids(spark, awkward):
    reviews = load_reviews(spark, awkward.folder)
    review_values = reviews.select(*REVIEW_VALUES)
    row_count = assert_matches_sql(
        review_values, STREAM_LOAD_REVIEWS_SQL, awkward.folder
    )
    assert reviews.select("id").dropna().distinct().count() == row_count


def test_streamed_serving_tables_match_sql_and_have_unique_ids(spark, awkward):
    serving_df = stream_serving_tables(spark, awkward.folder)
    row_count = assert_matches_sql(
        serving_df.drop("id"), REVIEWS_IN_CONTEXT_SQL, awkward.folder
    )
    assert serving_df.select("id").dropna().distinct().count() == row_count
