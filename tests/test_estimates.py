"""Compare approximate query results with exact results from DuckDB."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from starsift.common.scratch import materialize
from starsift.operators.estimates import preview_rules, sample_stored_rows
from starsift.queries import estimating
from starsift.queries import shared_sql as sql
from tests.support import create_duckdb_connection, create_clean_reviews, rows, settings


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param).folder


def query_exact_results(data_dir, query):
    return sorted(create_duckdb_connection(data_dir).sql(query).fetchall())


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_approx_category_reviewers(spark, folder):
    exact_results = query_exact_results(
        folder,
        f"""WITH {sql.REVIEWS}, {sql.CATEGORIES}
            SELECT DISTINCT category, year(review_date) AS y, count(*) OVER one_year,
                   count(DISTINCT reviewer_id) OVER one_year,
                   count(DISTINCT reviewer_id) OVER (PARTITION BY category ORDER BY y)
            FROM reviews JOIN categories USING (asin) WHERE y IS NOT NULL
            WINDOW one_year AS (PARTITION BY category, y)""",
    )
    expected = [
        (*exact_fields, approx_count(yearly), approx_count(cumulative))
        for *exact_fields, yearly, cumulative in exact_results
    ]
    assert rows(estimating.approx_category_reviewers(spark, folder)) == expected


def test_approx_price_quantiles(spark, folder):
    exact_results = query_exact_results(
        folder,
        f"""WITH {sql.REVIEWS}, {sql.CATEGORIES}
            SELECT category, sentiment, list(price ORDER BY price)
            FROM reviews JOIN categories USING (asin)
            JOIN (SELECT asin, min(price) AS price FROM raw_products WHERE price > 0 GROUP BY asin)
                USING (asin)
            GROUP BY ALL""",
    )
    estimates = rows(estimating.approx_price_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == [
        (*group_key, len(prices)) for *group_key, prices in exact_results
    ]
    for (_, _, row_count, *quantiles), (_, _, prices) in zip(
        estimates, exact_results, strict=True
    ):
        for probability, value in zip([0.25, 0.5, 0.75, 0.95], quantiles, strict=True):
            assert value in prices
            assert bisect_left(prices, value) <= (probability + 0.005) * row_count + 1
            assert bisect_right(prices, value) >= (probability - 0.005) * row_count - 1


def test_sampled_rule_preview(spark, folder):
    exact_results = query_exact_results(
        folder,
        f"""WITH {sql.REVIEWS}, {sql.EDITS}
            SELECT topic, (SELECT count(*) FROM reviews), count(DISTINCT row_id)
            FROM latest_rules LEFT JOIN reviews ON contains(review_text, keyword) GROUP BY topic""",
    )
    expected = [
        (
            topic,
            pytest.approx(n / 10, abs=sqrt(n)),
            pytest.approx(match_count / n, abs=2 / sqrt(n / 10)),
        )
        for topic, n, match_count in exact_results
    ]
    assert rows(estimating.sampled_rule_preview(spark, folder)) == expected


def test_empty_sample_returns_null_match_rate(spark):
    assert rows(preview_rules(create_clean_reviews(spark), {"price": ["$"]})) == [
        ("price", 0, None)
    ]


def test_sampling_is_independent_of_file_partitioning(spark):
    materialized_df = materialize(spark.range(5000, numPartitions=6))
    with settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        single_partition_sample = rows(sample_stored_rows(materialized_df, 0.1))
    assert rows(sample_stored_rows(materialized_df, 0.1)) == single_partition_sample
    assert len(single_partition_sample) == pytest.approx(500, abs=120)
