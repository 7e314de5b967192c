"""Test reports on small inputs against hand-computed expected results."""

from datetime import date
from math import log

import pytest

from starsift.operators.rollups import brand_scorecard, category_tree_rollup
from starsift.operators.search import ranked_review_search
from starsift.operators.trends import sentiment_drop_alerts
from starsift.operators.vocabulary import suggest_keywords
from tests.support import (
    create_input_table,
    create_clean_products,
    make_review,
    create_clean_reviews,
    rows,
)

RULES = {"odor": ["smell"], "price": ["cheap"]}


@pytest.fixture
def products(spark):
    return create_clean_products(
        spark,
        {
            "asin": "A",
            "brand": "Acme",
            "categories": [["Home", "Bath"], ["Home", "Bed"]],
        },
        {"asin": "A", "brand": "Acme", "categories": [["Home", None, "Lost"]]},
        {"asin": "B", "brand": "Acme", "categories": [["Home", "Bed"]]},
        {"asin": "C", "brand": "Zeta"},
        {"asin": "unreviewed", "brand": "Zeta", "categories": [["Yard"]]},
    )


@pytest.fixture
def reviews(spark):
    return create_clean_reviews(
        spark,
        make_review("A", "U1", 1.0, review_text="cheap smell fumes"),
        make_review("A", "U2", None, review_text="smell fumes"),
        make_review("B", "U1", 5.0, review_text="cheap"),
        make_review("C", "U3", 4.0, review_text="fumes"),
    )


def test_brand_scorecard(reviews, products):
    assert rows(brand_scorecard(reviews, products, RULES)) == [
        ("Acme", 2, 3, 2, 2, 3.0, "odor"),
        ("Zeta", 1, 1, 1, 0, 4.0, None),
    ]


def test_category_rollup_counts_each_product_once_per_node(reviews, products):
    assert rows(category_tree_rollup(reviews, products)) == [
        (["Home"], 1, 2, 3, 3.0),
        (["Home", "Bath"], 2, 1, 2, 1.0),
        (["Home", "Bed"], 2, 2, 3, 3.0),
    ]


def test_suggested_keywords_match_reviews_not_tagged_with_topic(reviews, analyzer):
    suggestions = suggest_keywords(reviews, RULES, analyzer, min_tagged=2, smoothing=1)
    assert rows(suggestions) == [("odor", 1, "fumes", 2, 1, 0.5)]


def test_sentiment_drop_baseline_is_previous_twelve_months(spark):
    ratings_by_date = {
        "12 31, 2018": [1, 1],
        "1 1, 2019": [5, 5, 5, 1],
        "1 31, 2020": [5, 5, 1, 1],
    }
    records = [
        make_review("A", "U", rating, review_time=day)
        for day, ratings in ratings_by_date.items()
        for rating in ratings
    ]
    alerts = sentiment_drop_alerts(create_clean_reviews(spark, *records))
    assert rows(alerts) == [("A", date(2020, 1, 1), 4, 2, 4, 1)]


def test_bm25_favors_higher_term_frequency_and_shorter_reviews(spark, analyzer):
    texts = {"short": "leak", "twice": "leaks and leaking lid", "other": "good lid"}
    records = [
        make_review("A", name, summary="", review_text=text)
        for name, text in texts.items()
    ]
    searches = create_input_table(
        spark, "review_searches", [{"search_id": 1, "q": "leak"}]
    )
    ranked_reviews = ranked_review_search(
        create_clean_reviews(spark, *records), searches, analyzer
    )
    idf = log(1 + 1.5 / 2.5)
    assert rows(ranked_reviews, "place", "reviewer_id", "score") == [
        (1, "short", pytest.approx(idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 2)))),
        (2, "twice", pytest.approx(idf * 4.4 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2)))),
    ]
