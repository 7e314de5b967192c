"""Check that query plans scale: pruned scans, few shuffles and no repeated expensive expressions."""

import re

from starsift.functions.text import review_search_text
from starsift.operators import charts, index, search, topics
from starsift.operators.products import only_product, product_stats
from starsift.operators.reviews import drop_undated
from starsift.schemas import REVIEW_KEY
from tests.support import get_executed_plan, settings


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"parquet \[(.*?)\]", plan)
    ]


def test_tagging_evaluates_each_keyword_once_without_python_udfs_or_shuffle(sample):
    rules = {"price": ["price", "cheap"], "odor": ["smell"]}
    plan = get_executed_plan(topics.tag_rows(sample.reviews, rules))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("ByteArrayMethods.contains") == 3
    assert get_scanned_columns(plan) == [{"asin", "reviewer_id", "review_text"}]


def test_topic_sentiment_uses_single_scan_and_no_join(sample):
    plan = get_executed_plan(
        charts.topic_sentiment(sample.reviews, {"price": ["price"]})
    )
    assert get_scanned_columns(plan) == [
        {"asin", "reviewer_id", "review_text", "overall"}
    ]
    assert plan.count("ByteArrayMethods.contains") == 1
    assert "Join" not in plan and "ObjectHashAggregate" not in plan


def test_filters_do_not_recompute_topics_or_dates(sample):
    tagged_reviews = drop_undated(
        topics.with_topics(sample.reviews, {"price": ["price"]})
    )
    filters = re.findall(
        "- Filter .*", get_executed_plan(tagged_reviews.filter("size(topics) = 0"))
    )
    assert filters and not any(
        "contains" in node or "regexp" in node for node in filters
    )


def test_product_stats_prunes_text_columns(sample):
    assert get_scanned_columns(get_executed_plan(product_stats(sample.reviews))) == [
        {*REVIEW_KEY, "overall"}
    ]


def test_product_filter_is_pushed_down_to_scan(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            charts.monthly_sentiment(only_product(sample.reviews, "A1  "))
        )
    assert "EqualTo(asin,A1)" in plan


def test_searches_analyze_reviews_once_without_shuffling_them(sample):
    searches = sample.table("review_searches")
    text = review_search_text()
    for result in (
        search.search_reviews(sample.reviews, "batteries died", sample.analyzer),
        search.match_searches(sample.reviews, text, searches, sample.analyzer),
        search.search_boolean(
            sample.reviews, REVIEW_KEY, text, searches, sample.analyzer
        ),
    ):
        plan = get_executed_plan(result)
        assert plan.count("ArrowEvalPython [analyze(concat") == 1
        assert not re.search(r"hashpartitioning\((?!search_id)", plan)


def test_index_lookup_pushes_lexeme_filter_down_to_parquet(spark, sample, warehouse):
    warehouse.replace(
        "index", index.build_title_index(sample.products, sample.analyzer)
    )
    searches = sample.table("title_searches")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        hits = search.search_index(
            warehouse.read("index"), ["asin"], searches, sample.analyzer
        )
        plan = get_executed_plan(hits)
    assert "In(lexeme" in plan
    assert {"lexeme", "asin"} in get_scanned_columns(plan)
