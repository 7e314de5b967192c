import pytest

from starsift.common.settings import create_local_table
from starsift.operators import charts, topics
from starsift.queries import rules as rule_queries
from starsift.schemas import REVIEW_TOPICS
from tests.support import assert_matches_sql, make_review, create_clean_reviews, rows

RULES = {"price": ["price"], "odor": ["smell"]}


@pytest.fixture
def reviews(spark):
    return create_clean_reviews(
        spark,
        make_review("A", "twice", 5.0, review_text="fair price"),
        make_review("A", "twice", None, review_text="a smell"),
        make_review("A", "twice", 1.0, review_text=None),
        make_review("A", "once", 4.0, review_text="priceless", summary="smell"),
        make_review("B", "twice", 2.0, review_text="Price"),
    )


@pytest.fixture(params=["rules", "stored tags"])
def tagging(request, reviews):
    return RULES if request.param == "rules" else topics.tag_topics(reviews, RULES)


def test_rows_with_duplicate_keys_share_topics(reviews, tagging):
    assert rows(
        topics.with_topics(reviews, tagging), "asin", "reviewer_id", "topics"
    ) == [
        ("A", "once", ["price"]),
        *[("A", "twice", ["odor", "price"])] * 3,
        ("B", "twice", []),
    ]


def test_sentiment_pivot_counts_each_row_by_its_own_rating(reviews, tagging):
    pivot_df = charts.topic_sentiment_pivot(reviews, tagging)
    assert rows(pivot_df) == [("A", "odor", 1, 2), ("A", "price", 2, 2)]


def test_orphan_tag_has_null_sentiment_and_is_excluded_from_pivot_counts(
    spark, reviews
):
    tags_df = create_local_table(
        spark, [("A", "once", "price"), ("A", "gone", "price")], REVIEW_TOPICS.ddl
    )
    counts_df = charts.topic_sentiment(reviews, tags_df)
    assert rows(counts_df) == [("A", "price", None, 1), ("A", "price", 1, 1)]
    assert rows(charts.topic_sentiment_pivot(reviews, tags_df)) == [
        ("A", "price", 1, 0)
    ]


@pytest.mark.parametrize("size", [0, 63, 64, 200])
def test_merges_topics_across_duplicate_keys_for_any_topic_count(spark, size):
    rules = {f"t{n:03d}": [f"<{n}>"] for n in range(size)}
    texts = ["".join(f"<{n}>" for n in range(start, size, 3)) for start in (0, 2)]
    reviews_df = create_clean_reviews(
        spark, *[make_review("A", "U", review_text=text) for text in texts]
    )
    expected = [f"t{n:03d}" for n in range(size) if n % 3 != 1]
    assert rows(topics.with_topics(reviews_df, rules), "topics") == [(expected,)] * 2


def test_long_keyword_lists_are_counted_in_several_scans(spark, awkward, monkeypatch):
    monkeypatch.setattr(topics, "KEYWORDS_PER_SCAN", 30)
    counts_df = rule_queries.keyword_hit_counts(spark, awkward.folder)
    assert (
        assert_matches_sql(
            counts_df, rule_queries.KEYWORD_HIT_COUNTS_SQL, awkward.folder
        )
        > 60
    )
