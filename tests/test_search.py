import pytest
from pyspark.sql.functions import col

from starsift.common import pruning
from starsift.common.settings import create_local_table
from starsift.functions.text import review_search_text
from starsift.operators import pages, search
from starsift.queries import searching
from starsift.schemas import REVIEW_KEY
from tests.support import (
    as_if_large,
    assert_matches_sql,
    create_input_table,
    make_review,
    create_clean_reviews,
    rows,
    measure_shuffle_bytes,
)

TEXTS = {
    "a": "A waste of money",
    "b": "waste good money",
    "c": "wasted money",
    "d": "Customer service ignored me",
    "e": "",
    "f": None,
}


def test_query_without_lexemes_matches_nothing_but_empty_query_matches_all(
    spark, analyzer
):
    reviews = create_clean_reviews(
        spark,
        make_review("A", "spread", summary="Works well", review_text="fast shipping"),
        make_review("A", "no summary", review_text="works, ships"),
    )
    expected = {
        "ship the WORK": ["spread"],
        "work slow": [],
        "the": [],
        "  ": [],
        "": ["no summary", "spread"],
        None: ["no summary", "spread"],
    }
    for query, reviewer_ids in expected.items():
        matches = search.search_reviews(reviews, query, analyzer)
        assert [
            reviewer_id for (reviewer_id,) in rows(matches, "reviewer_id")
        ] == reviewer_ids, query


def test_substring_prefilter_preserves_irregular_forms(
    spark, analyzer, nothing_is_small
):
    reviews = create_clean_reviews(
        spark, make_review("A", "U", summary="DYING", review_text="Skies, durability")
    )
    assert search.search_reviews(reviews, "died sky durable", analyzer).count() == 1


def test_boolean_conditions(spark, analyzer):
    cases = [
        ({"q": "money waste"}, "abc"),
        ({"any_of": "good ignoring"}, "bd"),
        ({"none_of": "money"}, "de"),
        ({"q": "money", "none_of": "good"}, "ac"),
        ({"prefix": "Cust ign"}, "d"),
        ({"prefix": "g"}, "b"),
        ({"phrase": "waste of money"}, "ab"),
        ({"phrase": "money waste"}, ""),
        ({"phrase": "the customer service is"}, "d"),
        ({"q": "the", "any_of": "good"}, "b"),
        ({"q": "the", "phrase": " "}, ""),
    ]
    search_records = [
        {"search_id": n, **conditions} for n, (conditions, _) in enumerate(cases)
    ]
    texts = create_local_table(spark, TEXTS.items(), "name string, text string")
    matches = search.search_boolean(
        texts,
        ["name"],
        col("text"),
        create_input_table(spark, "review_searches", search_records),
        analyzer,
    )
    assert rows(matches) == [
        (n, name) for n, (_, names) in enumerate(cases) for name in names
    ]


def test_index_lookup_matches_sql_when_lexemes_exceed_pushdown_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(pruning, "MAX_PUSHED_VALUES", 1)
    matches = searching.search_products(spark, awkward.folder)
    assert_matches_sql(matches, searching.SEARCH_PRODUCTS_SQL, awkward.folder)


def test_word_with_embedded_nul_matches_regardless_of_table_size(spark, analyzer):
    reviews = create_local_table(
        spark, [["bat\0tery"], ["battery"], ["bat"]], "text string"
    )
    assert search.search_text(reviews, col("text"), "batteries", analyzer).count() == 2
    with as_if_large(spark):
        assert (
            search.search_text(reviews, col("text"), "batteries", analyzer).count() == 2
        )


def boolean_search(spark, reviews, analyzer):
    searches = create_input_table(
        spark, "review_searches", [{"search_id": 1, "phrase": "w1 w2"}]
    )
    return search.search_boolean(
        reviews, REVIEW_KEY, review_search_text(), searches, analyzer
    )


def saved_searches(spark, reviews, analyzer):
    searches = create_input_table(
        spark, "title_searches", [{"search_id": 1, "q": "w1 w2"}]
    )
    return search.match_searches(reviews, review_search_text(), searches, analyzer)


def page_requests(spark, reviews, analyzer):
    requests = [
        {"request_id": n, "asin": "A", "q": f"w{n} w{n + 1}"} for n in range(100)
    ]
    return pages.filter_reviews(
        create_input_table(spark, "page_requests", requests), reviews, {}, analyzer
    )


@pytest.mark.parametrize("query", [boolean_search, saved_searches, page_requests])
def test_shuffle_size_grows_at_most_linearly_with_text_length(
    spark, analyzer, nothing_is_small, query
):
    def measure_query_shuffle(num_words):
        texts = [
            " ".join(f"w{n * step}" for n in range(num_words)) for step in (1, 2, 3)
        ]
        records = [
            make_review("A", text[-9:], summary="", review_text=text) for text in texts
        ]
        return measure_shuffle_bytes(
            spark, lambda: query(spark, create_clean_reviews(spark, *records), analyzer)
        )

    # 4,400 generated words are about 25,000 characters.
    assert 0 < measure_query_shuffle(4400) <= 4.5 * measure_query_shuffle(1100)
