"""Build product page reports and select the reviews for each page request.

A request specifies an ``asin`` and may filter its reviews by a search query ``q`` and a ``topic``.
Null or empty means no filter; a ``q`` of only spaces or stop words matches nothing.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    nvl,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from starsift.common.concurrent import run_concurrently
from starsift.common.costly import explode_once
from starsift.common.pruning import push_down_filter
from starsift.common.scratch import materialize
from starsift.common.sizing import is_small
from starsift.common.skew import many_to_many_join, skew_join
from starsift.functions.cleaning import trim_key
from starsift.functions.text import Analyzer, review_search_text
from starsift.operators.charts import chart_series
from starsift.operators.reviews import SAMPLE_SIZE, best_and_worst, review_cards
from starsift.operators.search import search_reviews
from starsift.operators.topics import Tagging, reviews_with_topic, with_topics
from starsift.schemas import NEGATIVE, POSITIVE

# Sentinel token added to every review so that unfiltered requests match it.
_MATCH_ALL_TOKEN = ""

_JOIN_KEYS = ("asin", "token")
_DISPLAY_COLUMNS = ("reviewer_id", "overall", "review_date")


def apply_review_filters(
    reviews: DataFrame,
    tags: DataFrame,
    query: str | None,
    topic: str | None,
    analyzer: Analyzer,
) -> DataFrame:
    """Filter reviews by a single ``query`` and ``topic``."""
    matches = search_reviews(reviews, query, analyzer)
    return reviews_with_topic(matches, tags, topic) if topic else matches


def page_reviews(reviews: DataFrame, limit: int = SAMPLE_SIZE) -> DataFrame:
    """Return cards for each product's best and worst reviews, with ``sentiment`` and ``place``."""
    return review_cards(best_and_worst(reviews, limit=limit), "sentiment", "place")


def product_report(
    products: DataFrame,
    reviews: DataFrame,
    tags: DataFrame,
    filtered_reviews: DataFrame,
) -> DataFrame:
    """Build one nested row of page data for each enriched product.

    ``best`` and ``worst`` list reviewer ids selected from ``filtered_reviews``. The topics and both
    count series cover all ``reviews``.
    """

    def collect_reviewers(sentiment: int) -> Column:
        entry = when(col("sentiment") == sentiment, struct("place", "reviewer_id"))
        return sort_array(collect_list(entry))["reviewer_id"]

    samples = (
        best_and_worst(filtered_reviews)
        .groupBy("asin")
        .agg(
            collect_reviewers(POSITIVE).alias("best"),
            collect_reviewers(NEGATIVE).alias("worst"),
        )
    )
    sections = (
        chart_series(reviews, tags)
        .withColumn("topics", array_distinct("topic_counts.topic"))
        .join(samples, "asin", "left")
    )
    headers = products.select("asin", "title", "review_count")
    array_columns = ("best", "worst", "topics", "topic_counts", "month_counts")
    return skew_join(headers, sections, ["asin"], "left").select(
        *headers.columns,
        *[coalesce(name, array()).alias(name) for name in array_columns]
    )


def topic_review_samples(
    reviews: DataFrame, tagging: Tagging, limit: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the best and worst reviews for each product and topic."""
    mentions = explode_once(with_topics(reviews, tagging), col("topics"), "topic")
    samples = best_and_worst(mentions, ["asin", "topic"], limit)
    return samples.select("asin", "topic", "sentiment", "place", *_DISPLAY_COLUMNS)


def filter_reviews(
    requests: DataFrame, reviews: DataFrame, tagging: Tagging, analyzer: Analyzer
) -> DataFrame:
    """Return each ``request_id`` with every review of its product that matches its filters."""
    filters = _request_filters(requests, analyzer)
    matches = materialize(
        _match_reviews_to_filters(filters, reviews, tagging, analyzer)
    )
    results = many_to_many_join(
        filters.select("request_id", "filter"), matches, ["filter"]
    )
    return results.select("request_id", *_DISPLAY_COLUMNS, "sentiment")


def answer_page_requests(
    requests: DataFrame,
    reviews: DataFrame,
    tagging: Tagging,
    analyzer: Analyzer,
    limit: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return each request's best and worst matching reviews, evaluating identical requests once."""
    filters = _request_filters(requests, analyzer)
    samples = best_and_worst(
        _match_reviews_to_filters(filters, reviews, tagging, analyzer),
        ["filter"],
        limit,
    )
    results = skew_join(filters.select("request_id", "filter"), samples, ["filter"])
    return results.select("request_id", "sentiment", "place", *_DISPLAY_COLUMNS)


def _request_filters(requests: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Parse requests into the ``tokens`` a review must have, dropping those that cannot match.

    Identical requests share the same ``filter``, a hash of the product id and tokens.
    """
    topic = when(col("topic") != "", _topic_token(col("topic")))
    conditions = array_compact(array_append("terms", topic))
    tokens = when(size(conditions) > 0, conditions).otherwise(
        array(lit(_MATCH_ALL_TOKEN))
    )
    filter_hash = unhex(sha2(to_json(struct("asin", "tokens")), 224)).alias("filter")
    terms = sort_array(array_distinct(analyzer.lexemes("q")))
    return materialize(
        requests.fillna("", ["q", "topic"])
        .withColumns({"asin": trim_key("asin"), "terms": terms})
        .filter((col("q") == "") | (size("terms") > 0))
        .withColumn("tokens", tokens)
        .select(
            "request_id",
            "asin",
            "tokens",
            filter_hash,
            (col("q") != "").alias("has_words"),
        )
    )


def _topic_token(topic: Column) -> Column:
    """Build a topic token, prefixed so that it cannot collide with a lexeme."""
    return concat(lit("#"), topic)


def _match_reviews_to_filters(
    asked: DataFrame, reviews: DataFrame, tagging: Tagging, analyzer: Analyzer
) -> DataFrame:
    """Return each ``filter`` with the reviews that contain all of its tokens.

    Narrow rows are joined on product and token. Single-token filters skip the count aggregation.
    """
    num_tokens = size("tokens").alias("needed")
    token = explode("tokens").alias("token")
    conditions, postings = run_concurrently(
        asked.sparkSession,
        partial(
            materialize, asked.select("filter", "asin", num_tokens, token).distinct()
        ),
        partial(_review_tokens, asked, reviews, tagging, analyzer),
    )
    filter_keys = conditions.select(*_JOIN_KEYS).distinct()
    postings = materialize(
        skew_join(postings, filter_keys, _JOIN_KEYS, "left_semi", costly=True)
    )

    columns = ["filter", *_DISPLAY_COLUMNS, "sentiment"]
    single_token_matches = many_to_many_join(
        postings, conditions.filter("needed = 1"), _JOIN_KEYS
    )
    hits = many_to_many_join(postings, conditions.filter("needed > 1"), _JOIN_KEYS)
    multi_token_matches = (
        hits.groupBy(*columns, "row", "needed").count().filter("count = needed")
    )
    return single_token_matches.select(columns).union(
        multi_token_matches.select(columns)
    )


def _review_tokens(
    asked: DataFrame, reviews: DataFrame, tagging: Tagging, analyzer: Analyzer
) -> DataFrame:
    """Return one narrow row per review and ``token``.

    If ``asked`` is small, review text is tokenised only for products with a search query.
    """
    if is_small(asked):
        # Pruning unrequested products early is only worthwhile if it requires no shuffle.
        products = asked.groupBy("asin").agg(bool_or("has_words").alias("is_searched"))
        reviews = push_down_filter(reviews, "asin", asked).join(
            broadcast(products), "asin"
        )
    else:
        reviews = reviews.withColumn("is_searched", lit(True))

    text = nvl(when(col("is_searched"), review_search_text()), lit(""))
    derived_columns = {
        "row": monotonically_increasing_id(),
        "lexemes": analyzer.lexemes(text),
    }
    topic_tokens = array_append(transform("topics", _topic_token), _MATCH_ALL_TOKEN)
    token = explode(array_union("lexemes", topic_tokens)).alias("token")
    docs = with_topics(reviews, tagging).withColumns(derived_columns)
    return docs.select("asin", "row", *_DISPLAY_COLUMNS, "sentiment", token)
