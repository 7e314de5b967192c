"""Queries that produce the data for product pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift import serving
from starsift.common.scratch import new_scratch_path
from starsift.operators import pages, reviews
from starsift.operators.products import only_product, product_headers
from starsift.operators.topics import tag_topics
from starsift.plans.export import export_charts
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs, new_warehouse
from starsift.schemas import NEGATIVE, POSITIVE, PRODUCTS, REVIEW_KEY


def product_report(
    spark: SparkSession,
    folder: str,
    asin: str | None = None,
    q: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Store the serving tables and build page data for ``asin`` or for all reviewed products."""
    inputs = Inputs(spark, folder)
    selected_reviews = only_product(inputs.reviews, asin).drop("reviewer_name")
    warehouse = new_warehouse(
        spark,
        products=only_product(inputs.reviewed_products, asin).select(*PRODUCTS.columns),
        reviews=(
            selected_reviews if q else selected_reviews.drop("summary", "review_text")
        ),
        review_topics=tag_topics(selected_reviews, inputs.rules),
    )
    return serving.product_report(warehouse, inputs.analyzer, asin, q, topic)


_SAMPLES_SQL = f"""
    samples AS (
        SELECT asin, sentiment,
               row_number() OVER (PARTITION BY asin, sentiment
                                  ORDER BY {sql.SAMPLE_ORDER})::INT AS place,
               reviewer_id, overall, review_date
        FROM reviews QUALIFY place <= 10)"""

_CHARTS_SQL = """
    by_topic AS (SELECT asin, topic, sentiment, count(*) AS n FROM mentions GROUP BY ALL),
    by_month AS (SELECT asin, month_start, t, sentiment, count(*) AS n FROM reviews GROUP BY ALL)"""

PRODUCT_REPORT_SQL = f"""
    WITH {sql.MENTIONS}, {sql.PRODUCTS}, {_SAMPLES_SQL}, {_CHARTS_SQL}
    SELECT asin, title, review_count, coalesce(best, []) AS best, coalesce(worst, []) AS worst,
           coalesce(topics, []) AS topics, coalesce(topic_counts, []) AS topic_counts, month_counts
    FROM products
    JOIN (SELECT asin, list(reviewer_id ORDER BY place) FILTER (sentiment = 1) AS best,
                 list(reviewer_id ORDER BY place) FILTER (sentiment = 0) AS worst
          FROM samples GROUP BY asin) USING (asin)
    JOIN (SELECT asin, list(struct_pack(t, sentiment, n)
                            ORDER BY month_start NULLS LAST, sentiment) AS month_counts
          FROM by_month GROUP BY asin) USING (asin)
    LEFT JOIN (SELECT asin, list(DISTINCT topic ORDER BY topic) AS topics,
                      list(struct_pack(topic, sentiment, n)
                           ORDER BY topic, sentiment) AS topic_counts
               FROM by_topic GROUP BY asin) USING (asin)"""


def series_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export each product's topic and monthly chart series as JSON and read the export back."""
    inputs = Inputs(spark, folder)
    return export_charts(
        inputs.reviews, inputs.rules, new_scratch_path(spark, "charts")
    )


SERIES_JSON_SQL = f"""
    WITH {sql.MENTIONS}, {_CHARTS_SQL}
    SELECT asin, coalesce(to_json(topic_rows)::VARCHAR, '[]') AS topic_json,
           to_json(month_rows)::VARCHAR AS month_json
    FROM (SELECT asin, list(json_array(sentiment, t, n)
                            ORDER BY month_start NULLS LAST, sentiment) AS month_rows
          FROM by_month GROUP BY asin)
    LEFT JOIN (SELECT asin, list(json_array(topic, sentiment, n)
                                 ORDER BY topic, sentiment) AS topic_rows
               FROM by_topic GROUP BY asin) USING (asin)"""


def get_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product header for each page request."""
    inputs = Inputs(spark, folder)
    return product_headers(inputs.table("page_requests"), inputs.reviewed_products)


GET_PRODUCT_SQL = f"""
    WITH {sql.REVIEWS}, {sql.PRODUCTS}
    SELECT request_id, asin, row_id IS NOT NULL AS is_found, title, img_url,
           if(is_found, {sql.PRICE_LABEL}, NULL) AS price_label, sum_overall
    FROM (SELECT request_id, rtrim(asin, ' ') AS asin FROM page_requests)
    LEFT JOIN products USING (asin)"""


def filter_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reviews matching each page request's product, search terms and topic."""
    inputs = Inputs(spark, folder)
    matches = pages.filter_reviews(
        inputs.table("page_requests"), inputs.reviews, inputs.rules, inputs.analyzer
    )
    return matches.select("request_id", "reviewer_id", "overall")


_PASSING_SQL = f"""{sql.MENTIONS},
    held AS (
        SELECT row_id, list(lexeme) AS lexemes
        FROM ({sql.lexemes_sql('reviews', 'row_id', sql.SEARCH_TEXT)}) GROUP BY row_id),
    asked AS (
        SELECT request_id, list(lexeme) AS terms
        FROM ({sql.lexemes_sql('page_requests', 'request_id', 'q')}) GROUP BY request_id),
    passed AS (
        SELECT request_id, reviews.*
        FROM page_requests AS p JOIN reviews ON reviews.asin = rtrim(p.asin, ' ')
        LEFT JOIN asked USING (request_id) LEFT JOIN held USING (row_id)
        LEFT JOIN (SELECT row_id, list(topic) AS topics FROM mentions GROUP BY ALL) USING (row_id)
        WHERE (coalesce(q, '') = '' OR list_has_all(lexemes, terms))
          AND (coalesce(topic, '') = '' OR list_contains(topics, topic)))"""

FILTER_REVIEWS_SQL = (
    f"WITH {_PASSING_SQL} SELECT request_id, reviewer_id, overall FROM passed"
)


def answer_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best and ten worst reviews matching each page request's terms and topic."""
    inputs = Inputs(spark, folder)
    return pages.answer_page_requests(
        inputs.table("page_requests"), inputs.reviews, inputs.rules, inputs.analyzer
    )


ANSWER_PAGE_REQUESTS_SQL = f"""
    WITH {_PASSING_SQL}
    SELECT request_id, sentiment,
           row_number() OVER (PARTITION BY request_id, sentiment
                              ORDER BY {sql.SAMPLE_ORDER})::INT AS place,
           reviewer_id, overall, review_date
    FROM passed QUALIFY place <= 10"""


def positive_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-rated positive reviews for each product."""
    return _top_reviews(Inputs(spark, folder), POSITIVE)


POSITIVE_REVIEWS_SQL = f"""
    WITH {sql.REVIEWS}, {_SAMPLES_SQL}
    SELECT asin, place, reviewer_id, overall, review_date FROM samples WHERE sentiment = 1"""


def negative_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten lowest-rated negative reviews for each product."""
    return _top_reviews(Inputs(spark, folder), NEGATIVE)


NEGATIVE_REVIEWS_SQL = f"""
    WITH {sql.REVIEWS}, {_SAMPLES_SQL}
    SELECT asin, place, reviewer_id, overall, review_date FROM samples WHERE sentiment = 0"""


def reviews_by_rating(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Return the highest-rated and lowest-rated reviews across all products."""
    ratings = Inputs(spark, folder).reviews.select(*REVIEW_KEY, "overall")

    def top_n(direction: str, descending: bool) -> DataFrame:
        ranked = reviews.reviews_by_rating(ratings, descending=descending, limit=limit)
        return ranked.select(
            lit(direction).alias("direction"), "place", *ratings.columns
        )

    return top_n("highest", descending=True).unionByName(
        top_n("lowest", descending=False)
    )


REVIEWS_BY_RATING_SQL = f"""
    WITH {sql.REVIEWS}
    SELECT direction,
           row_number() OVER (PARTITION BY direction
                              ORDER BY sign * overall NULLS LAST, asin, reviewer_id)::INT AS place,
           asin, reviewer_id, overall
    FROM (SELECT *, unnest(['highest', 'lowest']) AS direction, unnest([-1, 1]) AS sign
          FROM reviews)
    QUALIFY place <= 100"""


def review_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Format each review for display with star counts, a date and a text preview."""
    return reviews.review_cards(Inputs(spark, folder).reviews)


REVIEW_CARDS_SQL = f"""
    WITH {sql.REVIEWS}
    SELECT asin, reviewer_id, if(overall < 0, 0, floor(overall))::INT AS filled_stars,
           if(overall > 5, 0, floor(5 - overall))::INT AS empty_stars, summary, review_date,
           review_text[:250] AS head, review_text[251:] AS rest,
           length(review_text) >= 250 AS truncated
    FROM reviews"""


def _top_reviews(inputs: Inputs, sentiment: int) -> DataFrame:
    ranked = reviews.best_and_worst(reviews.filter_sentiment(inputs.reviews, sentiment))
    return ranked.select("asin", "place", "reviewer_id", "overall", "review_date")
