"""Queries that tag and analyze review topics using the installed rules."""

from pyspark.sql import DataFrame, SparkSession

from starsift.common.scratch import materialize
from starsift.common.sizing import repartition_if_small
from starsift.operators import charts, pages, topics
from starsift.operators.reviews import clean_reviews, filter_sentiment
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs
from starsift.schemas import NEGATIVE, REVIEW_KEY


def tag_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return topic tags, with one row per review key and topic."""
    inputs = Inputs(spark, folder)
    return topics.tag_topics(inputs.reviews, inputs.rules)


TAG_TOPICS_SQL = f"WITH {sql.MENTIONS} SELECT * FROM tags"


def match_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review with the topics and keywords matched in its own text."""
    inputs = Inputs(spark, folder)
    topic_matches = topics.explain_topics(inputs.reviews, inputs.rules)
    return topic_matches.select(*REVIEW_KEY, "topics", "keywords")


MATCH_TOPICS_SQL = f"""
    WITH {sql.REVIEWS}, {sql.RULES}
    SELECT asin, reviewer_id, list_sort(list_distinct(list(topic))) AS topics,
           list_sort(list_distinct(list(keyword))) AS keywords
    FROM reviews LEFT JOIN rules ON contains(review_text, keyword)
    GROUP BY row_id, asin, reviewer_id"""


def reviews_with_topic(
    spark: SparkSession, folder: str, topic: str = "delivery", sentiment: int = NEGATIVE
) -> DataFrame:
    """Return reviews with the given topic and sentiment across all products."""
    inputs = Inputs(spark, folder)
    tags = topics.tag_topics(inputs.reviews, {topic: inputs.rules.get(topic, [])})
    matches = topics.reviews_with_topic(
        filter_sentiment(inputs.reviews, sentiment), tags, topic
    )
    return matches.select(*REVIEW_KEY, "overall", "summary", "review_text")


REVIEWS_WITH_TOPIC_SQL = f"""
    WITH {sql.MENTIONS}
    SELECT asin, reviewer_id, overall, summary, review_text
    FROM mentions WHERE topic = 'delivery' AND sentiment = 0"""


def topics_with_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Tag archived and feed reviews, then left join the archived review's sentiment to each tag."""
    inputs = Inputs(spark, folder)
    feed_reviews = clean_reviews(inputs.table("review_feed"))
    all_reviews = inputs.reviews.unionByName(feed_reviews, allowMissingColumns=True)
    tags = materialize(topics.tag_topics(all_reviews, inputs.rules))
    return topics.topics_with_sentiment(tags, inputs.reviews)


TOPICS_WITH_SENTIMENT_SQL = f"""
    WITH {sql.MENTIONS}, {sql.MESSAGES}
    SELECT asin, reviewer_id, topic, sentiment
    FROM (FROM tags UNION {sql.tags_sql('messages')}) LEFT JOIN reviews USING (asin, reviewer_id)"""


def topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews by product, topic and sentiment."""
    inputs = Inputs(spark, folder)
    return charts.topic_sentiment(inputs.reviews, inputs.rules)


TOPIC_SENTIMENT_SQL = f"""
    WITH {sql.MENTIONS} SELECT asin, topic, sentiment, count(*) AS n FROM mentions GROUP BY ALL"""


def topic_sentiment_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot review counts per product and topic into positive and negative columns."""
    inputs = Inputs(spark, folder)
    return charts.topic_sentiment_pivot(inputs.reviews, inputs.rules)


TOPIC_SENTIMENT_PIVOT_SQL = f"""
    WITH {sql.MENTIONS}
    SELECT asin, topic, {sql.POSITIVE}, {sql.NEGATIVE} FROM mentions GROUP BY ALL"""


def product_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct topics per product, used as filters on the product page."""
    inputs = Inputs(spark, folder)
    return charts.product_topics(
        topics.tag_rows(repartition_if_small(inputs.reviews), inputs.rules)
    )


PRODUCT_TOPICS_SQL = f"WITH {sql.MENTIONS} SELECT DISTINCT asin, topic FROM tags"


def topic_review_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten positive and top ten negative reviews per product and topic."""
    inputs = Inputs(spark, folder)
    return pages.topic_review_samples(inputs.reviews, inputs.rules)


TOPIC_REVIEW_SAMPLES_SQL = f"""
    WITH {sql.MENTIONS}
    SELECT asin, topic, sentiment,
           row_number() OVER (PARTITION BY asin, topic, sentiment
                              ORDER BY {sql.SAMPLE_ORDER})::INT AS place,
           reviewer_id, overall, review_date
    FROM mentions QUALIFY place <= 10"""


def topic_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the co-occurrence count, negative review count and lift for each topic pair."""
    inputs = Inputs(spark, folder)
    return topics.topic_cooccurrence(inputs.reviews, inputs.rules)


TOPIC_COOCCURRENCE_SQL = f"""
    WITH {sql.MENTIONS},
    sized AS (SELECT *, count(*) OVER (PARTITION BY topic) AS size FROM mentions)
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n, {sql.NEGATIVE},
           n * (SELECT count(*) FROM reviews) / (a.size * b.size) AS lift
    FROM sized AS a JOIN sized AS b USING (row_id, sentiment)
    WHERE a.topic < b.topic GROUP BY a.topic, b.topic, a.size, b.size"""
