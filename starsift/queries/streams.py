"""Queries that replay an archived input through a streaming job and return its final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift import serving
from starsift.common.sizing import PARTITIONS_SETTING, estimate_partitions
from starsift.operators.products import product_categories, product_stats
from starsift.operators.reviews import assign_review_ids
from starsift.operators.topics import tag_topics
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs, new_warehouse
from starsift.queries.loading import LOADED_REVIEWS_SQL
from starsift.queries.merging import MERGED_SQL
from starsift.schemas import PRODUCTS, REVIEW_VALUES, REVIEWS, Table
from starsift.sources.replay import replay_feed, replay_lines
from starsift.streaming import alerts, ingest, totals


def stream_load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream review JSON files into the reviews table, processing each line exactly once."""
    warehouse = new_warehouse(spark)
    lines_stream = replay_lines(Inputs(spark, folder).table("review_lines"))
    ingest.stream_load_reviews(lines_stream, warehouse).awaitTermination()
    return warehouse.read(REVIEWS.name).select(*REVIEW_VALUES)


STREAM_LOAD_REVIEWS_SQL = f"""
    WITH {LOADED_REVIEWS_SQL} SELECT {', '.join(REVIEW_VALUES)} FROM reviews"""


def stream_serving_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Keep all four serving tables in sync with the feed and return the enriched reviews."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(
        spark,
        reviews=assign_review_ids(inputs.reviews),
        products=inputs.reviewed_products.select(*PRODUCTS.columns),
        product_categories=product_categories(inputs.reviewed_products),
        review_topics=tag_topics(inputs.reviews, inputs.rules),
        product_totals=product_stats(inputs.reviews),
        catalogue=inputs.products.drop("related"),
        topic_rules=inputs.table("topic_rules"),
    )
    feed_stream = replay_feed(inputs.table("review_feed"))
    ingest.stream_serving_tables(feed_stream, warehouse).awaitTermination()
    return serving.reviews_in_context(warehouse)


# All columns of ``stream_serving_tables`` except ``id``, which depends on arrival order.
REVIEWS_IN_CONTEXT_SQL = f"""
    WITH {MERGED_SQL}, {sql.RULES}
    SELECT asin, reviewer_id, feed_id, sentiment, coalesce(topics, []) AS topics,
           review_count, sum_overall, coalesce(roots, []) AS categories
    FROM merged
    LEFT JOIN (SELECT asin, reviewer_id, list(topic ORDER BY topic) AS topics
               FROM ({sql.tags_sql('merged')}) GROUP BY ALL) USING (asin, reviewer_id)
    LEFT JOIN (SELECT asin, count(*) AS review_count, sum(overall) AS sum_overall
               FROM merged SEMI JOIN raw_products USING (asin) GROUP BY asin) USING (asin)
    LEFT JOIN (SELECT asin, list(DISTINCT category ORDER BY category) AS roots
               FROM (SELECT asin, {sql.ROOT_CATEGORIES} FROM raw_products) GROUP BY asin) USING (asin)"""


def stream_tag_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each incoming review using the rule version in effect when it was received."""
    inputs = Inputs(spark, folder)
    edits = inputs.table("rule_edits")
    return _replay(
        inputs, ingest.FEED_TOPICS, ingest.stream_tag_topics, inputs.rules, edits
    )


STREAM_TAG_TOPICS_SQL = f"""
    WITH {sql.MESSAGES}, {sql.RULES}, {sql.EDITS},
    versioned AS (
        SELECT *, (SELECT edit_id FROM edits WHERE is_valid AND saved_at <= received_at
                   ORDER BY saved_at DESC, edit_id DESC LIMIT 1) AS edit_id
        FROM messages)
    SELECT DISTINCT feed_id, topic, asin, reviewer_id, m.edit_id
    FROM versioned AS m JOIN (FROM edited_rules UNION ALL BY NAME FROM rules) AS r
      ON m.edit_id IS NOT DISTINCT FROM r.edit_id AND contains(review_text, keyword)"""


def stream_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Match each incoming review against all saved searches and emit one alert per match."""
    inputs = Inputs(spark, folder)
    searches = inputs.table("review_searches")
    analyzer = inputs.analyzer
    return _replay(
        inputs, ingest.SEARCH_ALERTS, ingest.stream_search_alerts, searches, analyzer
    )


STREAM_SEARCH_ALERTS_SQL = f"""
    WITH {sql.MESSAGES},
    found AS ({sql.lexemes_sql('messages', 'feed_id, asin, reviewer_id', sql.SEARCH_TEXT)}),
    terms AS ({sql.lexemes_sql('review_searches', 'search_id', 'q')})
    {sql.match_all_terms_sql('found', 'feed_id, asin, reviewer_id')}"""


def stream_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running totals of the messages received for each product in the catalogue."""
    inputs = Inputs(spark, folder)
    return _replay(
        inputs, totals.FEED_TOTALS, totals.stream_product_totals, inputs.products
    )


STREAM_PRODUCT_TOTALS_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT asin, count(*) AS messages, sum(overall) AS sum_overall, avg(overall) AS avg_overall,
           max(received_at) AS last_received
    FROM messages SEMI JOIN raw_products USING (asin) GROUP BY asin"""


def stream_monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly sentiment counts per product, including reviews that arrive years late."""
    return _replay(
        Inputs(spark, folder), totals.FEED_MONTHS, totals.stream_monthly_sentiment
    )


STREAM_MONTHLY_SENTIMENT_SQL = f"""
    WITH {sql.MESSAGES} SELECT asin, t, sentiment, count(*) AS n FROM messages GROUP BY ALL"""


def stream_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain sentiment counts per product and topic, retracting an edited review's old counts."""
    inputs = Inputs(spark, folder)
    return _replay(
        inputs, totals.FEED_TOPIC_SENTIMENT, totals.stream_topic_sentiment, inputs.rules
    )


STREAM_TOPIC_SENTIMENT_SQL = f"""
    WITH {sql.MESSAGES}, {sql.RULES}
    SELECT asin, topic, {sql.POSITIVE}, {sql.NEGATIVE}
    FROM winners JOIN ({sql.tags_sql('winners')}) USING (asin, reviewer_id) GROUP BY ALL"""


def stream_negative_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Alert when most of a product's reviews in a seven-day sliding window are negative."""
    return _replay(
        Inputs(spark, folder), alerts.NEGATIVE_SPIKES, alerts.stream_negative_spikes
    )


STREAM_NEGATIVE_SPIKES_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT asin, received_at::DATE - days_back::INT AS window_start, count(*) AS messages,
           {sql.NEGATIVE}
    FROM (SELECT *, unnest(range(7)) AS days_back FROM messages)
    GROUP BY asin, window_start HAVING negative >= 3 AND 2 * negative > count(*)"""


def stream_reviewer_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag reviewers who post many reviews within one session window."""
    return _replay(
        Inputs(spark, folder), alerts.REVIEWER_BURSTS, alerts.stream_reviewer_bursts
    )


STREAM_REVIEWER_BURSTS_SQL = f"""
    WITH {sql.MESSAGES},
    paused AS (
        SELECT *, received_at - lag(received_at) OVER (
                      PARTITION BY reviewer_id ORDER BY received_at) > INTERVAL 30 MINUTE AS is_new
        FROM messages),
    numbered AS (
        SELECT *, count(*) FILTER (is_new) OVER (
                      PARTITION BY reviewer_id ORDER BY received_at) AS sitting
        FROM paused)
    SELECT reviewer_id, min(received_at) AS started_at, max(received_at) AS ended_at,
           count(*) AS messages, count(DISTINCT asin) AS products, {sql.NEGATIVE}
    FROM numbered GROUP BY reviewer_id, sitting HAVING count(*) >= 3"""


def _replay(
    inputs: Inputs, table: Table, start: Callable[..., StreamingQuery], *args: object
) -> DataFrame:
    """Replay the full feed through ``start(feed_stream, warehouse, *args)`` and read ``table``."""
    spark = inputs.spark
    feed = inputs.table("review_feed")
    feed_stream = replay_feed(feed)
    warehouse = new_warehouse(spark)
    # A streaming query's state partition count is fixed by this setting at startup.
    original_partitions = spark.conf.get(PARTITIONS_SETTING)
    spark.conf.set(PARTITIONS_SETTING, estimate_partitions(feed))
    try:
        query = start(feed_stream, warehouse, *args)
    finally:
        spark.conf.set(PARTITIONS_SETTING, original_partitions)
    query.awaitTermination()
    return warehouse.read(table.name)
