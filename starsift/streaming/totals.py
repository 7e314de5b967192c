"""Streaming per-product aggregates. Each micro-batch upserts only the rows it changed.

Spark's streaming aggregations partially aggregate before the shuffle and keep one state row per
group, so a hot product key does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode
from pyspark.sql.streaming import StreamingQuery

from starsift.common.scratch import materialize
from starsift.functions.display import format_month
from starsift.functions.keywords import Rules, match_topics
from starsift.operators.feed import rows_replaced_by, winning_messages
from starsift.operators.reviews import clean_reviews, sentiment_counts, sentiment_sums
from starsift.schemas import REVIEW_KEY, Table
from starsift.sources.warehouse import Staged, Warehouse
from starsift.streaming.messages import distinct_messages
from starsift.streaming.sink import start_stream

FEED_TOTALS = Table(
    "feed_totals",
    ("asin",),
    {
        "asin": "string",
        "messages": "bigint",
        "sum_overall": "double",
        "avg_overall": "double",
        "last_received": "timestamp_ntz",
    },
)

FEED_MONTHS = Table(
    "feed_monthly_sentiment",
    ("asin", "t", "sentiment"),
    {"asin": "string", "t": "string", "sentiment": "int", "n": "bigint"},
)

FEED_TOPIC_SENTIMENT = Table(
    "feed_topic_sentiment",
    ("asin", "topic"),
    {"asin": "string", "topic": "string", "positive": "bigint", "negative": "bigint"},
)

# The latest message for each review, stored so its topic counts can be retracted after an edit.
COUNTED_MESSAGES = Table(
    "counted_messages",
    REVIEW_KEY,
    {
        "asin": "string",
        "reviewer_id": "string",
        "received_at": "timestamp_ntz",
        "feed_id": "bigint",
        "sentiment": "int",
        "topics": "array<string>",
    },
)


def stream_product_totals(
    feed: DataFrame, warehouse: Warehouse, products: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain running message totals, including edits, for each product in the catalogue."""
    totals = (
        distinct_messages(feed, "asin", "overall", "received_at")
        .groupBy("asin")
        .agg(
            count("*").alias("messages"),
            F.sum("overall").alias("sum_overall"),
            avg("overall").alias("avg_overall"),
            F.max("received_at").alias("last_received"),
        )
    )
    product_keys = products.select("asin").distinct()

    def stage_batch(batch_df: DataFrame) -> list[Staged]:
        matched_df = materialize(batch_df).join(product_keys, "asin", "left_semi")
        return [warehouse.stage_changes(FEED_TOTALS.name, matched_df, FEED_TOTALS.key)]

    return start_stream(totals, warehouse, [FEED_TOTALS], stage_batch, every)


def stream_monthly_sentiment(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count messages by product, sentiment and ``review_date`` month, with no late-data cutoff."""
    counts = (
        distinct_messages(feed, "asin", "review_date", "sentiment")
        .groupBy("asin", format_month("review_date").alias("t"), "sentiment")
        .agg(count("*").alias("n"))
    )

    def stage_batch(batch_df: DataFrame) -> list[Staged]:
        return [warehouse.stage_changes(FEED_MONTHS.name, batch_df, FEED_MONTHS.key)]

    return start_stream(counts, warehouse, [FEED_MONTHS], stage_batch, every)


def stream_topic_sentiment(
    feed: DataFrame, warehouse: Warehouse, rules: Rules, every: str | None = None
) -> StreamingQuery:
    """Maintain sentiment counts by product and topic. An edit retracts the review's old counts."""
    group_key = list(FEED_TOPIC_SENTIMENT.key)

    def stage_batch(batch_df: DataFrame) -> list[Staged]:
        counted_df = warehouse.read(COUNTED_MESSAGES.name)
        staged_messages = warehouse.stage_changes(
            COUNTED_MESSAGES.name, winning_messages(batch_df, counted_df), REVIEW_KEY
        )
        latest_df = warehouse.read_staged(staged_messages)
        retractions = _signed_topic_counts(
            rows_replaced_by(latest_df, counted_df), sign=-1
        )
        deltas = _signed_topic_counts(latest_df, sign=1).unionByName(retractions)
        old_counts = warehouse.read(FEED_TOPIC_SENTIMENT.name).join(
            deltas, group_key, "left_semi"
        )
        new_counts = (
            old_counts.unionByName(deltas).groupBy(*group_key).agg(*sentiment_sums())
        )
        is_empty = col("positive") + col("negative") == 0
        staged_counts = warehouse.stage_changes(
            FEED_TOPIC_SENTIMENT.name, new_counts, group_key, is_empty
        )
        return [staged_counts, staged_messages]

    tagged_df = clean_reviews(feed).withColumn(
        "topics", match_topics(col("review_text"), rules)
    )
    tables = [FEED_TOPIC_SENTIMENT, COUNTED_MESSAGES]
    messages = tagged_df.select(*COUNTED_MESSAGES.columns)
    return start_stream(messages, warehouse, tables, stage_batch, every)


def _signed_topic_counts(messages: DataFrame, sign: int) -> DataFrame:
    mentions = messages.withColumn("topic", explode("topics"))
    counts = mentions.groupBy("asin", "topic").agg(*sentiment_counts())
    return counts.withColumns(
        {column: col(column) * sign for column in ("positive", "negative")}
    )
