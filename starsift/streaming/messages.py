"""Cleaning and deduplication of the streaming review feed."""

from pyspark.sql import DataFrame

from starsift.operators.reviews import clean_reviews


def distinct_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``feed_id`` and ``columns`` from the cleaned feed, deduplicated by ``feed_id``.

    No watermark is set because late messages must never be dropped. The state store holds one id
    per message, distributed evenly across executors.
    """
    return clean_reviews(feed).select("feed_id", *columns).dropDuplicates(["feed_id"])
