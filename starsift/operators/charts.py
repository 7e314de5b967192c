"""Aggregate product page chart data for all products: sentiment by topic and by month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    trunc,
    year,
)

from starsift.common.costly import explode_once
from starsift.functions.display import to_json_rows, format_month
from starsift.operators.reviews import sentiment_counts, sentiment_sums
from starsift.operators.topics import Tagging, aggregate_topics_by_key
from starsift.schemas import NEGATIVE, POSITIVE


def topic_sentiment_pivot(reviews: DataFrame, tagging: Tagging) -> DataFrame:
    """Count ``positive`` and ``negative`` reviews per ``asin`` and ``topic``."""
    return _topic_counts(reviews, tagging).drop("unserved")


def topic_sentiment(reviews: DataFrame, tagging: Tagging) -> DataFrame:
    """Return the review count ``n`` per ``asin``, ``topic`` and ``sentiment``.

    Stored tags with no matching review are counted under a null sentiment.
    """
    sentiment_by_column = {"positive": POSITIVE, "negative": NEGATIVE, "unserved": None}
    count_structs = [
        struct(lit(sentiment).cast("int").alias("sentiment"), col(column).alias("n"))
        for column, sentiment in sentiment_by_column.items()
    ]
    counts = _topic_counts(reviews, tagging)
    return counts.select("asin", "topic", inline(array(*count_structs))).filter("n > 0")


def product_topics(tags: DataFrame) -> DataFrame:
    """Return the distinct topics per product, used as filters on the product page."""
    return tags.select("asin", "topic").distinct()


def monthly_sentiment(reviews: DataFrame) -> DataFrame:
    """Return the review count ``n`` per ``asin``, month ``t`` and ``sentiment``.

    Undated reviews are grouped under a null month. Months without reviews are omitted.
    """
    grouped = reviews.groupBy(
        "asin", trunc("review_date", "month").alias("month"), "sentiment"
    )
    return grouped.agg(count("*").alias("n")).select(
        "asin",
        format_month("month").alias("t"),
        "sentiment",
        year("month").alias("review_year"),
        F.month("month").alias("review_month"),
        "n",
    )


def monthly_sentiment_pivot(reviews: DataFrame) -> DataFrame:
    """Count ``positive`` and ``negative`` reviews per ``asin`` and month ``t``.

    ``place`` numbers each product's months chronologically, with the null month last.
    """
    month = trunc("review_date", "month").alias("month")
    counts = reviews.groupBy("asin", month).agg(*sentiment_counts())
    rank = row_number().over(
        Window.partitionBy("asin").orderBy(asc_nulls_last("month"))
    )
    return counts.select(
        "asin",
        rank.alias("place"),
        format_month("month").alias("t"),
        "positive",
        "negative",
    )


def chart_series(reviews: DataFrame, tagging: Tagging) -> DataFrame:
    """Return a row per reviewed product, with ``topic_counts`` and ``month_counts`` in chart order.

    The arrays hold aggregates, so their size is bounded by the number of topics and months,
    regardless of review volume.
    """
    topic_series = sort_array(collect_list(struct("topic", "sentiment", "n")))
    by_topic = (
        topic_sentiment(reviews, tagging)
        .groupBy("asin")
        .agg(topic_series.alias("topics"))
    )

    sortable_point = struct(
        isnull("t"),
        "review_year",
        "review_month",
        struct("t", "sentiment", "n").alias("cell"),
    )
    month_series = sort_array(collect_list(sortable_point))["cell"]
    by_month = (
        monthly_sentiment(reviews)
        .groupBy("asin")
        .agg(month_series.alias("month_counts"))
    )

    return by_month.join(by_topic, "asin", "left").select(
        "asin", coalesce("topics", array()).alias("topic_counts"), "month_counts"
    )


def series_json(reviews: DataFrame, tagging: Tagging) -> DataFrame:
    """Serialize each reviewed product's topic and monthly series as JSON arrays for its charts."""
    return chart_series(reviews, tagging).select(
        "asin",
        to_json_rows("topic_counts", "topic", "sentiment", "n").alias("topic_json"),
        to_json_rows("month_counts", "sentiment", "t", "n").alias("month_json"),
    )


def _topic_counts(reviews: DataFrame, tagging: Tagging) -> DataFrame:
    mentions = explode_once(
        aggregate_topics_by_key(reviews, tagging), col("topics"), "topic"
    )
    unmatched_count = count_if(col("positive") + col("negative") == 0).alias("unserved")
    return mentions.groupBy("asin", "topic").agg(*sentiment_sums(), unmatched_count)
