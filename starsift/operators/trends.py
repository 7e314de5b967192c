"""Compute monthly review trends. Undated reviews are excluded.

All windows run over monthly aggregates, so their size depends on the date range rather than on
the number of reviews.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    month,
    trunc,
    year,
)

from starsift.operators.products import product_categories
from starsift.operators.reviews import drop_undated, sentiment_counts
from starsift.operators.topics import Tagging, with_topics
from starsift.schemas import NEGATIVE


def category_monthly_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly review counts and the trailing 12-month negative share per root category."""
    monthly = (
        _monthly_product_counts(reviews)
        .join(product_categories(products).distinct(), "asin")
        .groupBy("category", "month_start")
        .agg(F.sum("reviews").alias("reviews"), F.sum("negative").alias("negative"))
    )
    trailing_window = _month_window("category").rangeBetween(-11, 0)
    share = F.sum("negative").over(trailing_window) / F.sum("reviews").over(
        trailing_window
    )
    return monthly.withColumn("trailing_share", share)


def topic_monthly_trend(reviews: DataFrame, tagging: Tagging) -> DataFrame:
    """Compute each topic's monthly sentiment counts and its share of that month's reviews."""
    tagged = _with_month(with_topics(reviews, tagging))
    # Also count every review under a null sentinel topic to get the monthly total.
    mentions = tagged.withColumn("topic", explode(array_append("topics", None)))
    monthly = mentions.groupBy("topic", "month_start").agg(*sentiment_counts())
    review_count = col("positive") + col("negative")
    share = review_count / F.max(review_count).over(Window.partitionBy("month_start"))
    return monthly.withColumn("mention_share", share).filter(isnotnull("topic"))


def sentiment_drop_alerts(
    reviews: DataFrame, min_reviews: int = 3, min_increase: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Find months in which a product's negative share is at least ``min_increase`` above baseline.

    The baseline is the preceding 12 months. The month and the baseline period must each have at
    least ``min_reviews`` reviews.
    """
    baseline_window = _month_window("asin").rangeBetween(-12, -1)
    monthly = _monthly_product_counts(reviews).withColumns(
        {
            "base_reviews": F.sum("reviews").over(baseline_window),
            "base_negative": F.sum("negative").over(baseline_window),
        }
    )
    # Compare shares by cross-multiplying decimals to avoid rounding errors and overflow.
    total, negative, base_total, base_negative = (
        col(name).cast("decimal(14,0)")
        for name in ("reviews", "negative", "base_reviews", "base_negative")
    )
    scaled_diff = negative * base_total - base_negative * total
    is_spike = (
        scaled_diff * min_increase.denominator
        >= total * base_total * min_increase.numerator
    )
    return monthly.filter((least("reviews", "base_reviews") >= min_reviews) & is_spike)


def _with_month(reviews: DataFrame) -> DataFrame:
    return drop_undated(reviews).withColumn(
        "month_start", trunc("review_date", "month")
    )


def _monthly_product_counts(reviews: DataFrame) -> DataFrame:
    negative_count = count_if(col("sentiment") == NEGATIVE)
    grouped = _with_month(reviews).groupBy("asin", "month_start")
    return grouped.agg(count("*").alias("reviews"), negative_count.alias("negative"))


def _month_window(group: str) -> WindowSpec:
    """Return a window partitioned by ``group`` with range frames measured in calendar months."""
    return Window.partitionBy(group).orderBy(
        year("month_start") * 12 + month("month_start")
    )
