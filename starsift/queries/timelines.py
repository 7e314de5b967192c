"""Queries for monthly review trends."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import charts, trends
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs


def monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews by product, month and sentiment."""
    return charts.monthly_sentiment(Inputs(spark, folder).reviews)


MONTHLY_SENTIMENT_SQL = f"""
    WITH {sql.REVIEWS}
    SELECT asin, t, sentiment, year(review_date)::INT AS review_year,
           month(review_date)::INT AS review_month, count(*) AS n
    FROM reviews GROUP BY ALL"""


def monthly_sentiment_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each product's monthly review counts by sentiment, numbering months chronologically."""
    return charts.monthly_sentiment_pivot(Inputs(spark, folder).reviews)


MONTHLY_SENTIMENT_PIVOT_SQL = f"""
    WITH {sql.REVIEWS}
    SELECT asin,
           row_number() OVER (PARTITION BY asin ORDER BY month_start NULLS LAST)::INT AS place,
           t, {sql.POSITIVE}, {sql.NEGATIVE}
    FROM reviews GROUP BY asin, month_start, t"""


def category_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly review volume and the trailing 12-month negative share per root category."""
    inputs = Inputs(spark, folder)
    return trends.category_monthly_trend(inputs.reviews, inputs.products)


CATEGORY_MONTHLY_TREND_SQL = f"""
    WITH {sql.REVIEWS}, {sql.CATEGORIES},
    monthly AS (
        SELECT category, month_start, count(*) AS reviews, {sql.NEGATIVE}
        FROM reviews JOIN categories USING (asin) WHERE month_start IS NOT NULL GROUP BY ALL)
    SELECT *, sum(negative) OVER past / sum(reviews) OVER past AS trailing_share FROM monthly
    WINDOW past AS (PARTITION BY category ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)"""


def topic_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's monthly sentiment counts and share of reviews across all products."""
    inputs = Inputs(spark, folder)
    return trends.topic_monthly_trend(inputs.reviews, inputs.rules)


TOPIC_MONTHLY_TREND_SQL = f"""
    WITH {sql.MENTIONS}
    SELECT topic, month_start, {sql.POSITIVE}, {sql.NEGATIVE}, count(*) / total AS mention_share
    FROM mentions
    JOIN (SELECT month_start, count(*) AS total FROM reviews GROUP BY ALL) USING (month_start)
    GROUP BY topic, month_start, total"""


def sentiment_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag months when a product's negative share spikes above its prior 12-month baseline."""
    return trends.sentiment_drop_alerts(Inputs(spark, folder).reviews)


SENTIMENT_DROP_ALERTS_SQL = f"""
    WITH {sql.REVIEWS},
    monthly AS (
        SELECT asin, month_start, count(*) AS reviews, {sql.NEGATIVE} FROM reviews GROUP BY ALL),
    compared AS (
        SELECT m.*, sum(b.reviews)::BIGINT AS base_reviews, sum(b.negative)::BIGINT AS base_negative
        FROM monthly AS m JOIN monthly AS b
          ON m.asin = b.asin AND date_diff('month', b.month_start, m.month_start) BETWEEN 1 AND 12
        GROUP BY ALL)
    SELECT * FROM compared
    WHERE reviews >= 3 AND base_reviews >= 3
      AND 4 * negative * base_reviews >= (4 * base_negative + base_reviews) * reviews"""
