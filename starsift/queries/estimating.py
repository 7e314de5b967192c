"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import audits, estimates, vocabulary
from starsift.operators.reviews import clean_reviews, drop_null_keys
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs
from starsift.sources.rules import latest_valid_rules


def approx_table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each raw review column."""
    raw_reviews = Inputs(spark, folder).table("raw_reviews")
    return audits.approx_table_statistics(drop_null_keys(raw_reviews))


def approx_category_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly and cumulative distinct reviewer counts for each root category."""
    inputs = Inputs(spark, folder)
    return estimates.approx_category_reviewers(inputs.reviews, inputs.products)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate product price quantiles across reviews, by root category and sentiment."""
    inputs = Inputs(spark, folder)
    return estimates.approx_price_quantiles(inputs.reviews, inputs.products)


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find lexemes that occur in at least 2% of the reviews for each topic and sentiment."""
    inputs = Inputs(spark, folder)
    terms = vocabulary.frequent_terms(inputs.reviews, inputs.rules, inputs.analyzer)
    return terms.withColumnRenamed("reviews", "count_estimate")


APPROX_FREQUENT_TERMS_SQL = f"""
    WITH {sql.MENTIONS}, found AS ({sql.lexemes_sql('reviews', 'row_id', 'review_text')}),
    sized AS (SELECT *, count(*) OVER (PARTITION BY topic, sentiment) AS group_size FROM mentions)
    SELECT topic, sentiment, lexeme, group_size, count(DISTINCT row_id) AS count_estimate
    FROM sized JOIN found USING (row_id)
    GROUP BY topic, sentiment, lexeme, group_size HAVING 50 * count_estimate >= group_size"""


def sampled_rule_preview(
    spark: SparkSession, folder: str, fraction: float = 0.1
) -> DataFrame:
    """Sample reviews to estimate the share tagged by each topic in the latest valid edit."""
    inputs = Inputs(spark, folder)
    sample = clean_reviews(
        estimates.sample_stored_rows(inputs.table("raw_reviews"), fraction)
    )
    return estimates.preview_rules(
        sample, latest_valid_rules(inputs.table("rule_edits")) or {}
    )
