"""Queries that train models on the reviews and the product catalogue.

Each returns its model's output. Holdout evaluation metrics are logged and stored in a table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from starsift.common.settings import create_local_table
from starsift.functions.text import Analyzer
from starsift.learning import categories, recommend, sentiment, themes, topic_tags
from starsift.learning.results import ModelResult
from starsift.queries.inputs import Inputs, new_warehouse

logger = logging.getLogger(__name__)


def learn_text_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the sentiment of recent, undated and unrated reviews from their text alone."""
    result = sentiment.predict_text_sentiment(Inputs(spark, folder).reviews)
    return _report_and_get_rows("text sentiment", result)


def learn_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every product's root category from its title, description and brand."""
    result = categories.predict_product_categories(
        Inputs(spark, folder).products, Analyzer.english()
    )
    return _report_and_get_rows("product category", result)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per reviewer, excluding those they have already reviewed."""
    return _report_and_get_rows(
        "recommendations", recommend.recommend_products(Inputs(spark, folder).reviews)
    )


def learn_topic_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Predict tags for reviews that discuss a topic without using any of its keywords."""
    inputs = Inputs(spark, folder)
    result = topic_tags.predict_topic_tags(
        inputs.reviews, inputs.rules, Analyzer.english()
    )
    return _report_and_get_rows("topic tags", result)


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Discover topics in review text and propose them, with keywords, as a new rule document."""
    inputs = Inputs(spark, folder)
    return themes.discover_topics(inputs.reviews, inputs.analyzer)


def _report_and_get_rows(model_name: str, result: ModelResult) -> DataFrame:
    spark = result.rows.sparkSession
    metrics = [(model_name, metric, value) for metric, value in result.quality.items()]
    metrics_df = create_local_table(
        spark, metrics, "model string, measure string, value double"
    )
    warehouse = new_warehouse(spark, model_quality=metrics_df)
    logger.info("%s: %s, stored in %s", model_name, result.quality, warehouse.location)
    return result.rows
