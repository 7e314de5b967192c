"""Aggregate review metrics by category and brand.

Reviews are pre-aggregated to a few rows per product before joining the catalogue, so heavily
reviewed products do not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    forall,
    isnotnull,
    min_by,
    posexplode,
    size,
    struct,
    try_divide,
)

from starsift.common.ranking import top_per_group
from starsift.common.skew import skew_join
from starsift.operators.charts import topic_sentiment_pivot
from starsift.operators.products import product_categories, product_stats
from starsift.operators.reviews import sentiment_counts, sentiment_sums
from starsift.operators.topics import Tagging


def category_topic_sentiment(
    reviews: DataFrame, products: DataFrame, tagging: Tagging
) -> DataFrame:
    """Count positive reviews, negative reviews and products per root ``category`` and ``topic``."""
    counts = _counts_by_category(reviews, products, tagging)
    totals = counts.groupBy("category", "topic").agg(
        *sentiment_sums(), count("*").alias("products")
    )
    negative_share = try_divide("negative", col("positive") + col("negative"))
    return totals.withColumn("negative_share", negative_share)


def top_complaint_products(
    reviews: DataFrame, products: DataFrame, tagging: Tagging, limit: int = 10
) -> DataFrame:
    """Return the products with the most negative reviews per root ``category`` and ``topic``."""
    counts = _counts_by_category(reviews, products, tagging).filter("negative > 0")
    ranked = top_per_group(
        counts, ["category", "topic"], [desc("negative"), "asin"], limit
    )
    return ranked.select("category", "topic", "place", "asin", "negative", "positive")


def category_tree_rollup(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up product count, review count and mean rating to every node of the category tree.

    Paths are truncated at the first null. A product counts once per node, even with multiple paths.
    """
    paths = products.select("asin", explode("categories").alias("names"))
    levels = paths.select("*", posexplode("names").alias("index", "name"))
    nodes = levels.select("asin", F.slice("names", 1, col("index") + 1).alias("path"))
    members = nodes.filter(forall("path", isnotnull)).distinct()
    return (
        members.join(product_stats(reviews), "asin")
        .groupBy("path", size("path").alias("depth"))
        .agg(
            count("*").alias("products"),
            F.sum("review_count").alias("reviews"),
            try_divide(F.sum("sum_overall"), F.sum("rating_count")).alias(
                "avg_overall"
            ),
        )
    )


def brand_scorecard(
    reviews: DataFrame, products: DataFrame, tagging: Tagging
) -> DataFrame:
    """Compute each brand's review totals, distinct reviewer count and top complaint topic."""
    brands = products.select("asin", "brand").filter(isnotnull("brand")).distinct()

    product_totals = reviews.groupBy("asin").agg(
        *sentiment_counts(),
        F.sum("overall").alias("stars"),
        count("overall").alias("ratings")
    )
    brand_totals = (
        skew_join(brands, product_totals, ["asin"])
        .groupBy("brand")
        .agg(
            count("*").alias("products"),
            F.sum(col("positive") + col("negative")).alias("reviews"),
            F.sum("negative").alias("negative"),
            try_divide(F.sum("stars"), F.sum("ratings")).alias("avg_overall"),
        )
    )
    reviewer_counts = (
        skew_join(reviews.select("asin", "reviewer_id"), brands, ["asin"])
        .groupBy("brand")
        .agg(count_distinct("reviewer_id").alias("reviewers"))
    )
    top_complaints = (
        topic_sentiment_pivot(reviews, tagging)
        .filter("negative > 0")
        .join(brands, "asin")
        .groupBy("brand", "topic")
        .agg(F.sum("negative").alias("complaints"))
        .groupBy("brand")
        .agg(
            min_by("topic", struct(-col("complaints"), "topic")).alias("top_complaint")
        )
    )
    scorecard = brand_totals.join(reviewer_counts, "brand").join(
        top_complaints, "brand", "left"
    )
    return scorecard.select(
        "brand",
        "products",
        "reviews",
        "reviewers",
        "negative",
        "avg_overall",
        "top_complaint",
    )


def _counts_by_category(
    reviews: DataFrame, products: DataFrame, tagging: Tagging
) -> DataFrame:
    categories = product_categories(products).distinct()
    return topic_sentiment_pivot(reviews, tagging).join(categories, "asin")
