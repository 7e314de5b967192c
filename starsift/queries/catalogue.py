"""Product queries: totals, rankings, categories, brands and related products."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import co_reviews, graph, products, ratings, rollups
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs
from starsift.schemas import PRODUCTS


def product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return review and rating totals per reviewed ASIN, including those not in the catalogue."""
    return products.product_stats(Inputs(spark, folder).reviews)


PRODUCT_STATS_SQL = f"WITH {sql.REVIEWS}, {sql.PRODUCTS} SELECT * FROM stats"


def enrich_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue rows that have reviews, enriched with their review totals."""
    return Inputs(spark, folder).reviewed_products.select(*PRODUCTS.columns)


ENRICH_PRODUCTS_SQL = f"""
    WITH {sql.REVIEWS}, {sql.PRODUCTS} SELECT {', '.join(PRODUCTS.columns)} FROM products"""


def product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the root categories of each catalogue row that has reviews."""
    return products.product_categories(Inputs(spark, folder).reviewed_products)


PRODUCT_CATEGORIES_SQL = f"""
    WITH {sql.REVIEWS}, {sql.PRODUCTS} SELECT asin, {sql.ROOT_CATEGORIES} FROM products"""


def products_by_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all reviewed catalogue products by review count."""
    columns = ["asin", "title", "review_count", "sum_overall", "avg_overall"]
    return products.products_by_popularity(
        Inputs(spark, folder).reviewed_products.select(columns)
    )


PRODUCTS_BY_POPULARITY_SQL = f"""
    WITH {sql.REVIEWS}, {sql.PRODUCTS}
    SELECT row_number() OVER (ORDER BY review_count DESC, asin, title NULLS LAST) AS place,
           asin, title, review_count, sum_overall, avg_overall
    FROM products"""


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unknown and unreviewed products dropped by joining reviews to the catalogue."""
    inputs = Inputs(spark, folder)
    return products.unmatched_products(inputs.reviews, inputs.products)


UNMATCHED_PRODUCTS_SQL = f"""
    WITH {sql.REVIEWS}
    SELECT asin, 'unknown_product' AS problem, count(*) AS n
    FROM reviews ANTI JOIN raw_products USING (asin) GROUP BY asin
    UNION ALL
    SELECT asin, 'unreviewed', count(*)
    FROM raw_products ANTI JOIN reviews USING (asin) WHERE asin IS NOT NULL GROUP BY asin"""


def category_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Count positive and negative reviews per root category and topic."""
    inputs = Inputs(spark, folder)
    return rollups.category_topic_sentiment(
        inputs.reviews, inputs.products, inputs.rules
    )


CATEGORY_TOPIC_SENTIMENT_SQL = f"""
    WITH {sql.MENTIONS}, {sql.CATEGORIES}
    SELECT category, topic, {sql.POSITIVE}, {sql.NEGATIVE}, count(DISTINCT asin) AS products,
           negative / count(*) AS negative_share
    FROM mentions JOIN categories USING (asin) GROUP BY category, topic"""


def top_complaint_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by negative review count per root category and topic."""
    inputs = Inputs(spark, folder)
    return rollups.top_complaint_products(inputs.reviews, inputs.products, inputs.rules)


TOP_COMPLAINT_PRODUCTS_SQL = f"""
    WITH {sql.MENTIONS}, {sql.CATEGORIES},
    counts AS (
        SELECT category, topic, asin, {sql.NEGATIVE}, {sql.POSITIVE}
        FROM mentions JOIN categories USING (asin) GROUP BY ALL)
    SELECT category, topic,
           row_number() OVER (PARTITION BY category, topic
                              ORDER BY negative DESC, asin)::INT AS place,
           asin, negative, positive
    FROM counts WHERE negative > 0 QUALIFY place <= 10"""


def category_tree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up review totals to every level of the category tree."""
    inputs = Inputs(spark, folder)
    return rollups.category_tree_rollup(inputs.reviews, inputs.products)


CATEGORY_TREE_ROLLUP_SQL = f"""
    WITH {sql.REVIEWS},
    paths AS (SELECT asin, unnest(categories) AS names FROM raw_products),
    nodes AS (
        SELECT DISTINCT asin, names[:depth] AS path
        FROM (SELECT *, generate_subscripts(names, 1) AS depth FROM paths)
        WHERE list_count(names[:depth]) = depth)
    SELECT path, len(path)::INT AS depth, count(DISTINCT asin) AS products, count(*) AS reviews,
           avg(overall) AS avg_overall
    FROM nodes JOIN reviews USING (asin) GROUP BY path"""


def brand_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each brand's review totals and the most frequent topic in its negative reviews."""
    inputs = Inputs(spark, folder)
    return rollups.brand_scorecard(inputs.reviews, inputs.products, inputs.rules)


BRAND_SCORECARD_SQL = f"""
    WITH {sql.MENTIONS}, {sql.PRODUCTS},
    brands AS (SELECT DISTINCT asin, brand FROM products WHERE brand IS NOT NULL),
    complaints AS (
        SELECT brand, topic AS top_complaint FROM mentions JOIN brands USING (asin)
        WHERE sentiment = 0 GROUP BY brand, topic
        QUALIFY 1 = row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, topic))
    SELECT brand, count(DISTINCT asin) AS products, count(*) AS reviews,
           count(DISTINCT reviewer_id) AS reviewers, {sql.NEGATIVE}, avg(overall) AS avg_overall,
           top_complaint
    FROM reviews JOIN brands USING (asin) LEFT JOIN complaints USING (brand) GROUP BY ALL"""


def co_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, return the top 10 other products by number of shared reviewers."""
    return co_reviews.co_reviewed_products(Inputs(spark, folder).reviews)


CO_REVIEWED_PRODUCTS_SQL = f"""
    WITH {sql.REVIEWS}, links AS (SELECT DISTINCT asin, reviewer_id FROM reviews),
    pairs AS (
        SELECT a.asin, b.asin AS other_asin, count(*) AS shared
        FROM links AS a JOIN links AS b USING (reviewer_id) WHERE a.asin <> b.asin GROUP BY ALL)
    SELECT asin,
           row_number() OVER (PARTITION BY asin ORDER BY shared DESC, other_asin)::INT AS place,
           other_asin, shared
    FROM pairs WHERE shared >= 2 QUALIFY place <= 10"""


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into the connected components of the bought-together graph."""
    inputs = Inputs(spark, folder)
    return graph.product_families(inputs.products, inputs.reviews)


PRODUCT_FAMILIES_SQL = f"""
    WITH RECURSIVE {sql.REVIEWS},
    nodes AS (SELECT DISTINCT asin FROM raw_products WHERE asin IS NOT NULL),
    named AS (SELECT asin, unnest(related.bought_together) AS other FROM raw_products),
    edges AS MATERIALIZED (
        FROM (FROM named UNION SELECT other, asin FROM named)
        WHERE asin IN (FROM nodes) AND other IN (FROM nodes)),
    reached(origin, asin) AS (
        SELECT asin, asin FROM nodes
        UNION SELECT origin, other FROM reached JOIN edges USING (asin) WHERE origin < other),
    members AS (SELECT asin, min(origin) AS family FROM reached GROUP BY asin)
    SELECT asin, family, count(*) OVER (PARTITION BY family) AS family_size,
           coalesce(sum(n) OVER (PARTITION BY family), 0)::BIGINT AS family_reviews
    FROM members LEFT JOIN (SELECT asin, count(*) AS n FROM reviews GROUP BY asin) USING (asin)"""


def product_link_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score product popularity by centrality in the also-bought graph, independent of reviews."""
    return graph.product_link_rank(Inputs(spark, folder).products)


def bias_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's rating, adjusted for reviewer bias and small sample size."""
    return ratings.bias_adjusted_ratings(Inputs(spark, folder).reviews)
