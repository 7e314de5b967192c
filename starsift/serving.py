"""Serve search results and product pages from a loaded warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, sort_array

from starsift.common.pruning import push_down_filter
from starsift.common.scratch import materialize
from starsift.common.settings import create_local_table
from starsift.common.skew import skew_join
from starsift.functions.text import Analyzer
from starsift.operators import pages, search
from starsift.operators.products import only_product
from starsift.operators.topics import with_topics
from starsift.plans.load import OVERSIZED_SUMS
from starsift.schemas import (
    PRODUCTS,
    REVIEW_INDEX,
    REVIEW_TOPICS,
    REVIEWS,
    SERVING_TABLES,
    TITLE_INDEX,
    Table,
)
from starsift.sources.warehouse import Warehouse


def find_products(warehouse: Warehouse, q: str, analyzer: Analyzer) -> DataFrame:
    """Return the top products whose titles match ``q``, ranked by review count."""
    products = _prefilter_by_index(
        warehouse, warehouse.read(PRODUCTS.name), TITLE_INDEX, q, analyzer
    )
    results = search.top_product_matches(
        products, _single_search_df(warehouse, q), analyzer
    )
    if OVERSIZED_SUMS in warehouse:
        oversized = warehouse.read(OVERSIZED_SUMS).selectExpr(
            "asin", "sum_overall as oversized"
        )
        rating_sum = coalesce("sum_overall", col("oversized").try_cast("decimal(38,2)"))
        results = skew_join(results, oversized, ["asin"], "left").withColumn(
            "sum_overall", rating_sum
        )
    return results.drop("search_id", "oversized").orderBy("place")


def find_reviews(
    warehouse: Warehouse, q: str, analyzer: Analyzer, asin: str | None = None
) -> DataFrame:
    """Return reviews that contain every term in ``q``, optionally filtered to one product."""
    reviews = only_product(warehouse.read(REVIEWS.name), asin)
    # Reviews are clustered by product, so scanning one product is faster than an index lookup.
    if asin is None:
        reviews = _prefilter_by_index(warehouse, reviews, REVIEW_INDEX, q, analyzer)
    return search.search_reviews(reviews, q, analyzer)


def product_report(
    warehouse: Warehouse,
    analyzer: Analyzer,
    asin: str | None = None,
    q: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Build the page for one or all products. ``q`` and ``topic`` filter only the review lists."""
    snapshot = warehouse.snapshot()
    products, reviews, tags = (
        only_product(snapshot.read(table.name), asin)
        for table in (PRODUCTS, REVIEWS, REVIEW_TOPICS)
    )
    filtered_reviews = pages.apply_review_filters(reviews, tags, q, topic, analyzer)
    return pages.product_report(products, reviews, tags, filtered_reviews)


def page_reviews(
    warehouse: Warehouse,
    analyzer: Analyzer,
    asin: str | None = None,
    q: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Return the full reviews listed by ``product_report``, formatted for display."""
    reviews, tags = (
        only_product(warehouse.read(t.name), asin) for t in (REVIEWS, REVIEW_TOPICS)
    )
    return pages.page_reviews(
        pages.apply_review_filters(reviews, tags, q, topic, analyzer)
    )


def reviews_in_context(warehouse: Warehouse) -> DataFrame:
    """Enrich each stored review with its ``topics`` and its product's totals and ``categories``."""
    snapshot = warehouse.snapshot()
    reviews, products, categories, tags = (
        snapshot.read(table.name) for table in SERVING_TABLES
    )
    root_categories = sort_array(collect_set("category")).alias("categories")
    totals = [F.max(name).alias(name) for name in ("review_count", "sum_overall")]
    product_info = products.groupBy("asin").agg(*totals)
    product_info = product_info.join(
        categories.groupBy("asin").agg(root_categories), "asin", "left"
    )
    if "feed_id" not in reviews.columns:
        reviews = reviews.withColumn("feed_id", lit(None).cast("bigint"))
    tagged = with_topics(
        reviews.select("id", *REVIEWS.key, "feed_id", "sentiment"), tags
    )
    enriched = skew_join(
        tagged, materialize(product_info), ["asin"], "left", costly=True
    )
    return enriched.withColumn("categories", coalesce("categories", array()))


def _prefilter_by_index(
    warehouse: Warehouse, df: DataFrame, index: Table, q: str, analyzer: Analyzer
) -> DataFrame:
    """Filter ``df`` to candidate matches for ``q`` using the stored inverted index.

    Return ``df`` unchanged if ``q`` is empty or the index does not exist.
    """
    if not q or index.name not in warehouse:
        return df
    join_keys = [name for name in index.key if name != "lexeme"]
    postings = warehouse.read(index.name)
    hits = materialize(
        search.search_index(
            postings, join_keys, _single_search_df(warehouse, q), analyzer
        )
    )
    return skew_join(push_down_filter(df, "asin", hits), hits, join_keys, "left_semi")


def _single_search_df(warehouse: Warehouse, q: str) -> DataFrame:
    return create_local_table(warehouse.spark, [(0, q)], "search_id bigint, q string")
