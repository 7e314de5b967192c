"""Reload the serving tables from the raw JSON dumps.

Each dump is parsed once: a single write routes valid rows to one folder and rejected lines to a
quarantine table. All other tables are derived from that Parquet output. A load is idempotent and
ends in one atomic commit, so readers never see partial results. Stale search indexes are dropped;
``post_load`` rebuilds them.
"""

import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)

from starsift.common.concurrent import run_concurrently
from starsift.functions.keywords import Rules
from starsift.operators.audits import by_table, conform_types, summarize_keys
from starsift.operators.products import (
    clean_product_values,
    enrich_products,
    product_categories,
    product_stats,
)
from starsift.operators.reviews import clean_review_values, filter_sentiment
from starsift.plans.retag import stage_rules, tags_to_store
from starsift.schemas import (
    POSITIVE,
    PRODUCT_CATEGORIES,
    PRODUCT_TOTALS,
    PRODUCTS,
    REVIEW_INDEX,
    REVIEW_TOPICS,
    REVIEWS,
    TITLE_INDEX,
    Table,
)
from starsift.sources.dumps import Renames, read_products, read_reviews
from starsift.sources.topic_cache import stage_topic_cache
from starsift.sources.warehouse import Staged, Warehouse

logger = logging.getLogger(__name__)

# All valid product records, including those without reviews.
CATALOGUE = "catalogue"
REJECTED_REVIEWS = "rejected_reviews"
REJECTED_PRODUCTS = "rejected_products"
KEY_CHECKS = "key_checks"
OVERSIZED_SUMS = "oversized_sums"

# Snapshot of the rules at load time. Retagging does not modify it.
INSTALLED_RULES = "installed_rules"

# Searches and merges assume these tables cover every review, so they must never be left stale.
EXACT_SUMMARIES = (REVIEW_INDEX.name, PRODUCT_TOTALS.name)

_QUARANTINE_COLUMNS = ("file_name", "raw_line", "reason")


def run_batch(
    warehouse: Warehouse,
    reviews_path: str,
    products_path: str,
    rules: Rules,
    *,
    review_names: Renames | None = None,
    product_names: Renames | None = None,
) -> DataFrame:
    """Overwrite the four serving tables and the topic cache, and return the key check results.

    Duplicate keys are reported, not removed.
    """
    staged_reviews, staged_products = run_concurrently(
        warehouse.spark,
        partial(_stage_review_dump, warehouse, reviews_path, review_names),
        partial(_stage_product_dump, warehouse, products_path, product_names),
    )
    reviews = warehouse.read_staged(staged_reviews[REVIEWS.name])
    catalogue = warehouse.read_staged(staged_products[CATALOGUE])
    product_tables, cache, staged_rules, tags = run_concurrently(
        warehouse.spark,
        partial(_stage_product_tables, warehouse, catalogue, reviews),
        partial(stage_topic_cache, warehouse, reviews),
        partial(stage_rules, warehouse, rules),
        partial(warehouse.stage, REVIEW_TOPICS.name, tags_to_store(reviews, rules)),
    )
    topic_tables = [
        cache,
        staged_rules,
        replace(staged_rules, table=INSTALLED_RULES),
        tags,
    ]

    staged = staged_reviews | staged_products | product_tables
    checks = {
        table.name: summarize_keys(warehouse.read_staged(staged[table.name]), table.key)
        for table in (REVIEWS, PRODUCTS, PRODUCT_CATEGORIES)
    }
    all_staged = [
        *staged.values(),
        *topic_tables,
        warehouse.stage(KEY_CHECKS, by_table(checks)),
    ]
    with warehouse.writer.turn:
        warehouse.commit(
            replace=all_staged, withdraw=[REVIEW_INDEX.name, TITLE_INDEX.name]
        )
    return warehouse.read(KEY_CHECKS)


def load_reviews(warehouse: Warehouse, path: str, names: Renames | None = None) -> None:
    """Overwrite the reviews and the topic cache. Separate jobs refresh products and tags."""
    staged = _stage_review_dump(warehouse, path, names)
    cache = stage_topic_cache(warehouse, warehouse.read_staged(staged[REVIEWS.name]))
    with warehouse.writer.turn:
        warehouse.commit(replace=[*staged.values(), cache], withdraw=EXACT_SUMMARIES)


def load_products(
    warehouse: Warehouse, path: str, names: Renames | None = None
) -> None:
    """Overwrite the product and category tables, keeping only products with a stored review."""
    staged = _stage_product_dump(warehouse, path, names)
    catalogue = warehouse.read_staged(staged[CATALOGUE])
    with warehouse.writer.turn:
        staged |= _stage_product_tables(
            warehouse, catalogue, warehouse.read(REVIEWS.name)
        )
        warehouse.commit(replace=staged.values(), withdraw=[TITLE_INDEX.name])


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return the row count per product in each serving table."""
    reviews = warehouse.read(REVIEWS.name)
    tables = {
        "review_rows": reviews,
        "positive_rows": filter_sentiment(reviews, POSITIVE),
        "product_rows": warehouse.read(PRODUCTS.name),
        "category_rows": warehouse.read(PRODUCT_CATEGORIES.name),
        "tag_rows": warehouse.read(REVIEW_TOPICS.name),
    }
    combined = by_table({name: df.select("asin") for name, df in tables.items()})
    counts = [count_if(col("table_name") == name).alias(name) for name in tables]
    return combined.groupBy("asin").agg(*counts)


def stage_parsed_lines(
    warehouse: Warehouse,
    df: DataFrame,
    table: str,
    columns: Iterable[str],
    quarantine_table: str,
) -> dict[str, Staged]:
    """Stage ``columns`` of valid rows for ``table``, and rejected rows for ``quarantine_table``."""
    is_rejected = isnotnull("reason")
    return warehouse.stage_split(
        df.withColumn("raw_line", when(is_rejected, col("raw_line"))),
        when(is_rejected, quarantine_table).otherwise(table),
        {table: columns, quarantine_table: _QUARANTINE_COLUMNS},
    )


def build_product_tables(
    catalogue: DataFrame, totals: DataFrame, table: Table = PRODUCTS
) -> dict[str, DataFrame]:
    """Build the product and category tables from the catalogue rows that have ``totals``.

    A rating sum that overflows its column type is set to null. ``serving`` reads the actual value
    from the ``oversized_sums`` table.
    """
    enriched = enrich_products(catalogue, totals).sortWithinPartitions("asin")
    return {
        PRODUCTS.name: conform_types(
            enriched.withColumn("sum_overall", _cast_rating_sum(table)), table
        ),
        PRODUCT_CATEGORIES.name: product_categories(enriched),
    }


def sum_is_oversized() -> Column:
    """Return a predicate for whether ``sum_overall`` overflows its type in the products table."""
    return isnotnull("sum_overall") & isnull(_cast_rating_sum(PRODUCTS))


def _cast_rating_sum(table: Table) -> Column:
    # Round first so that floating-point error cannot make the cast round to the wrong hundredth.
    return F.round("sum_overall", 9).try_cast(table.columns["sum_overall"])


def _stage_review_dump(
    warehouse: Warehouse, path: str, names: Renames | None
) -> dict[str, Staged]:
    parsed = clean_review_values(read_reviews(warehouse.spark, path, names))
    with_ids = parsed.withColumn("id", monotonically_increasing_id())
    return stage_parsed_lines(
        warehouse, with_ids, REVIEWS.name, REVIEWS.columns, REJECTED_REVIEWS
    )


def _stage_product_dump(
    warehouse: Warehouse, path: str, names: Renames | None
) -> dict[str, Staged]:
    parsed = clean_product_values(read_products(warehouse.spark, path, names))
    columns = parsed.drop(*_QUARANTINE_COLUMNS).columns
    return stage_parsed_lines(warehouse, parsed, CATALOGUE, columns, REJECTED_PRODUCTS)


def _stage_product_tables(
    warehouse: Warehouse, catalogue: DataFrame, reviews: DataFrame
) -> dict[str, Staged]:
    staged_totals = warehouse.stage(PRODUCT_TOTALS.name, product_stats(reviews))
    totals = warehouse.read_staged(staged_totals)
    audit = {OVERSIZED_SUMS: totals.filter(sum_is_oversized())}
    staged = warehouse.stage_all(build_product_tables(catalogue, totals) | audit)
    if not warehouse.read_staged(staged[OVERSIZED_SUMS]).isEmpty():
        logger.warning(
            "some sums of stars do not fit the products table; see %s", OVERSIZED_SUMS
        )
    return {PRODUCT_TOTALS.name: staged_totals, **staged}
