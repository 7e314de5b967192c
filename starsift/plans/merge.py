"""Upsert new and updated reviews into a warehouse without a full reload.

Only rows for the merged reviews are written, and the existing tags and index are not read. All
tables are updated in one atomic commit, keeping totals, tags and index consistent with the reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from starsift.common.concurrent import run_concurrently
from starsift.common.scratch import materialize, temporary_tables
from starsift.functions.text import Analyzer
from starsift.operators.feed import (
    MESSAGE_ORDER,
    recompute_totals,
    rows_replaced_by,
    winners_with_lasting_ids,
    winning_messages,
)
from starsift.operators.index import (
    build_review_index,
    build_title_index,
    index_changes,
)
from starsift.operators.reviews import clean_reviews
from starsift.operators.topics import tag_topics
from starsift.plans.load import (
    CATALOGUE,
    OVERSIZED_SUMS,
    build_product_tables,
    sum_is_oversized,
)
from starsift.schemas import (
    PRODUCT_TOTALS,
    PRODUCTS,
    REVIEW_INDEX,
    REVIEW_KEY,
    REVIEW_TOPICS,
    REVIEWS,
    TITLE_INDEX,
    TOPIC_CACHE,
    TOPIC_RULES,
    Table,
)
from starsift.sources.rules import rules_from_table
from starsift.sources.warehouse import Staged, Warehouse


def merge_feed(
    warehouse: Warehouse, feed: DataFrame, analyzer: Analyzer | None = None
) -> DataFrame:
    """Upsert a batch of raw feed rows and return the inserted or updated reviews.

    The latest message per key replaces all stored reviews with that key, reuses one of their
    ``id`` values and adds its ``feed_id``. All existing derived tables are updated as well.
    ``analyzer`` must match the one used to build the indexes.

    Merges are idempotent, and batches may arrive in any order.
    """
    return _merge(warehouse, feed, analyzer or Analyzer.english())[REVIEWS.name]


def update_review_index(
    warehouse: Warehouse, feed: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Upsert a batch like ``merge_feed`` and return the changed postings."""
    old_index = warehouse.read(REVIEW_INDEX.name)
    reviews = warehouse.read(REVIEWS.name)
    changes = _merge(warehouse, feed, analyzer)
    # New reviews have no existing postings. Excluding their keys shuffles far less of the index.
    updated_keys = rows_replaced_by(
        changes[REVIEWS.name], reviews.select(*REVIEW_KEY)
    ).distinct()
    old_postings = rows_replaced_by(materialize(updated_keys), old_index)
    return index_changes(
        old_postings, changes[REVIEW_INDEX.name].filter(isnotnull("lexeme"))
    )


def stage_merge(
    warehouse: Warehouse, feed: DataFrame, analyzer: Analyzer
) -> list[Staged]:
    """Stage the changes to the reviews and all derived tables for a batch of raw feed rows."""
    existing = warehouse.read(REVIEWS.name)
    messages = clean_reviews(feed)
    columns = [
        name for name in messages.columns if name in (*existing.columns, *MESSAGE_ORDER)
    ]
    select_upserts = (
        winners_with_lasting_ids if "id" in existing.columns else winning_messages
    )
    upserts = select_upserts(messages.select(*columns).drop("id"), existing)
    staged_reviews = warehouse.stage_changes(REVIEWS.name, upserts, REVIEW_KEY)
    upserts = warehouse.read_staged(staged_reviews)

    changes = [
        staged_reviews,
        *stage_derived(warehouse, staged_reviews, upserts, analyzer),
    ]
    if TOPIC_CACHE.name in warehouse:
        cache_rows = upserts.select(*TOPIC_CACHE.columns)
        changes.append(
            warehouse.stage_changes(TOPIC_CACHE.name, cache_rows, REVIEW_KEY)
        )
    return changes


def stage_derived(
    warehouse: Warehouse,
    staged_reviews: Staged,
    affected: DataFrame,
    analyzer: Analyzer,
) -> list[Staged]:
    """Stage the tags, postings, totals and products derived from ``staged_reviews``.

    ``affected`` must contain all post-merge reviews for the staged keys. Tables that do not exist
    in the warehouse are skipped.
    """

    def stage_tags() -> list[Staged]:
        new_tags = tag_topics(
            affected, rules_from_table(warehouse.read(TOPIC_RULES.name))
        )
        return [_stage_child_rows(warehouse, REVIEW_TOPICS, affected, new_tags)]

    def stage_totals() -> list[Staged]:
        merged = warehouse.snapshot(staged_reviews).read(REVIEWS.name)
        new_totals = recompute_totals(merged, warehouse.read_staged(staged_reviews))
        staged = warehouse.stage_changes(PRODUCT_TOTALS.name, new_totals, ["asin"])
        return [
            staged,
            *_stage_products(warehouse, warehouse.read_staged(staged), analyzer),
        ]

    def stage_index() -> list[Staged]:
        return [stage_postings(warehouse, affected, analyzer)]

    steps = {
        REVIEW_TOPICS.name: stage_tags,
        PRODUCT_TOTALS.name: stage_totals,
        REVIEW_INDEX.name: stage_index,
    }
    required = [step for table, step in steps.items() if table in warehouse]
    return [
        staged
        for result in run_concurrently(warehouse.spark, *required)
        for staged in result
    ]


def stage_postings(
    warehouse: Warehouse, affected: DataFrame, analyzer: Analyzer
) -> Staged:
    """Stage postings for the ``affected`` reviews, replacing all postings for their keys."""
    return _stage_child_rows(
        warehouse, REVIEW_INDEX, affected, build_review_index(affected, analyzer)
    )


def _merge(
    warehouse: Warehouse, feed: DataFrame, analyzer: Analyzer
) -> dict[str, DataFrame]:
    """Stage and commit the changes to all tables, and return them keyed by table name."""
    with warehouse.writer.turn, temporary_tables(warehouse.spark):
        changes = stage_merge(warehouse, feed, analyzer)
        warehouse.commit(add=changes)
    return {staged.table: warehouse.read_staged(staged) for staged in changes}


def _stage_child_rows(
    warehouse: Warehouse, table: Table, affected: DataFrame, child_rows: DataFrame
) -> Staged:
    """Stage replacement ``child_rows`` per ``affected`` key, or a tombstone if it has none."""
    (child_key,) = set(table.key) - set(REVIEW_KEY)
    changes = child_rows.unionByName(
        affected.select(*REVIEW_KEY), allowMissingColumns=True
    )
    return warehouse.stage_changes(
        table.name, changes, REVIEW_KEY, deleted=isnull(child_key)
    )


def _stage_products(
    warehouse: Warehouse, totals: DataFrame, analyzer: Analyzer
) -> list[Staged]:
    """Stage upserts for products with changed ``totals``, including newly reviewed products."""
    if CATALOGUE not in warehouse:
        return []
    target_table = Table(
        PRODUCTS.name, PRODUCTS.key, dict(warehouse.read(PRODUCTS.name).dtypes)
    )
    upserts = build_product_tables(warehouse.read(CATALOGUE), totals, target_table)
    if TITLE_INDEX.name in warehouse:
        upserts[TITLE_INDEX.name] = build_title_index(upserts[PRODUCTS.name], analyzer)
    changes = [
        warehouse.stage_changes(table, df, ["asin"]) for table, df in upserts.items()
    ]
    if OVERSIZED_SUMS in warehouse:
        in_range = ~sum_is_oversized()
        changes.append(
            warehouse.stage_changes(OVERSIZED_SUMS, totals, ["asin"], deleted=in_range)
        )
    return changes
