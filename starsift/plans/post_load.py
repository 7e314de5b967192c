"""Prepare newly loaded tables for serving."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from starsift.common.concurrent import run_concurrently
from starsift.common.scratch import materialize
from starsift.functions.text import Analyzer
from starsift.operators.audits import (
    approx_table_statistics,
    by_table,
    summarize_keys,
    summarize_sorted_keys,
    table_statistics,
)
from starsift.operators.feed import rows_replaced_by
from starsift.operators.index import build_review_index, build_title_index
from starsift.operators.reviews import cluster_reviews
from starsift.plans.load import KEY_CHECKS
from starsift.plans.merge import stage_postings
from starsift.schemas import (
    PRODUCTS,
    REVIEW_INDEX,
    REVIEWS,
    SERVING_TABLES,
    TITLE_INDEX,
)
from starsift.sources.warehouse import Staged, Warehouse

COLUMN_STATISTICS = "column_statistics"
EXACT_STATISTICS = "exact_column_statistics"


def post_load(warehouse: Warehouse, analyzer: Analyzer) -> DataFrame:
    """Cluster the reviews, build both search indexes, profile all columns and check all keys.

    Returns the key check results. Failed checks do not abort the job or remove rows. Reviews added
    by concurrent streams or merges are kept and indexed, but not checked. If the reviews are
    reloaded or compacted concurrently, ``Conflict`` is raised and nothing is committed.
    """
    snapshot = warehouse.snapshot()
    sorted_reviews = cluster_reviews(snapshot.read(REVIEWS.name))
    clustered = snapshot.stage_rewrite(
        REVIEWS.name, sorted_reviews, snapshot.folders(REVIEWS.name)
    )
    # Index the clustered reviews so that each index file also covers a narrow range of products.
    review_index = build_review_index(warehouse.read_staged(clustered), analyzer)
    staged_index, staged_titles = run_concurrently(
        warehouse.spark,
        partial(warehouse.stage_rewrite, REVIEW_INDEX.name, review_index, []),
        partial(_stage_title_index, snapshot, analyzer),
    )
    staged = {
        REVIEWS.name: clustered,
        REVIEW_INDEX.name: staged_index,
        TITLE_INDEX.name: staged_titles,
    }

    checks, profiles = {}, {}
    for table in (*SERVING_TABLES, TITLE_INDEX, REVIEW_INDEX):
        if table.name in staged:
            df = warehouse.read_staged(staged[table.name])
        elif table.name in snapshot:
            df = snapshot.read(table.name)
        else:
            continue
        if table in SERVING_TABLES:
            checks[table.name] = summarize_keys(df, table.key)
        else:
            document_key = [name for name in table.key if name != "lexeme"]
            checks[table.name] = summarize_sorted_keys(df, table.key, document_key)
        profiles[table.name] = approx_table_statistics(df)

    reports = {KEY_CHECKS: by_table(checks), COLUMN_STATISTICS: by_table(profiles)}
    reports = warehouse.stage_all(reports).values()
    with warehouse.writer.turn:
        if warehouse.version(PRODUCTS.name) != snapshot.version(PRODUCTS.name):
            staged_titles = _stage_title_index(warehouse, analyzer)
        late_postings = _stage_late_postings(warehouse, clustered, analyzer)
        warehouse.commit(
            replace=[staged_index, staged_titles, *reports],
            add=[clustered, *late_postings],
        )
    return warehouse.read(KEY_CHECKS)


def store_statistics(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute and store exact column statistics, which ``post_load`` only approximates."""
    profiles = {name: table_statistics(df) for name, df in tables.items()}
    warehouse.replace(EXACT_STATISTICS, by_table(profiles))
    return warehouse.read(EXACT_STATISTICS)


def _stage_title_index(warehouse: Warehouse, analyzer: Analyzer) -> Staged:
    postings = build_title_index(warehouse.read(PRODUCTS.name), analyzer)
    return warehouse.stage_rewrite(TITLE_INDEX.name, postings, [])


def _stage_late_postings(
    warehouse: Warehouse, clustered: Staged, analyzer: Analyzer
) -> list[Staged]:
    """Stage postings for keys with reviews committed after the snapshot used for ``clustered``."""
    snapshot = warehouse.snapshot(clustered)
    late_paths = [
        snapshot.path(name)
        for name in snapshot.folders(REVIEWS.name)
        if name != clustered.folder
    ]
    if not late_paths:
        return []
    late_reviews = warehouse.spark.read.schema(clustered.schema).parquet(*late_paths)
    keys = late_reviews.select(*REVIEWS.key).distinct()
    affected = materialize(rows_replaced_by(keys, snapshot.read(REVIEWS.name)))
    return [stage_postings(warehouse, affected, analyzer)]
