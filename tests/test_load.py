from datetime import date
from decimal import Decimal

import pytest

from starsift.plans import load
from starsift.plans.post_load import COLUMN_STATISTICS, post_load
from starsift.sources.warehouse import Conflict, Warehouse
from starsift.streaming.ingest import stream_load_reviews
from tests.shop import RULES, TAGS, write_dumps
from tests.support import rows, stopped_at_commit

EXPECTED_RECONCILIATION = [
    ("A1", 4, 2, 1, 2, 7),
    ("A2", 1, 1, 1, 0, 0),
    ("A9", 1, 0, 0, 0, 2),
]


def test_load_cleans_reviews_parses_dates_and_assigns_labels(shop):
    columns = ("asin", "reviewer_id", "summary", "review_date", "sentiment")
    assert rows(shop.read("reviews"), *columns) == [
        ("A1", "U1", "Works well", date(2009, 9, 13), 1),
        ("A1", "U2", "Meh", date(2009, 10, 1), 0),
        ("A1", "U3", None, date(2010, 2, 5), 1),
        ("A1", "U4", "ok", date(2009, 9, 30), 0),
        ("A2", "U1", "No text", None, 1),
        ("A9", "U5", "Bad", date(2013, 12, 31), 0),
    ]
    assert rows(shop.read("review_topics")) == TAGS


def test_serving_tables_contain_only_reviewed_products(shop):
    columns = ("asin", "price", "review_count", "sum_overall", "avg_overall")
    assert rows(shop.read("products"), *columns) == [
        ("A1", Decimal("20.00"), 4, Decimal("12.00"), 4.0),
        ("A2", Decimal("0.00"), 1, Decimal("3.50"), 3.5),
    ]
    assert rows(shop.read("product_categories")) == [
        ("A1", "Clothing"),
        ("A1", "Sports"),
    ]


def test_rejected_records_are_quarantined_with_raw_text(shop):
    assert rows(shop.read(load.REJECTED_PRODUCTS)) == [
        ("products.json", '{"title": "No key"}', "missing_key")
    ]
    reasons = rows(shop.read(load.REJECTED_REVIEWS), "reason")
    assert reasons == [("missing_key",), ("syntax",), ("type",)]


def test_failed_reload_is_atomic_and_retry_overwrites_all_tables(shop, tmp_path):
    doubled_dump_paths = write_dumps(tmp_path, copies=2)
    with stopped_at_commit():
        load.run_batch(shop, *doubled_dump_paths, RULES)
    assert rows(load.reconcile(shop)) == EXPECTED_RECONCILIATION

    key_checks_df = load.run_batch(shop, *doubled_dump_paths, RULES)
    expected = [
        (asin, *[2 * n for n in counts], tag_count)
        for asin, *counts, tag_count in EXPECTED_RECONCILIATION
    ]
    assert rows(load.reconcile(shop)) == expected
    assert rows(key_checks_df, "table_name", "repeated_keys", "key_ok") == [
        ("product_categories", 2, False),
        ("products", 2, False),
        ("reviews", 6, False),
    ]


def test_post_load_is_idempotent_and_reload_invalidates_dependent_indexes(
    shop, analyzer, tmp_path
):
    def snapshot_tables():
        tables = (
            "reviews",
            "title_index",
            "review_index",
            load.KEY_CHECKS,
            COLUMN_STATISTICS,
        )
        return [rows(shop.read(table)) for table in tables]

    original_reviews = rows(shop.read("reviews"))
    assert rows(post_load(shop, analyzer), "key_ok") == [(True,)] * 6
    first_snapshot = snapshot_tables()
    post_load(shop, analyzer)
    assert snapshot_tables() == first_snapshot
    assert first_snapshot[0] == original_reviews
    assert ("reviews", "summary", 6, 1, 5) in first_snapshot[-1]

    load.load_reviews(shop, write_dumps(tmp_path)[0])
    assert "review_index" not in shop and "title_index" in shop
    assert rows(load.reconcile(shop)) == EXPECTED_RECONCILIATION


def inject_before_rewrite_commit(monkeypatch, callback):
    """Run ``callback`` after the next rewrite is staged but before it is committed."""
    original_stage_rewrite = Warehouse.stage_rewrite

    def stage_rewrite_with_callback(*args):
        monkeypatch.setattr(Warehouse, "stage_rewrite", original_stage_rewrite)
        staged = original_stage_rewrite(*args)
        callback()
        return staged

    monkeypatch.setattr(Warehouse, "stage_rewrite", stage_rewrite_with_callback)


def test_compaction_does_not_overwrite_concurrent_reload(shop, tmp_path, monkeypatch):
    inject_before_rewrite_commit(
        monkeypatch, lambda: load.load_reviews(shop, write_dumps(tmp_path, 2)[0])
    )
    with pytest.raises(Conflict):
        shop.compact("reviews")
    assert shop.read("reviews").count() == 12
