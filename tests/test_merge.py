from datetime import datetime
from hashlib import sha512
from unittest.mock import patch

import pytest

from starsift.common import pruning, sizing
from starsift.operators.index import build_review_index, build_title_index
from starsift.operators.reviews import clean_reviews
from starsift.plans.load import OVERSIZED_SUMS
from starsift.plans.merge import merge_feed, update_review_index
from starsift.serving import find_products
from tests.shop import assert_derived_tables_consistent
from tests.support import (
    create_input_table,
    make_review,
    create_clean_reviews,
    rows,
    settings,
    measure_shuffle_bytes,
    stopped_at_commit,
)


def make_feed_message(feed_id, day, asin, author, overall, text):
    metadata = {"feed_id": feed_id, "received_at": datetime(2024, 1, day)}
    return make_review(
        asin, author, overall, review_text=text, summary="Update", **metadata
    )


EARLY_MESSAGES = [
    make_feed_message(9, 1, "A1", "U1", 1.0, "slow shipping"),
    make_feed_message(2, 5, "A3", "U8", 2.0, "cheap color"),
    make_feed_message(3, 1, "A2", "U1", None, None),
]
LATE_MESSAGES = [
    make_feed_message(4, 2, "A1", "U1", 4.0, "Great refund"),
    make_feed_message(5, 5, "A3", "U8", 5.0, "the color"),
    make_feed_message(5, 5, "A3", "U8", 5.0, "the color"),
    make_feed_message(6, 9, None, "U8", 5.0, "price"),
]


@pytest.mark.parametrize(
    "batches",
    [[EARLY_MESSAGES, LATE_MESSAGES], [LATE_MESSAGES, EARLY_MESSAGES + LATE_MESSAGES]],
    ids=["in order", "late"],
)
def test_incremental_merge_matches_full_rebuild(spark, shop, analyzer, batches):
    shop.replace("review_index", build_review_index(shop.read("reviews"), analyzer))
    shop.replace("title_index", build_title_index(shop.read("products"), analyzer))
    for batch in batches:
        merge_feed(shop, create_input_table(spark, "review_feed", batch), analyzer)

    reviews = shop.read("reviews")
    assert rows(reviews, "asin", "reviewer_id", "feed_id", "overall") == [
        ("A1", "U1", 4, 4.0),
        ("A1", "U2", None, 3.0),
        ("A1", "U3", None, 4.0),
        ("A1", "U4", None, None),
        ("A2", "U1", 3, None),
        ("A3", "U8", 5, 5.0),
        ("A9", "U5", None, 1.0),
    ]
    assert_derived_tables_consistent(shop, analyzer)


def test_oversized_sum_is_reported_and_served_until_corrected(spark, shop, analyzer):
    def get_served_sum():
        return rows(find_products(shop, "rack", analyzer), "sum_overall")

    merge_feed(
        shop,
        create_input_table(
            spark, "review_feed", [make_feed_message(1, 1, "A2", "U2", 1e17, "")]
        ),
    )
    assert rows(shop.read(OVERSIZED_SUMS), "asin") == [("A2",)]
    assert get_served_sum() == [(10**17,)]

    merge_feed(
        shop,
        create_input_table(
            spark, "review_feed", [make_feed_message(2, 2, "A2", "U2", 5.0, "")]
        ),
    )
    assert shop.read(OVERSIZED_SUMS).isEmpty()
    assert get_served_sum() == [(8.5,)]


def test_merge_is_atomic_and_idempotent(spark, shop):
    def get_review_counts():
        return shop.read("reviews").count(), rows(
            shop.read("products"), "asin", "review_count"
        )

    batch = create_input_table(spark, "review_feed", EARLY_MESSAGES)
    with stopped_at_commit():
        merge_feed(shop, batch)
    assert get_review_counts() == (6, [("A1", 4), ("A2", 1)])

    with stopped_at_commit(after=True):
        merge_feed(shop, batch)
    assert merge_feed(shop, batch).isEmpty()
    assert get_review_counts() == (7, [("A1", 4), ("A2", 1), ("A3", 1)])


def test_index_update_returns_changes_and_is_idempotent(spark, shop, analyzer):
    shop.replace("review_index", build_review_index(shop.read("reviews"), analyzer))
    edits = [
        make_feed_message(1, 1, "A1", "U4", 1.0, "cheap, bad color"),
        make_feed_message(2, 1, "A9", "U5", 1, None),
    ]
    feed = create_input_table(spark, "review_feed", edits)

    changes = update_review_index(shop, feed, analyzer)
    assert rows(changes.filter("asin = 'A1'"), "lexeme", "change", "positions") == [
        ("bad", "added", [3]),
        ("color", "moved", [4]),
        ("ok", "removed", None),
        ("updat", "added", [1]),
    ]
    assert rows(changes.filter("asin = 'A9'"), "change") == [("removed",)] * 4
    assert update_review_index(shop, feed, analyzer).isEmpty()
    assert shop.read("review_index").filter("asin = 'A9'").isEmpty()


def test_merge_preserves_ids_and_skips_stale_messages_with_single_lookup(
    spark, warehouse, nothing_is_small
):
    existing_reviews = clean_reviews(
        create_input_table(spark, "review_feed", LATE_MESSAGES[:2])
    )
    warehouse.replace(
        "reviews", existing_reviews.withColumn("id", existing_reviews.feed_id * 10)
    )
    edits = [*EARLY_MESSAGES, make_feed_message(7, 8, "A3", "U8", 1.0, "later")]
    with patch(
        "starsift.operators.feed.split_by_keys", wraps=pruning.split_by_keys
    ) as lookup_spy:
        merge_feed(warehouse, create_input_table(spark, "review_feed", edits))
    assert lookup_spy.call_count == 1
    unchanged, updated, inserted = rows(warehouse.read("reviews"), "id", "feed_id")
    assert (unchanged, updated, inserted[1]) == ((40, 4), (50, 7), 3)


def test_large_feed_does_not_shuffle_existing_index(
    spark, warehouse, analyzer, monkeypatch
):
    reviewer_ids = ["U0", *(sha512(str(n).encode()).hexdigest() for n in range(2000))]
    messages = [
        make_feed_message(n, 1, "A", reviewer_id, 5.0, None)
        for n, reviewer_id in enumerate(reviewer_ids)
    ]
    feed = create_input_table(spark, "review_feed", messages)
    # Lower the limits so the feed's key set is too large for a broadcast or a key filter.
    monkeypatch.setattr(pruning, "_MIN_WORDS", 1)
    broadcast_conf = {
        sizing.BROADCAST_SETTING: "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def measure_update_shuffle(num_words):
        text = " ".join(f"w{n}" for n in range(num_words))
        records = [
            make_review("A", f"U{n}", summary="", review_text=text) for n in range(500)
        ]
        warehouse.replace("reviews", create_clean_reviews(spark, *records))
        warehouse.replace(
            "review_index", build_review_index(warehouse.read("reviews"), analyzer)
        )
        with settings(spark, broadcast_conf):
            return measure_shuffle_bytes(
                spark, lambda: update_review_index(warehouse, feed, analyzer)
            )

    assert 0 < measure_update_shuffle(200) <= 1.2 * measure_update_shuffle(2)
