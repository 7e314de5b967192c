"""Test streaming jobs with an initial batch, failures around a commit, and late-arriving messages."""

import json
from datetime import date, datetime, timedelta

import pytest
from starsift.common import settings
from starsift.plans.load import REJECTED_REVIEWS
from starsift.queries.inputs import INPUT_SCHEMAS
from starsift.sources import warehouse as storage
from starsift.streaming import alerts, ingest, totals
from tests.support import (
    create_input_table,
    create_clean_products,
    make_review,
    rows,
    rule_edits,
    stopped_at_commit,
)

NOON = datetime(2024, 2, 10, 12)
RULES = {"price": ["cheap"], "odor": ["smell"]}


def make_feed_message(
    feed_id, minute=0, asin="A", author="U", overall=1.0, **extra_fields
):
    received_at = NOON + timedelta(minutes=minute)
    return make_review(
        asin, author, overall, feed_id=feed_id, received_at=received_at, **extra_fields
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes messages to a new landing file and returns a stream of all files."""
    landing_dir = str(tmp_path / "landing")

    def append_messages(*messages):
        create_input_table(spark, "review_feed", messages).coalesce(1).write.parquet(
            landing_dir, "append"
        )
        return spark.readStream.schema(INPUT_SCHEMAS["review_feed"]).parquet(
            landing_dir
        )

    return append_messages


def run_with_injected_failures(start_stream):
    """Run a stream to completion, injecting one failure before and one after its next commit."""
    for after_commit in (False, True):
        with stopped_at_commit(after=after_commit):
            start_stream().awaitTermination()
    start_stream().awaitTermination()


def test_product_totals_deduplicate_messages_and_resume_after_batch_replay(
    spark, warehouse, deliver
):
    def start_stream():
        catalogue = create_clean_products(spark, {"asin": "A"}, {"asin": "A"})
        return totals.stream_product_totals(feed, warehouse, catalogue)

    feed = deliver(
        make_feed_message(1, 5, overall=4.0),
        make_feed_message(2, asin="unlisted"),
        make_feed_message(3, author=None),
    )
    start_stream().awaitTermination()
    deliver(
        make_feed_message(1, 5, overall=4.0), make_feed_message(4, -90, overall=None)
    )
    run_with_injected_failures(start_stream)
    deliver(
        make_feed_message(4, -90, overall=None), make_feed_message(5, 1, overall=1.0)
    )
    start_stream().awaitTermination()
    assert rows(warehouse.read("feed_totals")) == [
        ("A", 3, 5.0, 2.5, NOON + timedelta(minutes=5))
    ]


def test_monthly_sentiment_accepts_reviews_of_any_age_and_is_compacted(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PENDING_CHANGES", 2)
    feed = deliver(make_feed_message(1, review_time="2 1, 2024"), make_feed_message(2))
    totals.stream_monthly_sentiment(feed, warehouse).awaitTermination()
    deliver(
        make_feed_message(3, review_time="9 1, 2009"),
        make_feed_message(4, review_time="never"),
        make_feed_message(2),
    )
    run_with_injected_failures(lambda: totals.stream_monthly_sentiment(feed, warehouse))
    deliver(make_feed_message(5, review_time="2 9, 2024"))
    totals.stream_monthly_sentiment(feed, warehouse).awaitTermination()

    table = totals.FEED_MONTHS.name
    assert rows(warehouse.read(table), "t", "n") == [
        (None, 2),
        ("2009-9", 1),
        ("2024-2", 2),
    ]
    assert warehouse.pending_changes(table) == 0


def test_review_edit_retracts_previous_counts_unless_stale(warehouse, deliver):
    table = totals.FEED_TOPIC_SENTIMENT.name
    feed = deliver(
        make_feed_message(1, review_text="cheap"),
        make_feed_message(2, author="V", review_text="smell"),
    )
    totals.stream_topic_sentiment(feed, warehouse, RULES).awaitTermination()
    assert rows(warehouse.read(table)) == [("A", "odor", 0, 1), ("A", "price", 0, 1)]

    edit = make_feed_message(3, 1, overall=5.0, review_text="smell")
    deliver(edit, edit, make_feed_message(4, -1, author="V", review_text="cheap"))
    run_with_injected_failures(
        lambda: totals.stream_topic_sentiment(feed, warehouse, RULES)
    )
    assert rows(warehouse.read(table)) == [("A", "odor", 1, 1)]


def test_late_positive_reviews_retract_negative_spikes(warehouse, deliver):
    feed = deliver(make_feed_message(1), make_feed_message(2), make_feed_message(3))
    alerts.stream_negative_spikes(feed, warehouse).awaitTermination()
    assert warehouse.read("negative_spikes").count() == 7

    deliver(*[make_feed_message(n, -2 * 24 * 60, overall=5.0) for n in (4, 5, 6)])
    run_with_injected_failures(lambda: alerts.stream_negative_spikes(feed, warehouse))
    assert rows(warehouse.read("negative_spikes")) == [
        ("A", date(2024, 2, 9), 3, 3),
        ("A", date(2024, 2, 10), 3, 3),
    ]


def test_late_message_merges_two_sessions(warehouse, deliver):
    minutes = [0, 0, 10, 70, 71, 72, 102.001]
    feed = deliver(
        *[
            make_feed_message(n, minute, asin=f"A{n % 2}")
            for n, minute in enumerate(minutes)
        ]
    )
    alerts.stream_reviewer_bursts(feed, warehouse).awaitTermination()
    assert rows(warehouse.read("reviewer_bursts"), "messages") == [(3,), (3,)]

    deliver(
        make_feed_message(10, 40, asin="B", overall=5.0),
        make_feed_message(0, 0, asin="A0"),
    )
    run_with_injected_failures(lambda: alerts.stream_reviewer_bursts(feed, warehouse))
    ended_at = NOON + timedelta(minutes=72)
    assert rows(warehouse.read("reviewer_bursts")) == [("U", NOON, ended_at, 7, 3, 6)]


def test_new_message_extends_long_session_without_changing_earlier_sessions(
    warehouse, deliver
):
    minutes_by_reviewer = {
        "long": range(0, 400, 30),
        "earlier": range(-300, 300, 30),
        "short": [360, 390],
    }
    events = [
        (minute, reviewer_id)
        for reviewer_id, minutes in minutes_by_reviewer.items()
        for minute in minutes
    ]
    feed = deliver(
        *[
            make_feed_message(n, minute, author=reviewer_id)
            for n, (minute, reviewer_id) in enumerate(events)
        ]
    )
    alerts.stream_reviewer_bursts(feed, warehouse).awaitTermination()
    for reviewer_ids in (minutes_by_reviewer, [None]):
        deliver(
            *[
                make_feed_message(100 + n, 420, author=reviewer_id)
                for n, reviewer_id in enumerate(reviewer_ids)
            ]
        )
        alerts.stream_reviewer_bursts(feed, warehouse).awaitTermination()

    bursts = rows(warehouse.read("reviewer_bursts"), "reviewer_id", "messages")
    assert bursts == [("earlier", 20), ("long", 15), ("short", 3)]


def test_late_message_is_tagged_with_rules_as_of_event_time(spark, warehouse, deliver):
    edits = rule_edits(
        spark,
        (1, NOON, '{"overruled": ["cheap"]}'),
        (2, NOON, '{"cost": ["cheap", "eap"]}'),
        (3, NOON + timedelta(minutes=1), "broken"),
    )
    feed = deliver(make_feed_message(1, 5, review_text="cheap"))
    ingest.stream_tag_topics(feed, warehouse, RULES, edits).awaitTermination()
    deliver(
        *[
            make_feed_message(n, minute, review_text="cheap")
            for n, minute in [(1, 5), (2, 0), (3, -1)]
        ]
    )
    run_with_injected_failures(
        lambda: ingest.stream_tag_topics(feed, warehouse, RULES, edits)
    )

    tags = rows(warehouse.read("feed_topics"), "feed_id", "topic", "edit_id")
    assert tags == [(1, "cost", 2), (2, "cost", 2), (3, "price", None)]


def test_search_alerts_fire_for_edits_but_not_redeliveries(
    spark, warehouse, deliver, analyzer
):
    def start_stream():
        searches = create_input_table(
            spark, "review_searches", [{"search_id": 7, "q": "dying battery"}]
        )
        return ingest.stream_search_alerts(feed, warehouse, searches, analyzer)

    text_fields = {"summary": "Batteries", "review_text": "died"}
    feed = deliver(
        make_feed_message(1, **text_fields),
        make_feed_message(2, review_text="batteries died"),
    )
    start_stream().awaitTermination()
    deliver(make_feed_message(1, **text_fields), make_feed_message(3, **text_fields))
    run_with_injected_failures(start_stream)
    assert rows(warehouse.read("search_alerts")) == [(7, 1, "A", "U"), (7, 3, "A", "U")]


def test_streams_keep_running_without_rules_or_searches(
    spark, warehouse, deliver, analyzer
):
    searches = create_input_table(
        spark, "review_searches", [{"search_id": 1, "q": "the"}]
    )
    for feed_id in (1, 2):
        feed = deliver(make_feed_message(feed_id, summary="the", review_text="cheap"))
        ingest.stream_tag_topics(
            feed, warehouse, {}, rule_edits(spark)
        ).awaitTermination()
        ingest.stream_search_alerts(
            feed, warehouse, searches, analyzer
        ).awaitTermination()
        totals.stream_product_totals(
            feed, warehouse, create_clean_products(spark)
        ).awaitTermination()
    assert all(
        warehouse.read(table).isEmpty()
        for table in ("feed_topics", "search_alerts", "feed_totals")
    )


def test_rule_history_can_exceed_settings_row_limit(
    spark, warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(settings, "MAX_SETTING_ROWS", 100)
    documents = [
        json.dumps({f"t{n}": [f"k{n}-{k}." for k in range(30)]}) for n in range(50)
    ]
    edits = rule_edits(
        spark, *[(n, NOON + timedelta(n), text) for n, text in enumerate(documents)]
    )
    feed = deliver(make_feed_message(1, 7 * 24 * 60, review_text="k6-1. k7-2. k8-3."))
    ingest.stream_tag_topics(feed, warehouse, RULES, edits).awaitTermination()
    assert rows(warehouse.read("feed_topics"), "topic", "edit_id") == [("t7", 7)]
