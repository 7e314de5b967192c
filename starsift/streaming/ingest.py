"""Streaming jobs that ingest reviews or write per-review results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starsift.common.pruning import push_down_filter
from starsift.common.scratch import materialize
from starsift.common.skew import skew_join
from starsift.functions.keywords import Rules
from starsift.functions.text import Analyzer, review_search_text
from starsift.operators.feed import rows_replaced_by, generate_new_ids
from starsift.operators.reviews import clean_review_values
from starsift.operators.search import match_searches
from starsift.operators.topics import keyword_hits
from starsift.plans.load import REJECTED_REVIEWS, stage_parsed_lines
from starsift.plans.merge import stage_derived, stage_merge
from starsift.schemas import (
    REVIEW_INDEX,
    REVIEW_KEY,
    REVIEW_TOPICS,
    REVIEWS,
    TOPIC_CACHE,
    Table,
)
from starsift.sources.dumps import parse_review_lines
from starsift.sources.rules import rule_history
from starsift.sources.warehouse import Staged, Warehouse
from starsift.streaming.messages import distinct_messages
from starsift.streaming.sink import start_stream

FEED_TOPICS = Table(
    "feed_topics",
    ("feed_id", "topic"),
    {
        "feed_id": "bigint",
        "topic": "string",
        "asin": "string",
        "reviewer_id": "string",
        "edit_id": "bigint",
    },
)

SEARCH_ALERTS = Table(
    "search_alerts",
    ("search_id", "feed_id"),
    {
        "search_id": "bigint",
        "feed_id": "bigint",
        "asin": "string",
        "reviewer_id": "string",
    },
)


def stream_load_reviews(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    analyzer: Analyzer | None = None,
) -> StreamingQuery:
    """Append valid records from a ``dumps.read_lines`` stream to the reviews table with new ids.

    Rejected lines go to the quarantine table. Any existing tag, total, product and index tables
    are updated in the same commit.
    """
    analyzer = analyzer or Analyzer.english()

    def stage_batch(batch_df: DataFrame) -> list[Staged]:
        batch_with_ids = batch_df.withColumn(
            "id", generate_new_ids(warehouse.read(REVIEWS.name))
        )
        staged_tables = stage_parsed_lines(
            warehouse, batch_with_ids, REVIEWS.name, REVIEWS.columns, REJECTED_REVIEWS
        )
        staged_reviews = staged_tables[REVIEWS.name]
        # Parquet is columnar, so the topic cache can reuse the same files with a narrower schema.
        cache = Staged(
            TOPIC_CACHE.name,
            staged_reviews.folder,
            batch_df.select(*TOPIC_CACHE.columns).schema,
        )
        affected_df = warehouse.read_staged(staged_reviews)
        if REVIEW_TOPICS.name in warehouse or REVIEW_INDEX.name in warehouse:
            merged_df = warehouse.snapshot(staged_reviews).read(REVIEWS.name)
            keys = affected_df.select(*REVIEW_KEY).distinct()
            affected_df = materialize(
                rows_replaced_by(keys, push_down_filter(merged_df, "asin", keys))
            )
        return [
            *staged_tables.values(),
            cache,
            *stage_derived(warehouse, staged_reviews, affected_df, analyzer),
        ]

    parsed_df = clean_review_values(parse_review_lines(lines))
    return start_stream(
        parsed_df, warehouse, [REVIEWS], stage_batch, every, serving=True
    )


def stream_serving_tables(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    analyzer: Analyzer | None = None,
) -> StreamingQuery:
    """Upsert each batch of new and edited reviews into all stored tables, as ``merge_feed`` does.

    Each stored review records its latest message, so the streaming query is stateless.
    """
    analyzer = analyzer or Analyzer.english()

    def stage_batch(batch_df: DataFrame) -> list[Staged]:
        return stage_merge(warehouse, materialize(batch_df), analyzer)

    return start_stream(
        feed, warehouse, [REVIEWS], stage_batch, every, serving=True, name="feed"
    )


def stream_tag_topics(
    feed: DataFrame,
    warehouse: Warehouse,
    installed: Rules,
    edits: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Tag each message using the rule version in effect when it was received.

    ``installed`` applies until the first valid edit in ``edits``. Restart the stream to pick up new
    edits. Each batch is searched only for keywords from the versions that apply to its messages.
    """
    versions, keywords = rule_history(installed, edits)
    version = struct("edit_id").alias("version")
    keywords = keywords.dropna(subset="keyword").select(version, "topic", "keyword")

    def stage_batch(batch_df: DataFrame) -> list[Staged]:
        versioned_df = materialize(
            _with_effective_edit_id(materialize(batch_df), versions).select(
                "*", version
            )
        )
        active_keywords = skew_join(
            keywords,
            versioned_df.select("version").distinct(),
            ["version"],
            "left_semi",
        )
        hits = keyword_hits(
            versioned_df, materialize(active_keywords.select("keyword").distinct())
        )
        tags = skew_join(
            hits.drop("review_text"), keywords, ["version", "keyword"], costly=True
        )
        return [
            warehouse.stage(
                FEED_TOPICS.name, tags.select(*FEED_TOPICS.columns).distinct()
            )
        ]

    messages = distinct_messages(feed, *REVIEW_KEY, "received_at", "review_text")
    return start_stream(messages, warehouse, [FEED_TOPICS], stage_batch, every)


def stream_search_alerts(
    feed: DataFrame,
    warehouse: Warehouse,
    searches: DataFrame,
    analyzer: Analyzer,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per (message, saved search) pair where the message matches query ``q``."""

    def stage_batch(batch_df: DataFrame) -> list[Staged]:
        alerts = match_searches(
            materialize(batch_df), review_search_text(), searches, analyzer
        )
        return [
            warehouse.stage(SEARCH_ALERTS.name, alerts.select(*SEARCH_ALERTS.columns))
        ]

    messages = distinct_messages(feed, *REVIEW_KEY, "summary", "review_text")
    return start_stream(messages, warehouse, [SEARCH_ALERTS], stage_batch, every)


def _with_effective_edit_id(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``edit_id`` in effect for each message, using a range join binned by day."""
    dated_df = messages.withColumn("day", to_date("received_at"))
    min_day, max_day = (
        lit(day).cast("date")
        for day in dated_df.agg(F.min("day"), F.max("day")).first()
    )
    start = greatest(to_date("since"), min_day)
    end = least(to_date("until"), max_day)
    days = when(min_day.isNotNull() & (start <= end), sequence(start, end))
    joined_df = skew_join(
        dated_df, materialize(versions.withColumn("day", explode(days))), ["day"]
    )
    is_out_of_range = expr("received_at < since OR received_at >= until").eqNullSafe(
        True
    )
    return joined_df.filter(~is_out_of_range).select(*messages.columns, "edit_id")
