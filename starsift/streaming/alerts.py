"""Streaming alerts for unusual activity. Late data can create, update or retract an alert."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, to_date, window
from pyspark.sql.streaming import StreamingQuery

from starsift.common.skew import skew_join
from starsift.operators.feed import SESSION_GAP, author_activity, sessionize
from starsift.schemas import NEGATIVE, REVIEW_KEY, Table
from starsift.sources.warehouse import Staged, Warehouse
from starsift.streaming.messages import distinct_messages
from starsift.streaming.sink import start_stream

MIN_SPIKE_COMPLAINTS = 3
MIN_BURST_MESSAGES = 3

NEGATIVE_SPIKES = Table(
    "negative_spikes",
    ("asin", "window_start"),
    {
        "asin": "string",
        "window_start": "date",
        "messages": "bigint",
        "negative": "bigint",
    },
)

REVIEWER_BURSTS = Table(
    "reviewer_bursts",
    ("reviewer_id", "started_at"),
    {
        "reviewer_id": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "messages": "bigint",
        "products": "bigint",
        "negative": "bigint",
    },
)

# Append-only ``author_activity`` output. A key has one row per micro-batch it appeared in.
AUTHOR_ACTIVITY = Table(
    "author_activity",
    ("reviewer_id", "slot", "asin"),
    {
        "reviewer_id": "string",
        "slot": "timestamp_ntz",
        "asin": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "messages": "bigint",
        "negative": "bigint",
    },
)


def stream_negative_spikes(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Flag 7-day windows, sliding daily at midnight, where a product's messages are mostly negative."""
    window_counts = (
        distinct_messages(feed, "asin", "received_at", "sentiment")
        .groupBy("asin", window("received_at", "7 days", "1 day"))
        .agg(
            count("*").alias("messages"),
            count_if(col("sentiment") == NEGATIVE).alias("negative"),
        )
        .select(
            "asin",
            to_date("window.start").alias("window_start"),
            "messages",
            "negative",
        )
    )
    is_not_spike = 2 * col("negative") <= col("messages")

    def stage_batch(batch_df: DataFrame) -> list[Staged]:
        # Counts only increase, so a window below the threshold has no earlier alert to retract.
        candidates = batch_df.filter(col("negative") >= MIN_SPIKE_COMPLAINTS)
        return [
            warehouse.stage_changes(
                NEGATIVE_SPIKES.name, candidates, NEGATIVE_SPIKES.key, is_not_spike
            )
        ]

    return start_stream(window_counts, warehouse, [NEGATIVE_SPIKES], stage_batch, every)


def stream_reviewer_bursts(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Flag sessions in which a reviewer sends at least ``MIN_BURST_MESSAGES`` messages.

    Spark's session windows require a watermark, which would drop a late message that merges two
    sessions. Instead, the sessions a batch can affect are recomputed from the stored activity.
    """

    def stage_batch(batch_df: DataFrame) -> list[Staged]:
        staged_activity = warehouse.stage(
            AUTHOR_ACTIVITY.name, author_activity(batch_df)
        )
        new_activity = warehouse.read_staged(staged_activity)
        min_event_time = new_activity.agg(F.min("first_at")).first()[0]
        if min_event_time is None:
            return []
        bursts = _recompute_bursts(
            warehouse, new_activity, horizon=min_event_time - SESSION_GAP
        )
        name = REVIEWER_BURSTS.name
        key = REVIEWER_BURSTS.key
        return [
            warehouse.stage_changes(name, bursts, key, deleted=isnull("messages")),
            staged_activity,
        ]

    messages = distinct_messages(feed, *REVIEW_KEY, "received_at", "sentiment")
    return start_stream(
        messages, warehouse, [REVIEWER_BURSTS, AUTHOR_ACTIVITY], stage_batch, every
    )


def _recompute_bursts(
    warehouse: Warehouse, new_activity: DataFrame, horizon: datetime
) -> DataFrame:
    """Recompute bursts ending at or after ``horizon`` for the reviewers in ``new_activity``.

    The result includes key-only tombstones for the stored bursts being replaced. Sessions that end
    earlier cannot change, so predicate pushdown can skip the Parquet files of older activity.
    """
    reviewer_ids = new_activity.select("reviewer_id").distinct()

    def read_since(table: Table, column: str, cutoff: datetime) -> DataFrame:
        df = warehouse.read(table.name).filter(_at_or_after(column, cutoff))
        return skew_join(df, reviewer_ids, ["reviewer_id"], "left_semi")

    stale_keys = read_since(REVIEWER_BURSTS, "ended_at", horizon).select(
        *REVIEWER_BURSTS.key
    )
    # A session below the burst threshold spans only a few session gaps, which bounds the lookback.
    start = horizon - MIN_BURST_MESSAGES * SESSION_GAP
    start = min(start, stale_keys.agg(F.min("started_at")).first()[0] or start)

    sessions = sessionize(
        read_since(AUTHOR_ACTIVITY, "last_at", start).unionByName(new_activity)
    )
    is_burst = (col("messages") >= MIN_BURST_MESSAGES) & _at_or_after(
        "ended_at", horizon
    )
    return sessions.filter(is_burst).unionByName(stale_keys, allowMissingColumns=True)


def _at_or_after(column: str, cutoff: datetime) -> Column:
    # Cast from a string because a datetime literal would be interpreted in the system time zone.
    return col(column) >= lit(cutoff.isoformat()).cast("timestamp_ntz")
