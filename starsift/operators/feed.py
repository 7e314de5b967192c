"""Process feed messages: cleaned reviews with a ``feed_id`` and a ``received_at`` timestamp.

Messages are deduplicated by review key, keeping the latest and breaking ties by highest feed id.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from starsift.common.pruning import push_down_filter, split_by_keys
from starsift.common.ranking import top_per_group
from starsift.common.scratch import materialize
from starsift.common.sizing import is_small
from starsift.common.skew import skew_join
from starsift.operators.products import product_stats
from starsift.schemas import NEGATIVE, REVIEW_KEY

MESSAGE_ORDER = ("received_at", "feed_id")

# A longer gap between a reviewer's consecutive messages starts a new session.
SESSION_GAP = timedelta(minutes=30)


def winning_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest message per key, unless ``stored`` already has it or a newer one.

    This makes upserts independent of batch boundaries, batch order and redeliveries.
    """
    latest = _get_latest_messages(messages)
    if "feed_id" not in stored.columns:
        return latest
    from_feed = stored.filter(isnotnull("feed_id"))
    existing = from_feed.select(*REVIEW_KEY, struct(*MESSAGE_ORDER).alias("known"))
    if not is_small(existing):
        latest = materialize(latest)
        existing = rows_replaced_by(latest, existing)
    is_newer = isnull("known") | (struct(*MESSAGE_ORDER) > col("known"))
    return (
        latest.join(existing, list(REVIEW_KEY), "left")
        .filter(is_newer)
        .select(*messages.columns)
    )


def rows_replaced_by(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``stored`` whose review key appears in ``updates``."""
    keys = updates.select(*REVIEW_KEY)
    candidates, _ = split_by_keys(stored, keys, REVIEW_KEY)
    return skew_join(candidates, keys, REVIEW_KEY, "left_semi")


def winners_with_lasting_ids(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``winning_messages``, each with the replaced review's ``id`` or a new one.

    If a key has several stored ids, the highest is kept so that the table's maximum id is never
    reassigned. A single lookup in ``stored`` fetches both the id and the latest message per key.
    """
    latest = materialize(_get_latest_messages(messages))
    version = struct(*MESSAGE_ORDER)
    if "feed_id" not in stored.columns:
        types = dict(messages.dtypes)
        stored = stored.withColumns(
            {name: lit(None).cast(types[name]) for name in MESSAGE_ORDER}
        )
    keys = latest.select(*REVIEW_KEY)
    candidates, _ = split_by_keys(stored, keys, REVIEW_KEY)
    if is_small(keys):
        candidates = skew_join(candidates, keys, REVIEW_KEY, "left_semi")
    max_version = F.max(when(isnotnull("feed_id"), version)).alias("known")
    lookup = materialize(
        candidates.groupBy(*REVIEW_KEY).agg(F.max("id").alias("id"), max_version)
    )

    # Both sides have one row per key, so the join cannot be skewed.
    joined = latest.join(
        broadcast(lookup) if is_small(lookup) else lookup, list(REVIEW_KEY), "left"
    )
    updates = joined.filter(isnull("known") | (version > col("known")))
    return updates.select(
        *messages.columns, coalesce("id", generate_new_ids(stored)).alias("id")
    )


def generate_new_ids(stored: DataFrame) -> Column:
    """Generate a unique id for each row, greater than every id in ``stored``."""
    return monotonically_increasing_id() + (stored.agg(F.max("id")).first()[0] or 0) + 1


def recompute_totals(reviews: DataFrame, changed: DataFrame) -> DataFrame:
    """Recompute ``product_stats`` for the products in ``changed``.

    Totals are rebuilt from scratch, as subtracting a rating from a floating-point sum is inexact.
    """
    products = changed.select("asin").distinct()
    ratings = push_down_filter(reviews, "asin", products)
    if is_small(products):
        return product_stats(skew_join(ratings, products, ["asin"], "left_semi"))
    return product_stats(ratings).join(products, "asin", "left_semi")


def author_activity(messages: DataFrame) -> DataFrame:
    """Aggregate messages by reviewer, product and tumbling time window (``slot``).

    The window duration equals the session gap, so a slot never spans two sessions.
    """
    slot = F.window("received_at", f"{SESSION_GAP.total_seconds():.0f} seconds")
    activity = messages.groupBy("reviewer_id", slot.alias("slot"), "asin").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("*").alias("messages"),
        count_if(col("sentiment") == NEGATIVE).alias("negative"),
    )
    return activity.withColumn("slot", col("slot.start"))


def sessionize(activity: DataFrame) -> DataFrame:
    """Merge the time slots from ``author_activity`` into sessions.

    The window functions run over at most 48 slots per reviewer per day, whatever the message count.
    """
    slots = activity.groupBy("reviewer_id", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    window = Window.partitionBy("reviewer_id").orderBy("slot")
    same_session = col("first_at") <= lag("last_at").over(window) + lit(SESSION_GAP)
    starts = slots.withColumn(
        "start", when(same_session, None).otherwise(col("first_at"))
    )
    sessions = starts.select(
        "reviewer_id", "slot", F.max("start").over(window).alias("started_at")
    )
    return (
        skew_join(activity, sessions, ["reviewer_id", "slot"])
        .groupBy("reviewer_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
            count_distinct("asin").alias("products"),
            F.sum("negative").alias("negative"),
        )
    )


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    order = [desc(name) for name in MESSAGE_ORDER]
    return top_per_group(messages, REVIEW_KEY, order, 1).drop("place")
