"""Tag reviews with topics.

Tags are assigned per review key, ``(asin, reviewer_id)``. Rows with a duplicate key therefore
share the same topics, although each keeps its own rating.
"""

from functools import reduce
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_get,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    when,
    xxhash64,
)

from starsift.common.costly import compute_once, explode_once
from starsift.common.scratch import materialize
from starsift.common.settings import collect_small_table
from starsift.common.sizing import is_small, repartition_if_small
from starsift.common.skew import skew_join
from starsift.functions.keywords import (
    Rules,
    all_keywords,
    match_keywords,
    match_topics,
)
from starsift.operators.audits import repeated_keys
from starsift.operators.reviews import sentiment_counts, sentiment_sums
from starsift.schemas import REVIEW_KEY, REVIEW_TOPICS

# The topic source: either keyword rules to apply or a precomputed tag table.
Tagging = Rules | DataFrame

_TOPICS_PER_MASK = 63
KEYWORDS_PER_SCAN = 200_000


def tag_rows(reviews: DataFrame, rules: Rules) -> DataFrame:
    """Return one tag per review row and topic matched by that row's text, without a shuffle."""
    tags = explode_once(reviews, match_topics(col("review_text"), rules), "topic")
    return tags.select(*REVIEW_TOPICS.key)


def tag_topics(reviews: DataFrame, rules: Rules) -> DataFrame:
    """Build the tag table of distinct ``(asin, reviewer_id, topic)`` rows."""
    return tag_rows(repartition_if_small(reviews), rules).distinct()


def tag_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two tag tables, setting ``change`` to "added" or "removed" for each differing tag."""
    combined = old.withColumn("new", lit(False)).unionByName(
        new.withColumn("new", lit(True))
    )
    change = when(bool_and("new"), "added").when(~bool_or("new"), "removed")
    return (
        combined.groupBy(*REVIEW_TOPICS.key)
        .agg(change.alias("change"))
        .dropna(subset="change")
    )


def explain_topics(reviews: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``topics`` and ``keywords`` matched by each review's own text."""
    text = col("review_text")
    return repartition_if_small(reviews).withColumns(
        {
            "topics": match_topics(text, rules),
            "keywords": match_keywords(text, all_keywords(rules)),
        }
    )


def aggregate_topics_by_key(reviews: DataFrame, tagging: Tagging) -> DataFrame:
    """Return the sorted ``topics`` and the ``positive`` and ``negative`` counts per review key.

    Stored tags with no matching row in ``reviews`` are kept, with both counts set to zero.
    """
    if isinstance(tagging, DataFrame):
        counts = reviews.groupBy(*REVIEW_KEY).agg(*sentiment_counts())
        joined = counts.join(_topic_lists(tagging), list(REVIEW_KEY), "full").fillna(0)
        return joined.withColumn("topics", coalesce("topics", array()))
    return _aggregate_topic_matches(
        repartition_if_small(reviews), tagging, *sentiment_counts()
    )


def with_topics(reviews: DataFrame, tagging: Tagging) -> DataFrame:
    """Add a ``topics`` column with the sorted topics of each review's key.

    With keyword rules and few duplicate keys, only the topics of those keys are joined, which
    avoids shuffling the reviews. All other rows are tagged directly from their own text.
    """
    if isinstance(tagging, DataFrame):
        joined = skew_join(reviews, _topic_lists(tagging), REVIEW_KEY, "left")
        fallback = array()
    elif is_small(dup_keys := repeated_keys(reviews, REVIEW_KEY)):
        dup_topics = _aggregate_topic_matches(
            skew_join(reviews, dup_keys, REVIEW_KEY, "left_semi"), tagging
        )
        joined = skew_join(
            repartition_if_small(reviews), materialize(dup_topics), REVIEW_KEY, "left"
        )
        fallback = match_topics(col("review_text"), tagging)
    else:
        joined = skew_join(
            reviews, _aggregate_topic_matches(reviews, tagging), REVIEW_KEY, "left"
        )
        fallback = array()
    tagged = compute_once(joined, coalesce("topics", fallback), "topics")
    return tagged.select(*reviews.columns, "topics")


def reviews_with_topic(reviews: DataFrame, tags: DataFrame, topic: str) -> DataFrame:
    """Return the reviews whose key is tagged with ``topic``."""
    tagged_keys = tags.filter(col("topic") == topic).select(*REVIEW_KEY)
    return skew_join(reviews, tagged_keys, REVIEW_KEY, "left_semi")


def topics_with_sentiment(tags: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join tags to reviews on the review key, adding ``sentiment`` (null if unmatched).

    Implemented as the union of an inner join and an anti join, because the skew is on the
    nullable side of the outer join.
    """
    matched = skew_join(reviews.select(*REVIEW_KEY, "sentiment"), tags, REVIEW_KEY)
    unmatched = tags.join(
        reviews.select(*REVIEW_KEY).distinct(), list(REVIEW_KEY), "left_anti"
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


def topic_cooccurrence(reviews: DataFrame, tagging: Tagging) -> DataFrame:
    """Compute the review count, negative count and lift for each pair of co-occurring topics.

    Reviews are pre-aggregated by topic set, so pairs are generated only once per distinct set.
    """
    counts = (
        aggregate_topics_by_key(reviews, tagging)
        .groupBy("topics")
        .agg(*sentiment_sums())
    )
    topic_sets = materialize(counts.withColumn("n", col("positive") + col("negative")))
    exploded = topic_sets.filter("n > 0").select(
        "*", posexplode("topics").alias("index", "topic_a")
    )
    remaining_topics = F.slice("topics", col("index") + 2, size("topics"))
    pairs = (
        exploded.withColumn("topic_b", explode(remaining_topics))
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("n").alias("n"), F.sum("negative").alias("negative"))
    )
    topic_sizes = exploded.groupBy("topic_a").agg(F.sum("n").alias("size_a"))
    total_reviews = topic_sets.agg(F.sum("n")).scalar()
    lift = col("n") / col("size_a") * total_reviews / col("size_b")
    joined = pairs.join(topic_sizes, "topic_a").join(
        topic_sizes.toDF("topic_b", "size_b"), "topic_b"
    )
    return joined.select("topic_a", "topic_b", "n", "negative", lift.alias("lift"))


def keyword_hits(reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per review and ``keyword`` found in its text.

    ``keywords`` must be materialized and deduplicated. Very long keyword lists are split across
    multiple scans to bound memory usage per task.
    """
    num_scans = max(1, ceil(keywords.count() / KEYWORDS_PER_SCAN))

    def scan_bucket(bucket_id: int) -> DataFrame:
        bucket = keywords.filter(pmod(xxhash64("keyword"), lit(num_scans)) == bucket_id)
        keyword_list = [row.keyword for row in collect_small_table(bucket, "keywords")]
        return explode_once(
            reviews, match_keywords(col("review_text"), keyword_list), "keyword"
        )

    return reduce(DataFrame.union, map(scan_bucket, range(num_scans)))


def keyword_hit_counts(reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count the total and negative reviews that contain each distinct ``keyword``."""
    keywords = materialize(keywords.select("keyword").dropna().distinct())
    matches = keyword_hits(repartition_if_small(reviews), keywords).select(
        "keyword", "sentiment"
    )
    hits = matches.unionByName(keywords, allowMissingColumns=True)
    counts = hits.groupBy("keyword").agg(*sentiment_counts())
    return counts.selectExpr(
        "keyword", "positive + negative as hits", "negative as negative_hits"
    )


def _topic_lists(tags: DataFrame) -> DataFrame:
    """Collect a sorted topic array per key, bounded by the number of topics in the rules."""
    return tags.groupBy(*REVIEW_KEY).agg(
        sort_array(collect_set("topic")).alias("topics")
    )


def _aggregate_topic_matches(
    reviews: DataFrame, rules: Rules, *aggregates: Column
) -> DataFrame:
    """Group by review key, returning the ``topics`` matched by any row and the ``aggregates``.

    Topics are shuffled as fixed-width bitmasks, which allows map-side partial aggregation
    regardless of how many rows share a key.
    """
    batches = list(batched(sorted(rules), _TOPICS_PER_MASK)) or [()]
    mask_topics = {
        f"mask_{i}": lit(list(b)).cast("array<string>") for i, b in enumerate(batches)
    }
    matched = compute_once(reviews, match_topics(col("review_text"), rules), "topics")
    masks = {
        mask: _to_mask(col("topics"), names) for mask, names in mask_topics.items()
    }
    aggregated = (
        matched.withColumns(masks)
        .groupBy(*REVIEW_KEY)
        .agg(*[bit_or(mask).alias(mask) for mask in masks], *aggregates)
    )
    topics = concat(
        *[_from_mask(col(mask), names) for mask, names in mask_topics.items()]
    )
    return aggregated.withColumn("topics", topics).drop(*masks)


def _to_mask(topics: Column, topic_names: Column) -> Column:
    """Encode ``topics`` as a bitmask where bit i is ``topic_names[i]``, ignoring other topics."""

    def set_bit(mask: Column, topic: Column) -> Column:
        position = array_position(topic_names, topic).cast("int")
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))

    return shiftrightunsigned(aggregate(topics, lit(0).cast("long"), set_bit), 1)


def _from_mask(mask: Column, topic_names: Column) -> Column:
    return F.filter(topic_names, lambda _, index: bit_get(mask, index) == 1)
