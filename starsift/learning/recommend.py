"""Recommend products from item-to-item co-occurrence in reviewers' like histories.

The model estimates the transition probability from one liked product to another (a *link*) from how
often the two were liked close together. Estimates are smoothed towards global popularity, which
matters most for products with few likes. There is no minimum support for likes or links. A
reviewer's score for a product is the maximum transition probability from any of their likes.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.common.concurrent import run_concurrently
from starsift.common.ranking import add_row_numbers, top_per_group
from starsift.common.scratch import materialize
from starsift.common.skew import skew_join
from starsift.learning.results import TRAINING_CUTOFF, ModelResult
from starsift.operators.reviews import drop_undated, filter_sentiment
from starsift.schemas import POSITIVE, REVIEW_KEY

# Weight of the popularity prior, in observed transitions. Mass discounted from links is added to it.
_SMOOTHING = 50

# Long ranges are exploded in chunks of this size so that no single task processes a whole range.
PIECE = 10_000

# Maximum number of products in a history collected into one row. Longer histories stay distributed.
GATHERED_HISTORY = 2000


@dataclass(frozen=True)
class _RecommenderModel:
    """Outputs of ``_compute_popularity`` and ``_compute_transition_probabilities``."""

    popularity: DataFrame
    links: DataFrame
    products: DataFrame


def recommend_products(
    reviews: DataFrame,
    limit: int = 10,
    training_cutoff: date = TRAINING_CUTOFF,
    window_size: int = 3,
) -> ModelResult:
    """Recommend the top ``limit`` unreviewed products to each reviewer with a like before the cutoff.

    Two likes co-occur if they are at most ``window_size`` positions apart in a reviewer's full
    history. A hit is a reviewer who later likes one of their recommendations. Hits are reported
    for both the model and a popularity baseline.
    """
    dated_reviews = drop_undated(reviews)
    is_training = col("review_date") < training_cutoff
    liked_on = F.min(when(col("sentiment") == POSITIVE, col("review_date")))
    interactions = dated_reviews.groupBy(*REVIEW_KEY, is_training.alias("trains"))
    interactions = materialize(interactions.agg(liked_on.alias("liked_on")))
    seen = interactions.filter("trains").drop("trains")
    later_likes = interactions.filter("not trains and liked_on is not null").select(
        *REVIEW_KEY
    )

    likes = seen.filter(isnotnull("liked_on"))
    popularity = _compute_popularity(likes)
    # Over-fetch: each like links to up to 2 * window_size neighbours that its reviewer has already seen.
    transition_tables = _compute_transition_probabilities(
        _count_cooccurrences(likes, window_size), popularity, limit + 2 * window_size
    )
    recommendations = _build_recommendations(
        seen, _RecommenderModel(popularity, *transition_tables), limit
    )

    hit_count_jobs = [
        partial(_count_hits, recommendations, asins, later_likes)
        for asins in ("best.asin", "most_liked")
    ]
    hits, baseline_hits = run_concurrently(reviews.sparkSession, *hit_count_jobs)
    rows = recommendations.select("reviewer_id", posexplode("best"))
    rows = rows.selectExpr("reviewer_id", "pos + 1 as place", "col.asin", "col.score")
    return ModelResult(rows, {"hits": hits, "baseline_hits": baseline_hits})


def _build_recommendations(
    seen: DataFrame, model: _RecommenderModel, limit: int
) -> DataFrame:
    """Return each reviewer's top unseen products by score (``best``) and popularity (``most_liked``).

    The top few links per like almost always suffice, so the cost is linear in the number of likes.
    """
    history_sizes = seen.groupBy("reviewer_id").count()
    heavy_reviewers = materialize(
        history_sizes.filter(col("count") > GATHERED_HISTORY).select("reviewer_id")
    )
    short_histories = skew_join(seen, heavy_reviewers, ["reviewer_id"], "left_anti")
    recommendations = materialize(
        _recommend_from_top_links(short_histories, model, limit)
    )
    finalized = recommendations.filter("is_decided").drop("is_decided")
    fallback_reviewers = materialize(
        heavy_reviewers.union(
            recommendations.filter("not is_decided").select("reviewer_id")
        )
    )
    if fallback_reviewers.isEmpty():
        return finalized
    fallback_histories = materialize(
        skew_join(seen, fallback_reviewers, ["reviewer_id"], "left_semi")
    )
    return finalized.unionByName(
        materialize(_recommend_with_pruning(fallback_histories, model, limit))
    )


def _recommend_from_top_links(
    seen: DataFrame, model: _RecommenderModel, limit: int
) -> DataFrame:
    """Build recommendations from each liked product's top links (``head``).

    ``is_decided`` is true when no lower-ranked link could change the result.
    """
    top_products = model.popularity.filter(col("rank") <= GATHERED_HISTORY + limit)
    top_products = top_products.agg(
        sort_array(collect_list(struct("rank", "share", "asin")))
    ).scalar()
    is_like = isnotnull("liked_on")
    top_links = model.products.select("asin", "leftover", "head", "next")
    seed_items = skew_join(seen.filter(is_like), top_links, ["asin"], "left").fillna(
        {"leftover": 1.0}
    )
    interactions = seed_items.unionByName(
        seen.filter(~is_like), allowMissingColumns=True
    )
    # Repartition first: map-side aggregation would sort wide rows and barely reduce the row count.
    histories = interactions.repartition("reviewer_id").groupBy("reviewer_id")
    histories = histories.agg(
        collect_list("asin").alias("seen"),
        F.max("leftover").alias("leftover"),
        flatten(collect_list("head")).alias("linked"),
        F.min("next").alias("next"),
    )

    def take_top_unseen(array_col: str) -> Column:
        asins = F.slice(array_except(f"{array_col}_asins", "seen"), 1, limit)
        find_position = partial(array_position, f"{array_col}_asins")
        return transform(
            asins, lambda asin: element_at(array_col, find_position(asin).cast("int"))
        )

    def to_popularity_candidate(product: Column) -> Column:
        return _candidate_sort_key(
            col("leftover") * product["share"], product["rank"], product["asin"]
        )

    def to_recommendation(candidate: Column) -> Column:
        return struct(
            candidate["asin"].alias("asin"), (-candidate["cost"]).alias("score")
        )

    recommendations = (
        histories.filter(isnotnull("leftover"))
        .withColumn("top", F.slice(top_products, 1, size("seen") + limit))
        .withColumn("top_asins", col("top.asin"))
        .withColumn(
            "favourites", transform(take_top_unseen("top"), to_popularity_candidate)
        )
        .withColumn("offers", sort_array(concat("linked", "favourites")))
        .withColumn("offers_asins", col("offers.asin"))
        .withColumn("best", take_top_unseen("offers"))
    )
    outranks_next_link = (get("best", limit - 1) <= col("next")).eqNullSafe(True)
    return recommendations.select(
        "reviewer_id",
        transform("best", to_recommendation).alias("best"),
        col("favourites.asin").alias("most_liked"),
        (isnull("next") | outranks_next_link).alias("is_decided"),
    )


def _candidate_sort_key(score: Column, rank: Column, asin: Column) -> Column:
    """Build a struct that sorts candidates by descending score, then by popularity rank."""
    return struct((-score).alias("cost"), rank.alias("rank"), asin.alias("asin"))


def _recommend_with_pruning(
    seen: DataFrame, model: _RecommenderModel, limit: int
) -> DataFrame:
    """Build recommendations for histories of any length.

    The top links give a lower bound (``floor``) on a reviewer's final scores. A product's remaining
    links are expanded only if the best of them meets that bound.
    """
    candidate_limits = materialize(
        seen.groupBy("reviewer_id").agg((count("*") + limit).alias("wanted"))
    )
    products = model.products.withColumn("depth", size("head")).drop("head")
    seed_items = skew_join(
        seen.filter(isnotnull("liked_on")), candidate_limits, ["reviewer_id"]
    )
    seed_items = materialize(
        skew_join(seed_items, products, ["asin"], "left").fillna({"leftover": 1.0})
    )

    top_per_reviewer = partial(top_per_group, group=["reviewer_id"], limit=limit)
    score_order = [desc("score"), "rank"]
    lower_bounds = top_per_reviewer(
        _score_candidates(seed_items, seen, model), order=score_order
    )
    lower_bounds = lower_bounds.filter(col("place") == limit).selectExpr(
        "reviewer_id", "score as floor"
    )
    depth = when(-col("next.cost") < col("floor"), col("depth")).otherwise(
        col("wanted")
    )
    seed_items = skew_join(
        seed_items, materialize(lower_bounds), ["reviewer_id"], "left"
    )
    candidates = _score_candidates(seed_items.withColumn("depth", depth), seen, model)

    ranked_items = sort_array(collect_list(struct("place", "asin", "score")))
    top_scored = top_per_reviewer(candidates, order=score_order).groupBy("reviewer_id")
    top_scored = top_scored.agg(
        transform(ranked_items, lambda item: item.dropFields("place")).alias("best")
    )
    most_liked = top_per_reviewer(candidates, order=["rank"]).groupBy("reviewer_id")
    return top_scored.join(
        most_liked.agg(collect_list("asin").alias("most_liked")), "reviewer_id"
    )


def _score_candidates(
    seed_items: DataFrame, seen: DataFrame, model: _RecommenderModel
) -> DataFrame:
    """Return each reviewer's unseen candidate products with their ``score`` and ``rank``.

    Candidates are the top ``wanted`` products by popularity and the top ``depth`` links of each
    liked product. Entries beyond either cutoff score below those taken from the same list.
    """
    last_link = least("last", col("first") + col("depth") - 1)
    link_candidates = skew_join(
        _numbers(seed_items, col("first"), last_link, "link"), model.links, ["link"]
    )

    backoff_weights = seed_items.groupBy("reviewer_id", "wanted").agg(
        F.max("leftover").alias("leftover")
    )
    popular_candidates = _numbers(
        materialize(backoff_weights), lit(1), col("wanted"), "rank"
    )
    popular_candidates = skew_join(popular_candidates, model.popularity, ["rank"])
    popular_candidates = popular_candidates.withColumn("score", _popularity_score())

    # Exclude seen products in the same shuffle that deduplicates candidates by highest score.
    candidates = link_candidates.selectExpr(
        "reviewer_id", "target as asin", "score", "rank"
    )
    candidates = candidates.union(popular_candidates.select(candidates.columns))
    candidates_and_seen = candidates.unionByName(
        seen.select(*REVIEW_KEY), allowMissingColumns=True
    )
    deduplicated = candidates_and_seen.groupBy(*REVIEW_KEY).agg(
        F.max("score").alias("score"),
        F.max("rank").alias("rank"),
        bool_or(isnull("rank")).alias("is_seen"),
    )
    return materialize(deduplicated.filter("not is_seen").drop("is_seen"))


def _compute_popularity(likes: DataFrame) -> DataFrame:
    """Compute each liked product's popularity ``rank`` and ``share`` of all likes."""
    shares = likes.groupBy("asin").agg(
        (count("*") / (likes.count() or 1)).alias("share")
    )
    return materialize(add_row_numbers(shares, [desc("share"), "asin"], "rank"))


def _popularity_score() -> Column:
    return col("leftover") * col("share")


def _count_cooccurrences(likes: DataFrame, window_size: int) -> DataFrame:
    """Count (``asin``, ``target``) co-occurrences within ``window_size``, in both directions.

    Likes are self-joined on a global row number, so a history can span any number of partitions.
    """
    numbered = add_row_numbers(
        likes, ["reviewer_id", "liked_on", "asin"], "place"
    ).drop("liked_on")
    next_positions = explode(sequence(col("place") + 1, col("place") + window_size))
    targets = numbered.withColumnRenamed("asin", "target")
    pairs = numbered.withColumn("place", next_positions).join(
        targets, ["place", "reviewer_id"]
    )
    reversed_pair = struct(col("target").alias("asin"), col("asin").alias("target"))
    symmetric_pairs = pairs.select(
        inline(array(struct("asin", "target"), reversed_pair))
    )
    return materialize(symmetric_pairs.groupBy("asin", "target").count())


def _compute_transition_probabilities(
    counts: DataFrame, popularity: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Compute smoothed transition probabilities and return the link and product tables.

    Links are numbered by source product and descending score. Each product row holds its range of
    link numbers, backoff weight (``leftover``), top ``depth`` links (``head``) and ``next`` link,
    if any. Counts use absolute discounting (Ney, Essen and Kneser, 1994), where the discount grows
    with the number of links observed only once.
    """
    num_singletons, num_doubletons = counts.agg(
        *(count_if(col("count") == n) for n in (1, 2))
    ).first()
    discount = (
        num_singletons / (num_singletons + 2 * num_doubletons)
        if num_singletons
        else 0.0
    )
    total = F.sum("count") + _SMOOTHING
    backoff_weight = ((_SMOOTHING + discount * count("*")) / total).alias("leftover")
    totals = materialize(
        counts.groupBy("asin").agg(total.alias("total"), backoff_weight)
    )

    score = (col("count") - discount) / col("total") + _popularity_score()
    links = skew_join(counts, totals, ["asin"])
    links = skew_join(links, popularity.withColumnRenamed("asin", "target"), ["target"])
    links = add_row_numbers(
        links.withColumn("score", score), ["asin", desc("score"), "rank"], "link"
    )
    link_bounds = F.min("link").alias("first"), F.max("link").alias("last")

    grouped_links = top_per_group(links, ["asin"], ["link"], depth + 1).groupBy(
        "asin", "leftover"
    )
    candidates = sort_array(
        collect_list(_candidate_sort_key(col("score"), col("rank"), col("target")))
    )
    top_links = grouped_links.agg(
        F.slice(candidates, 1, depth).alias("head"),
        get(candidates, depth).alias("next"),
    )
    products = materialize(
        top_links.join(links.groupBy("asin").agg(*link_bounds), "asin")
    )
    return links.select("link", "target", "score", "rank"), products


def _numbers(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row over the range [``first``, ``last``], dropping it if ``first`` is null."""
    chunks = rows.withColumn("start", explode(sequence(first, last, lit(PIECE))))
    chunk_range = sequence("start", least(col("start") + PIECE - 1, last))
    return chunks.repartition("reviewer_id", "start").withColumn(
        name, explode(chunk_range)
    )


def _count_hits(lists: DataFrame, asins: str, later_likes: DataFrame) -> int:
    recommendations = lists.select("reviewer_id", col(asins).alias("offered"))
    joined = skew_join(later_likes, recommendations, ["reviewer_id"])
    hits = joined.filter(array_contains("offered", col("asin")))
    return hits.select("reviewer_id").distinct().count()
