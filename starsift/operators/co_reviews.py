"""Find the products that share the most review authors, using exact counts.

Generating product pairs is quadratic in each author's product count, so a few prolific accounts
would dominate the cost. Instead of being dropped, each is assigned one bit in a per-product
bitmask. The popcount of two masks' bitwise AND is the number of shared prolific authors.
"""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from starsift.common.ranking import top_per_group
from starsift.common.scratch import materialize
from starsift.common.sizing import get_shuffle_partitions
from starsift.common.skew import skew_join
from starsift.schemas import REVIEW_KEY

# A single shared author is treated as noise.
MIN_SHARED_AUTHORS = 2

# Authors with more products than this are candidates for the bitmask. Those not assigned a bit have
# their products paired in blocks of this size, each of which can run in a separate task.
BLOCK_SIZE = 256

# Target number of output pairs per join task, regardless of input size.
PAIRS_PER_TASK = 2_000_000

_MASK_BITS = 63


def co_reviewed_products(
    reviews: DataFrame, limit: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``limit`` products for each ``asin``, ranked by ``shared`` author count."""
    edges = materialize(reviews.select(*REVIEW_KEY).distinct())
    authors = materialize(edges.groupBy("reviewer_id").count().filter("count > 1"))
    top_authors = authors.filter(col("count") > block_size).orderBy(
        desc("count"), "reviewer_id"
    )
    prolific_ids = [author.reviewer_id for author in top_authors.take(_MASK_BITS)]

    eligible = (
        edges.groupBy("asin")
        .count()
        .filter(col("count") >= MIN_SHARED_AUTHORS)
        .select("asin")
    )
    edges = skew_join(edges, eligible, ["asin"], "left_semi")
    pairs = _count_pairs(
        edges, authors.filter(~col("reviewer_id").isin(prolific_ids)), block_size
    )
    if prolific_ids:
        pairs = _add_prolific_authors(
            pairs, _build_author_bitmasks(edges, prolific_ids), limit
        )

    candidates = pairs.filter(col("shared") >= MIN_SHARED_AUTHORS)
    top_pairs = top_per_group(
        candidates, ["asin"], [desc("shared"), "other_asin"], limit
    )
    return top_pairs.select("asin", "place", "other_asin", "shared")


def _count_pairs(edges: DataFrame, authors: DataFrame, block_size: int) -> DataFrame:
    """Count the ``authors`` shared by each product pair, returning both directions of the pair."""
    block_counts = authors.select(
        "reviewer_id", F.ceil(col("count") / block_size).alias("blocks")
    )
    edges = materialize(skew_join(edges, block_counts, ["reviewer_id"], costly=True))
    left = edges.select(*REVIEW_KEY, pmod(xxhash64("asin"), "blocks").alias("block"))
    right = edges.select(
        "reviewer_id",
        col("asin").alias("other_asin"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
    )
    num_pairs = authors.agg(F.sum(F.pow("count", 2))).first()[0] or 0
    pairs = _join_for_pairs(left, right, ["reviewer_id", "block"], num_pairs)
    canonical_pairs = pairs.filter("asin < other_asin")
    counts = canonical_pairs.groupBy("asin", "other_asin").agg(
        count("*").alias("shared")
    )
    reversed_pair = struct(
        col("other_asin").alias("asin"), col("asin").alias("other_asin")
    )
    return counts.select(
        inline(array(struct("asin", "other_asin"), reversed_pair)), "shared"
    )


def _build_author_bitmasks(edges: DataFrame, prolific_ids: list[str]) -> DataFrame:
    """Encode each product's prolific authors as a ``mask``; bit 0 is the most prolific author."""
    position = array_position(lit(prolific_ids), col("reviewer_id")).cast("int") - 1
    bit = call_function("shiftleft", lit(1).cast("long"), position)
    prolific_edges = edges.filter(col("reviewer_id").isin(prolific_ids))
    return materialize(prolific_edges.groupBy("asin").agg(bit_or(bit).alias("mask")))


def _add_prolific_authors(pairs: DataFrame, masks: DataFrame, limit: int) -> DataFrame:
    """Add prolific authors to the pair counts, including top pairs that share no other authors."""
    mask_pairs = _top_candidates_by_mask(masks, limit).withColumn("shared", lit(0))
    candidates = pairs.unionByName(mask_pairs).groupBy("asin", "other_asin")
    counts = candidates.agg(F.sum("shared").alias("shared"))
    counts = skew_join(counts, masks, ["asin"], "left", costly=True)
    other_masks = masks.toDF("other_asin", "other_mask")
    counts = skew_join(counts, other_masks, ["other_asin"], "left", costly=True)
    return counts.withColumn(
        "shared", col("shared") + zeroifnull(bit_count(_common_bits()))
    )


def _top_candidates_by_mask(masks: DataFrame, limit: int) -> DataFrame:
    """Return each product's top candidates, ranked by shared prolific authors only.

    Any other product that shares only prolific authors with it ranks below these candidates.
    Products with equal masks differ only by ID, so masks are compared instead of products.
    """
    # Keep one extra candidate because a product may match itself.
    top_k = limit + 1
    masks = masks.filter(bit_count("mask") >= MIN_SHARED_AUTHORS)
    representatives = materialize(top_per_group(masks, ["mask"], ["asin"], top_k))
    shared_count = bit_count(_common_bits())
    candidates = _block_cross_join(representatives).filter(
        shared_count >= MIN_SHARED_AUTHORS
    )
    top_candidates = top_per_group(
        candidates, ["mask"], [shared_count.desc(), "other_asin"], top_k
    )
    pairs = skew_join(
        masks, materialize(top_candidates.select("mask", "other_asin")), ["mask"]
    )
    return pairs.filter("asin != other_asin").select("asin", "other_asin")


def _block_cross_join(representatives: DataFrame) -> DataFrame:
    """Cross join the distinct masks with ``representatives`` over a grid of hash blocks."""
    masks = representatives.filter("place = 1").select("mask")
    num_pairs = masks.count() * representatives.count()
    num_blocks = 2 * ceil(sqrt(_num_partitions_for_pairs(num_pairs, representatives)))
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    left = masks.select("mask", pmod(F.hash("mask"), num_blocks), block_ids)
    right = representatives.select(
        "asin", "mask", block_ids, pmod(F.hash("asin"), num_blocks)
    )
    join_keys = ["row", "column"]
    join_inputs = left.toDF("mask", *join_keys), right.toDF(
        "other_asin", "other_mask", *join_keys
    )
    return _join_for_pairs(*join_inputs, join_keys, num_pairs)


def _num_partitions_for_pairs(num_pairs: float, df: DataFrame) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(df), max(parallelism, ceil(num_pairs / PAIRS_PER_TASK))
    )


def _join_for_pairs(
    left: DataFrame, right: DataFrame, keys: list[str], num_pairs: float
) -> DataFrame:
    """Force a sort-merge join sized by output, so small inputs are not broadcast or coalesced."""
    num_partitions = _num_partitions_for_pairs(num_pairs, left)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )


def _common_bits() -> Column:
    return col("mask").bitwiseAND(col("other_mask"))
