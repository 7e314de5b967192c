"""Cluster near duplicates with b-bit MinHash, without enumerating all pairs within a group.

Documents with identical shingle sets form one *node*. Nodes whose signatures match in a band share
an LSH *bucket*. Groups are then merged iteratively. In each pass, a node selects the few candidates
from other groups that are most similar by packed signature. Candidates are verified against the
full shingle sets, and verified pairs merge their groups. Pairs within a group are never compared
again, so a large group of duplicates costs a few comparisons per member. An upper bound on the
similarity, computed with one extra popcount, prunes near misses before verification.

A node is removed from a bucket once all its candidates there are resolved. The search limits are
relaxed as the remaining work or the success rate drops, until no candidates are deferred. The
resulting groups are therefore identical to those from verifying every candidate.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    isnull,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from starsift.common.components import connected_components
from starsift.common.scratch import materialize, materialize_result
from starsift.common.skew import many_to_many_join, skew_join
from starsift.llm import minhash
from starsift.llm.blocks import map_text_blocks
from starsift.llm.bucket_search import SKETCH_COLUMNS, SearchLimits, propose_partners
from starsift.llm.rows import join_by_row_key, row_key

# Levels range from a shallow search, enough for dense clusters, to exhaustive verification.
EFFORTS = (
    SearchLimits(16, 1, 3),
    SearchLimits(256, 3, 3),
    SearchLimits(256, None, 3),
    SearchLimits(256, None, None),
)

# Repeat a search level while it yields at least this many verified edges per deferred node.
_MIN_SUCCESS = 0.1

# Skip lower levels once the pending comparisons or verifications per member are within these limits.
CHEAP_COMPARISONS = 768
_CHEAP_CONFIRMATIONS = 3


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Group near duplicates and add ``n_shingles``, ``component_id`` and ``kept`` columns.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, and each connected component is a group. There are no false positives. A pair at
    the threshold is missed with probability ``miss_rate``, and more similar pairs far less often.

    ``component_id`` is the smallest id in the group, with nulls ordered last, and ``kept`` flags
    the rows with that id. A document with no words forms its own group.
    """
    groups = _find_duplicate_groups(docs, threshold, shingle_words, miss_rate)
    component_id = col("first.doc_id").alias("component_id")
    result = join_by_row_key(
        docs, row_key("text"), groups.select("key", "n_shingles", component_id)
    )
    return result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, even with duplicate ids or rows."""
    groups = _find_duplicate_groups(docs, threshold, shingle_words, miss_rate)
    canonical_keys = materialize(groups.filter("key = first").select("key", "copies"))
    rows = docs.select(row_key("text").alias("key"), struct("*").alias("row"))
    result = skew_join(rows, canonical_keys.filter("copies = 1"), ["key"], "left_semi")
    dup_keys = materialize(canonical_keys.filter("copies > 1"))
    if not dup_keys.isEmpty():
        result = result.union(
            skew_join(rows, dup_keys, ["key"], "left_semi").dropDuplicates(["key"])
        )
    return result.select("row.*")


def _find_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int, miss_rate: float
) -> DataFrame:
    """Return ``copies``, ``n_shingles`` and the group's canonical key (``first``) per row key."""
    if not 0.5 <= threshold <= 1:
        raise ValueError("the threshold must be from 0.5 to 1")
    n_bands = minhash.required_bands(threshold, miss_rate)
    texts = docs.select(row_key("text").alias("key"), "text")
    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))

    def build_groups() -> DataFrame:
        sketches = materialize(_compute_sketches(texts, shingle_words, n_bands))
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(
                min_key.alias("key"),
                *(any_value(name).alias(name) for name in SKETCH_COLUMNS),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        labels = _cluster_nodes(nodes, texts, threshold, shingle_words)
        labeled = materialize(
            _with_component_labels(nodes.drop(*SKETCH_COLUMNS), labels)
        )
        canonical_keys = materialize(
            labeled.groupBy("component").agg(min_key.alias("first"))
        )
        by_digest = skew_join(labeled, canonical_keys, ["component"]).select(
            "set_digest", "first"
        )
        rows = sketches.groupBy("key", "set_digest", "n_shingles").agg(
            count("*").alias("copies")
        )
        joined = skew_join(
            rows, materialize(by_digest), ["set_digest"], "left", costly=True
        )
        return joined.drop("set_digest").withColumn("first", coalesce("first", "key"))

    return materialize_result(docs.sparkSession, build_groups)


def _compute_sketches(texts: DataFrame, shingle_words: int, n_bands: int) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> dict[str, object]:
        shingle_sets = minhash.build_shingle_sets(block["text"], shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_digest": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "signature": list(minhash.compute_signatures(shingle_sets, n_bands)),
            "parities": [
                minhash.compute_parity_sketch(shingles) for shingles in shingle_sets
            ],
        }

    schema = "n_shingles bigint, set_digest binary, signature array<bigint>, parities array<bigint>"
    return map_text_blocks(texts, sketch_block, schema)


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's ``component`` label, defaulting to its own ``node`` id if it is unlinked."""
    joined = skew_join(df, labels, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the ``component`` label of every ``node`` that shares a bucket with another node."""
    members = nodes.select("node", posexplode("signature").alias("band", "word"))
    members = members.select("node", "band", xxhash64("band", "word").alias("bucket"))
    sizes = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("main")
    )
    buckets = materialize(
        sizes.filter("size > 1").withColumn("outsiders", col("size") - 1)
    )
    members = materialize(skew_join(members, buckets, ["bucket"], "left_semi"))

    active = materialize(
        nodes.join(members.select("node").distinct(), "node").drop("set_digest")
    )
    texts = skew_join(texts, active.select("key", "node"), ["key"]).select(
        "node", "text"
    )
    texts = materialize(texts.distinct())
    labels = active.select("node", col("node").alias("component"))
    members = members.withColumn("component", col("node"))

    n_members, level = members.count(), 0
    if _count_pending_pairs(buckets) > CHEAP_COMPARISONS * n_members:
        isolated_nodes = _find_isolated_nodes(texts, threshold, shingle_words)
        members = materialize(skew_join(members, isolated_nodes, ["node"], "left_anti"))
        buckets = _find_unresolved_buckets(members)

    while n_pending_pairs := _count_pending_pairs(buckets):
        if n_pending_pairs <= CHEAP_COMPARISONS * n_members:
            level = max(
                level, 3 if n_pending_pairs <= _CHEAP_CONFIRMATIONS * n_members else 2
            )
        candidates = propose_partners(
            members, buckets, active, threshold, EFFORTS[level]
        )
        candidates = materialize(candidates)
        edges = _verify_candidates(candidates, texts, threshold, shingle_words)
        labels = _merge_components(labels, edges)

        deferred = candidates.filter("put_off").select("node", "put_off")
        if not (n_deferred := deferred.count()):
            break
        if edges.count() < _MIN_SUCCESS * n_deferred:
            level += 1
        joined = skew_join(
            skew_join(members, buckets, ["bucket"]), deferred, ["node"], "left"
        )
        unresolved = joined.filter("put_off OR component = main").select(
            "node", "band", "bucket"
        )
        members = materialize(_with_component_labels(unresolved, labels))
        buckets = _find_unresolved_buckets(members)
    return labels


def _count_pending_pairs(buckets: DataFrame) -> float:
    """Count the comparisons needed to resolve all buckets in a single pass."""
    return (
        buckets.agg(F.sum(col("outsiders").cast("double") * col("size"))).first()[0]
        or 0
    )


def _find_isolated_nodes(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Find nodes with too many unique shingles to reach ``threshold`` with any other node.

    Pages that share a long template produce huge buckets, which this prunes in linear time.
    """

    def shingle_block(block: pa.RecordBatch) -> dict[str, object]:
        shingle_sets = minhash.build_shingle_sets(block["text"], shingle_words)
        return {"shingles": [shingles.view(np.int64) for shingles in shingle_sets]}

    shingled = map_text_blocks(texts, shingle_block, "shingles array<bigint>")
    postings = shingled.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    node_aggs = [F.min(name).alias(name) for name in ("node", "size")]
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("holders"), *node_aggs
    )
    unique_counts = shingle_counts.filter("holders = 1").groupBy("node", "size").count()
    shared_fraction = (col("size") - col("count")) / col("size")
    return materialize(unique_counts.filter(shared_fraction < threshold).select("node"))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Find buckets that still have nodes outside their largest (``main``) component."""
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        max_by("component", struct("count", "component")).alias("main"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return materialize(buckets.filter("outsiders > 0"))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return component edges for candidates whose exact Jaccard similarity meets ``threshold``."""
    numerator, denominator = (
        Fraction(str(threshold)).limit_denominator(10**6).as_integer_ratio()
    )

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return denominator * n_shared >= numerator * (len(left) + len(right) - n_shared)

    def compare(block: pa.RecordBatch) -> dict[str, object]:
        sides = [
            minhash.build_shingle_sets(block[side], shingle_words)
            for side in ("text", "other")
        ]
        return {"linked": list(map(meets_threshold, *sides))}

    pair = expr(
        "struct(node, partner, component AS source, partner_component AS target)"
    )
    pairs = materialize(
        candidates.select("node", "component", inline("partners"))
        .groupBy(least("node", "partner"), greatest("node", "partner"))
        .agg(F.min(pair).alias("pair"))
        .select("pair.*")
    )
    # Few nodes have candidates in later passes, so their texts can be broadcast to avoid a shuffle.
    source_texts = skew_join(
        texts, pairs.select("node").distinct(), ["node"], "left_semi"
    )
    with_partner_text = many_to_many_join(
        pairs, texts.toDF("partner", "other"), ["partner"]
    )
    text_pairs = skew_join(with_partner_text, materialize(source_texts), ["node"])
    compared = map_text_blocks(
        text_pairs, compare, "linked boolean", consumed=("text", "other")
    )
    return materialize(compared.filter("linked").select("source", "target"))


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel nodes so that components connected by ``edges`` share one label."""
    merged = connected_components(edges).toDF("component", "merged")
    component = coalesce("merged", "component").alias("component")
    return materialize(
        skew_join(labels, merged, ["component"], "left").select("node", component)
    )
