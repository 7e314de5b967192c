"""Test the iterative and pairwise jobs against brute-force Python reference implementations."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random
from statistics import fmean
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, spark_partition_id, xxhash64

from starsift.common import components
from starsift.common.settings import create_local_table
from starsift.operators import co_reviews, graph
from starsift.operators.ratings import bias_adjusted_ratings
from tests.support import (
    create_clean_products,
    make_review,
    create_clean_reviews,
    rows,
    settings,
)


def close(value):
    return pytest.approx(value, rel=1e-10)


def reference_page_rank(products):
    links = {product.asin: set() for product in products}
    for product in products:
        also_bought = (product.related and product.related.also_bought) or []
        links[product.asin].update(set(also_bought) & links.keys() - {product.asin})
    scores = dict.fromkeys(links, 1 / len(links))
    for _ in range(20):
        contributions = Counter()
        for source, targets in links.items():
            for target in targets or links:
                contributions[target] += scores[source] / len(targets or links)
        scores = {
            asin: 0.15 / len(links) + 0.85 * contributions[asin] for asin in links
        }
    in_degrees = Counter(target for targets in links.values() for target in targets)
    return [(asin, close(scores[asin]), in_degrees[asin]) for asin in sorted(links)]


def reference_adjusted_ratings(reviews):
    rated_reviews = [row for row in reviews if row.overall is not None]
    global_mean = fmean(row.overall for row in rated_reviews)
    by_product = defaultdict(list)
    by_reviewer = defaultdict(list)
    for row in rated_reviews:
        by_product[row.asin].append((row.reviewer_id, row.overall))
        by_reviewer[row.reviewer_id].append((row.asin, row.overall))

    def fit_biases(groups, other_bias):
        return {
            key: sum(
                rating - global_mean - other_bias[other_key]
                for other_key, rating in group
            )
            / (len(group) + 5)
            for key, group in groups.items()
        }

    reviewer_bias = dict.fromkeys(by_reviewer, 0.0)
    for _ in range(10):
        product_bias = fit_biases(by_product, reviewer_bias)
        reviewer_bias = fit_biases(by_reviewer, product_bias)
    return [
        (
            asin,
            len(group),
            close(fmean(rating for _, rating in group)),
            close(global_mean + product_bias[asin]),
        )
        for asin, group in sorted(by_product.items())
    ]


def test_link_rank_matches_reference_on_sample_data(sample):
    assert rows(graph.product_link_rank(sample.products)) == reference_page_rank(
        sample.products.collect()
    )


def test_link_rank_matches_reference_on_edge_cases(awkward, nothing_is_small):
    assert rows(graph.product_link_rank(awkward.products)) == reference_page_rank(
        awkward.products.collect()
    )


@pytest.mark.parametrize("links", [{"A": "B", "B": "A", "C": "A"}, {"A": "", "B": ""}])
def test_link_rank_with_no_or_only_dangling_nodes(spark, links):
    records = [
        {"asin": asin, "related": {"also_bought": list(targets)}}
        for asin, targets in links.items()
    ]
    products = create_clean_products(spark, *records)
    assert rows(graph.product_link_rank(products)) == reference_page_rank(
        products.collect()
    )


def test_adjusted_ratings_match_reference_on_sample_data(sample):
    assert rows(bias_adjusted_ratings(sample.reviews)) == reference_adjusted_ratings(
        sample.reviews.collect()
    )


def test_adjusted_ratings_match_reference_on_edge_cases(awkward, nothing_is_small):
    expected = reference_adjusted_ratings(awkward.reviews.collect())
    assert rows(bias_adjusted_ratings(awkward.reviews)) == expected


def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain_edges = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(300)]
    star_edges = [("hub", f"h{n}") for n in range(150)]
    edges = chain_edges + star_edges + [("x", "xy"), ("xy", "x")]
    Random(2).shuffle(edges)
    merge_spy = Mock(wraps=components._merge_into_leaders)
    monkeypatch.setattr(components, "_merge_into_leaders", merge_spy)
    monkeypatch.setattr(components, "MAX_TASK_NODES", 20)

    edges_df = create_local_table(spark, edges, "source string, target string")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        labels = components.connected_components(edges_df)

    members = defaultdict(list)
    for node, component in rows(labels):
        members[component].append(node[0])
    assert sorted(members.values()) == [["c"] * 301, ["h"] * 151, ["x"] * 2]
    assert 1 < merge_spy.call_count <= 8


@pytest.mark.parametrize(
    ("prolific", "ordinary"),
    [(1, 60), (3, 40), (70, 20)],
    ids=["one bot", "bots that share products", "more bots than bits"],
)
def test_co_review_counts_are_exact_with_prolific_reviewers(
    spark, nothing_is_small, prolific, ordinary
):
    rng = Random(prolific)
    catalogue = [f"P{n:02d}" for n in range(80)]
    basket_sizes = [rng.randint(9, 200 // (2 + prolific) + 12) for _ in range(prolific)]
    basket_sizes += [rng.randint(1, 8) for _ in range(ordinary)]
    baskets = [rng.sample(catalogue, size) for size in basket_sizes]
    records = [
        make_review(asin, f"U{n}")
        for n, basket in enumerate(baskets)
        for asin in basket
    ]

    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for asin in catalogue:
        candidates = sorted(
            (-pair_counts[asin, other], other)
            for other in catalogue
            if pair_counts[asin, other] >= 2
        )
        expected += [
            (asin, rank, other, -n)
            for rank, (n, other) in enumerate(candidates[:3], start=1)
        ]

    reviews = create_clean_reviews(
        spark,
        *records,
        *records[:30],
        make_review(None, "U0"),
        make_review("P00", None),
    )
    assert (
        rows(co_reviews.co_reviewed_products(reviews, limit=3, block_size=8))
        == expected
    )


def test_block_cross_join_pairs_63_bit_masks_once_in_balanced_partitions(spark):
    mask = shiftrightunsigned(xxhash64("id"), 1).alias("mask")
    product_masks = spark.range(2000).select(
        F.hex("id").alias("asin"), mask, lit(1).alias("place")
    )
    pairs = co_reviews._block_cross_join(product_masks)
    partition_sizes = [
        size for _, size in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 2000
    assert max(partition_sizes) < 3 * sum(partition_sizes) / min(
        8, spark.sparkContext.defaultParallelism
    )
