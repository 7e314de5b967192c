from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.common.settings import create_local_table
from starsift.llm.curriculum import (
    order_curriculum,
    plan_curriculum,
    allocate_with_caps,
)
from starsift.llm.queries import ramped_schedules, source_mix
from tests.llm.support import collect_and_check_passthrough, with_conflicting_columns
from tests.support import as_if_large, rows


def create_source_documents(spark, records):
    indexed_records = [(n, *record) for n, record in enumerate(records)]
    return with_conflicting_columns(
        create_local_table(
            spark, indexed_records, "doc_id bigint, source string, text string"
        )
    )


def test_allocation_redistributes_excess_until_within_caps():
    weights = np.array([1.0, 2, 3, 0])
    caps = np.array([500.0, 50, 6, 100])
    assert allocate_with_caps(120, weights, caps).tolist() == [64, 50, 6, 0]
    assert allocate_with_caps(900, weights, caps).tolist() == [500, 50, 6, 0]


def test_order_follows_schedules_and_positions_are_word_offsets(spark):
    docs = create_source_documents(
        spark, [("abc"[n % 3], "word " * (1 + n % 7)) for n in range(3000)]
    )
    schedules = {"a": [4, 0, 0], "b": [0, 1, 6], "c": [2]}
    ordered_rows = order_curriculum(
        plan_curriculum(docs, schedules, budget=1.5)
    ).collect()

    times = np.linspace(0, 1, 100_001)
    weights = {
        source: np.interp(times, np.linspace(0, 1, len(schedule)), schedule)
        for source, schedule in schedules.items()
    }
    scale = 1.5 * sum(1 + n % 7 for n in range(3000)) / sum(weights.values()).sum()
    demand = {source: scale * np.cumsum(curve) for source, curve in weights.items()}
    total_demand = sum(demand.values())
    word_counts = Counter()
    for row in ordered_rows:
        assert row.position == pytest.approx(word_counts.total() + row.size / 2, abs=11)
        expected_words = demand[row.source][
            min(np.searchsorted(total_demand, row.position), len(times) - 1)
        ]
        assert word_counts[row.source] + row.size / 2 == pytest.approx(
            expected_words, abs=1
        )
        word_counts[row.source] += row.size
    assert word_counts == pytest.approx(
        {source: curve[-1] for source, curve in demand.items()}, abs=4
    )


def test_plan_is_independent_of_partitioning(spark):
    docs = create_source_documents(
        spark, [("hot" if n % 3 else f"s{n % 4}", "w " * (n % 9)) for n in range(200)]
    )
    expected = rows(plan_curriculum(docs, ramped_schedules), "doc_id", "positions")
    with as_if_large(spark):
        replanned_df = plan_curriculum(docs.repartition(5), ramped_schedules)
        assert rows(replanned_df, "doc_id", "positions") == expected


def test_handles_edge_case_rows_and_schedules(spark):
    docs = create_source_documents(
        spark, [("é", None), ("Z", "a " * 200_000), (None, "a b"), ("Z", " ")]
    )
    plan_df = plan_curriculum(docs.union(docs.filter("doc_id = 2")), ramped_schedules)
    actual = [
        (r.size, r.source_size, r.target, len(r.positions))
        for r in collect_and_check_passthrough(plan_df)
    ]
    large_source = (200_000, 200_004 - 12)
    small_source = (4, 12)
    assert actual == [
        (0, 0, 0, 0),
        (200_000, *large_source, 1),
        *[(2, *small_source, 3)] * 2,
        (0, *large_source, 0),
    ]
    assert (
        order_curriculum(plan_curriculum(docs.limit(0), ramped_schedules)).collect()
        == []
    )
    assert order_curriculum(plan_curriculum(docs, {})).collect() == []
    with pytest.raises(ValueError, match="never negative"):
        plan_curriculum(docs, {"Z": [1, -1]})


def test_query_meets_source_targets_within_half_a_document(
    spark, corpus, corpus_folder
):
    mixed_df = source_mix(spark, corpus_folder).join(corpus("documents"), "doc_id")
    source_stats_df = mixed_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.sum("size")
    )
    _, targets, sampled_words, max_doc_sizes, source_sizes = map(
        np.array, zip(*rows(source_stats_df), strict=True)
    )
    weights = np.resize([1, 2, 3], len(targets))
    assert targets == pytest.approx(source_sizes.sum() * weights / weights.sum())
    assert (np.abs(sampled_words - targets) <= max_doc_sizes / 2).all()
    assert mixed_df.filter("taken > 3 * size").isEmpty()
