"""Test skew handling. A third of the rows are identical and must not all go to a single task."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lit,
    rand,
    spark_partition_id,
    when,
)

from starsift.common import sizing, skew
from starsift.common.pruning import split_by_keys
from starsift.common.ranking import (
    add_row_numbers,
    range_partition_and_sort,
    top_per_group,
)
from starsift.operators.reviews import assign_review_ids
from tests.support import get_executed_plan, rows, settings

NUM_ROWS = 6000


@pytest.fixture
def facts(spark, nothing_is_small):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 1000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(NUM_ROWS, numPartitions=12).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(1000).select(
        (col("id") % 700).alias("key"), col("id").alias("value")
    )


def max_partition_share(df):
    records = df.withColumn("task", spark_partition_id()).collect()
    hot_key_counts = Counter(row.task for row in records if row.key == 0)
    return max(hot_key_counts.values()) / hot_key_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    assert rows(skew.skew_join(facts, lookup, ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_salted_join_splits_hot_key_across_partitions(facts, lookup):
    joined_df = skew.skew_join(facts, lookup, ["key"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert max_partition_share(joined_df) <= 0.5


def test_salted_join_splits_hot_key_from_single_input_partition(spark, facts, lookup):
    single_partition_df = spark.range(NUM_ROWS, numPartitions=1).withColumn(
        "key", col("id") % 3 * col("id")
    )
    assert (
        max_partition_share(skew.skew_join(single_partition_df, lookup, ["key"])) <= 0.5
    )


def test_lookup_is_broadcast_only_within_threshold(spark, facts, lookup):
    for margin, is_broadcast in [(0, True), (-1, False)]:
        threshold = sizing.estimated_bytes(lookup) + margin
        with settings(spark, {sizing.BROADCAST_SETTING: str(threshold)}):
            assert (
                "Broadcast" in get_executed_plan(skew.skew_join(facts, lookup, ["key"]))
            ) == is_broadcast


def test_many_to_many_join_handles_skew_on_both_sides(spark, facts):
    right_df = spark.range(30, numPartitions=6).select(
        (col("id") % 3 * col("id")).alias("key")
    )
    joined_df = skew.many_to_many_join(facts, right_df, ["key"])
    assert rows(joined_df) == rows(facts.join(right_df, "key"))
    assert max_partition_share(joined_df) <= 0.5


def test_repeated_join_shuffles_only_lookup_side(facts, lookup):
    with skew.repeated_join(facts, ["key"]) as join:
        for right_df in (lookup, lookup.filter("value < 5")):
            assert rows(join(right_df), "key", "value") == rows(
                facts.join(right_df, "key")
            )
            assert (
                "Exchange"
                not in get_executed_plan(join(right_df)).split("InMemoryTableScan")[0]
            )


def test_merge_on_read_splits_hot_key_across_partitions(spark, facts, warehouse):
    changes = spark.range(1).select(col("id").alias("key"), lit(0.0).alias("value"))
    warehouse.commit(add=[warehouse.stage_changes("facts", changes, ["key"])])
    warehouse.commit(add=[warehouse.stage("facts", facts.withColumn("value", rand(1)))])
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, low_skew_thresholds):
        assert max_partition_share(warehouse.read("facts")) <= 0.5


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, facts):
    target_keys = facts.filter("key is null or key between 1 and 20")
    candidate_df, pruned_df = split_by_keys(facts, target_keys, ["key"])
    assert target_keys.exceptAll(candidate_df).isEmpty()
    assert candidate_df.count() < 1.5 * target_keys.count()
    assert rows(candidate_df.union(pruned_df)) == rows(facts)


def test_sort_splits_hot_key_across_partitions(facts):
    assert max_partition_share(range_partition_and_sort(facts, ["key"])) < 0.75


def test_row_numbers_are_contiguous_across_range_partitions(facts):
    numbered_rows = rows(add_row_numbers(facts, [desc_nulls_last("key")], "number"))
    assert [number for number, _ in numbered_rows] == list(range(1, NUM_ROWS + 1))
    assert [key for _, key in numbered_rows] == [
        key for (key,) in reversed(rows(facts))
    ]


def test_review_ids_are_independent_of_input_partitioning_and_order(awkward):
    shuffled_reviews = awkward.reviews.repartition(5).sortWithinPartitions(
        desc("summary")
    )
    assert rows(assign_review_ids(shuffled_reviews)) == rows(
        assign_review_ids(awkward.reviews)
    )


def test_top_per_group_applies_limit_before_shuffle(lookup):
    pre_shuffle_plan = get_executed_plan(
        top_per_group(lookup, ["key"], ["value"], 3)
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_executed_plan(
        sizing.repartition_if_small(spark.range(500_000, numPartitions=1))
    )
    assert "Exchange" not in get_executed_plan(
        sizing.repartition_if_small(spark.range(10**12))
    )
