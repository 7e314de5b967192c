"""Skew-resistant joins that salt hot keys to keep partitions balanced.

Aggregations need no salting, because Spark partially aggregates rows before the shuffle. Joins
do: adaptive execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case when one side is aggregated on the join key.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starsift.common.columns import named, unique_column_name
from starsift.common.scratch import materialize
from starsift.common.sizing import (
    is_small,
    is_tiny,
    get_shuffle_partitions,
    estimate_partitions,
)

# Keys are counted in this many hash buckets per shuffle partition, regardless of key cardinality.
_BUCKETS_PER_TASK = 64

# Hot keys are salted into slices of a quarter of the average partition size, with a minimum row count.
_SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 5000

# Types that cannot be hashed, or whose value may depend on the order in which rows were aggregated.
_UNSTABLE_TYPES = re.compile(r"\b(map|array|variant|double|float)\b")


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, with a ``lookup`` that has few rows per key.

    A small lookup is broadcast. Otherwise the join keys of ``facts`` are counted first. Hot keys
    are then salted across several tasks, and their lookup rows are replicated for each salt value.
    ``how`` is inner, left, left_semi or left_anti. Set ``costly`` if recomputing the join keys of
    ``facts`` would be more expensive than materializing it.
    """
    if is_small(lookup):
        joined = facts.join(broadcast(lookup), list(keys), how)
    else:
        if costly:
            facts = materialize(facts)
        hot_keys = _HotKeys.count(
            facts, keys, unique_column_name("_salt", facts, lookup)
        )
        joined = (
            hot_keys.split(facts)
            .join(hot_keys.copy(lookup), [*keys, *hot_keys.salt], how)
            .drop(*hot_keys.salt)
        )
    return joined.select(*map(named, dict.fromkeys([*facts.columns, *joined.columns])))


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    A small side is broadcast. Otherwise ``left`` is materialized and both sides are salted, so a
    hot key is spread over a grid of tasks that each join one left slice with one right slice.
    """
    if is_small(right):
        return left.join(broadcast(right), list(keys))
    if is_small(left):
        return broadcast(left).join(right, list(keys))
    left = materialize(left)
    left_hot_keys = _HotKeys.count(left, keys, "_row")
    right_hot_keys = _HotKeys.count(right, keys, "_column")
    left = right_hot_keys.copy(left_hot_keys.split(left))
    right = left_hot_keys.copy(right_hot_keys.split(right))
    salt_cols = [*left_hot_keys.salt, *right_hot_keys.salt]
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


@contextmanager
def repeated_join(
    facts: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins materialized ``facts`` with a lookup, for use in iterative jobs.

    ``facts`` is salted, partitioned, sorted and cached once, so each join shuffles only the lookup.
    """
    hot_keys = _HotKeys.count(facts, keys)
    salted_keys = [*keys, *hot_keys.salt]
    partitioned = hot_keys.split(facts).repartition(
        estimate_partitions(facts), *salted_keys
    )
    cached_facts = partitioned.sortWithinPartitions(*salted_keys).persist()
    try:
        # Spark uses a cache's partitioning and sort order only after the cache is populated.
        cached_facts.count()
        yield lambda lookup: cached_facts.join(
            hot_keys.copy(lookup).hint("merge"), salted_keys
        )
    finally:
        cached_facts.unpersist()


@dataclass(frozen=True)
class _HotKeys:
    """Hash buckets with too many rows for one task, and the number of salt values for each."""

    bucket: Column
    slices: dict[int, int]
    salt_name: str

    @classmethod
    def count(
        cls, df: DataFrame, keys: Sequence[str], salt_name: str = "_salt"
    ) -> "_HotKeys":
        num_partitions = get_shuffle_partitions(df)
        bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK)).cast(
            "int"
        )
        if is_tiny(df):
            return cls(bucket, {}, salt_name)
        # The rollup's null bucket is the grand total. Fewer than ``num_partitions`` other buckets
        # can exceed the average partition size.
        counts = df.select(bucket.alias("bucket")).rollup("bucket").count()
        bucket_sizes = dict(counts.orderBy(desc("count")).take(num_partitions + 1))
        rows_per_slice = max(
            bucket_sizes.pop(None, 0) / num_partitions / _SLICES_PER_TASK,
            MIN_SLICE_ROWS,
        )
        slice_counts = {
            bucket_id: ceil(size / rows_per_slice)
            for bucket_id, size in bucket_sizes.items()
        }
        return cls(
            bucket,
            {b: n for b, n in slice_counts.items() if n > _SLICES_PER_TASK},
            salt_name,
        )

    @property
    def salt(self) -> list[str]:
        """The salt column to add to the join keys, or an empty list if there are no hot keys."""
        return [self.salt_name] if self.slices else []

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt hashes the row's values, to spread a key concentrated in a single file, and its
        input partition id, to spread exact duplicates. Unlike a random salt, it is deterministic
        across task retries.
        """
        if not self.slices:
            return df
        hash_cols = [
            named(name)
            for name, dtype in df.dtypes
            if not _UNSTABLE_TYPES.search(dtype)
        ]
        row_hash = F.hash(spark_partition_id(), *hash_cols)
        return df.withColumn(self.salt_name, pmod(row_hash, self._slices_of_row()))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every salt value of its key."""
        if not self.slices:
            return df
        salt_values = sequence(lit(0), self._slices_of_row() - 1)
        return df.withColumn(self.salt_name, explode(salt_values))

    def _slices_of_row(self) -> Column:
        slice_counts = map_from_arrays(
            lit(list(self.slices)), lit(list(self.slices.values()))
        )
        return when(
            self.bucket.isin(*self.slices), slice_counts[self.bucket]
        ).otherwise(1)
