"""Prune a large table before a selective join, using predicate pushdown or a Bloom filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starsift.common.sizing import get_broadcast_threshold, estimated_bytes, is_small

# Maximum number of values in an IN filter pushed down to the Parquet reader.
MAX_PUSHED_VALUES = 1000

# The Bloom filter is a table of 64-bit words, one per this many bytes of keys, capped by the
# broadcast threshold.
_KEY_BYTES_PER_WORD = 32
_ROW_BYTES = 16
_MIN_WORDS = 1 << 10

# Above this ratio the filter saturates: most bits in each word would be set.
_MAX_KEY_BYTES_PER_WORD = 256


def push_down_filter(table: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Push the distinct values in ``values_df`` down to the Parquet reader, if there are few enough.

    The reader can then skip most of a table sorted by ``column``; a join alone needs a full scan.
    """
    values = [
        row[0]
        for row in values_df.select(column).distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    return (
        table.filter(col(column).isin(values))
        if len(values) <= MAX_PUSHED_VALUES
        else table
    )


def split_by_keys(
    table: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows whose key may be in ``other`` and rows whose key definitely is not.

    A batch of changes is often too large to broadcast but much smaller than its target table. A
    Bloom filter needs only a few bits per key and avoids shuffling almost all non-matching rows.

    If ``other`` is small enough to broadcast or too large for a Bloom filter, all rows are returned
    in the first DataFrame.
    """
    size_bytes = estimated_bytes(other)
    num_words = max(
        min(
            size_bytes // _KEY_BYTES_PER_WORD,
            get_broadcast_threshold(other) // _ROW_BYTES,
        ),
        _MIN_WORDS,
    )
    if is_small(other) or size_bytes > num_words * _MAX_KEY_BYTES_PER_WORD:
        return table, table.limit(0)

    digest = xxhash64(*keys)
    word_index = pmod(shiftright(digest, 18), lit(num_words))
    mask = (
        _digest_bit_mask(digest, 0)
        .bitwiseOR(_digest_bit_mask(digest, 6))
        .bitwiseOR(_digest_bit_mask(digest, 12))
    )

    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = table.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.select(table.columns), unmatched.select(table.columns)


def _digest_bit_mask(digest: Column, start: int) -> Column:
    """Return a single-bit mask, indexed by the six bits of ``digest`` at offset ``start``."""
    position = shiftright(digest, start).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)
