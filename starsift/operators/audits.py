"""Validate keys and constraints, and profile columns. Audits only report; they never drop rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    octet_length,
    sha2,
    shiftleft,
    spark_partition_id,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from starsift.common.scratch import materialize
from starsift.common.sizing import repartition_if_small
from starsift.common.skew import skew_join
from starsift.functions.cleaning import key_too_long, price_out_of_range
from starsift.operators.estimates import distinct_sketch
from starsift.schemas import KEY_LENGTHS, Table

_DIGEST_BYTES = 32

# Number of Arrow batches that a task aggregates at a time.
_BATCHES_PER_CHUNK = 64


def conform_types(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the columns of ``table``, in order. Decimals round half away from zero."""
    return df.select(*[col(name).cast(dtype) for name, dtype in table.columns.items()])


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count ``n``."""
    return df.groupBy(*key).agg(count("*").alias("n")).filter("n > 1")


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, materialized so that Spark has accurate size statistics."""
    return materialize(find_duplicate_keys(df, key).drop("n"))


def summarize_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a table's row, product and duplicate key counts."""
    return _summarize_key_counts(_key_counts(df, key))


def summarize_sorted_keys(
    df: DataFrame, key: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Like ``summarize_keys`` for files sorted by ``key``, shuffling a row per group, not per key.

    ``group_cols`` is a subset of the key that includes ``asin``. Keys are unique within a strictly
    ascending run of rows, so only groups spanning multiple runs are checked for duplicates. Sort
    order is verified, not assumed: unsorted files give the same result at a higher cost.
    """
    is_split = (F.min("run") != F.max("run")).alias("is_split")
    groups = _count_ascending_runs(df, key, group_cols).groupBy(*group_cols)
    groups = materialize(groups.agg(F.sum("rows").alias("rows"), is_split))
    counts = groups.filter("not is_split").select(
        "asin", "rows", lit(0).alias("repeats")
    )
    # Use a struct as the join key, since struct fields are compared null-safely.
    group_key = struct(*group_cols).alias("owner")
    split_groups = materialize(groups.filter("is_split").select(group_key))
    if not split_groups.isEmpty():
        candidates = skew_join(
            df.select(*key, group_key), split_groups, ["owner"], "left_semi"
        )
        counts = counts.union(_key_counts(candidates, key))
    return _summarize_key_counts(counts)


def describe_key_violations(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return messages describing primary key violations, or an empty list if ``key`` is valid."""
    checks = {"keys with more than one row": count_if(col("count") > 1)}
    for name in key:
        checks[f"rows without {name}"] = F.sum(when(isnull(name), col("count")))
    counts = df.groupBy(*key).count().agg(*checks.values()).first()
    return [
        f"{violation}: {n}" for violation, n in zip(checks, counts, strict=True) if n
    ]


def check_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return ``column_name``, ``rule`` and violation count ``n`` per constraint of ``table``."""
    checks = [(name, "not_null", isnull(name)) for name in table.key]
    checks += [
        (n, "max_length", key_too_long(n)) for n in table.key if n in KEY_LENGTHS
    ]
    if "price" in table.columns:
        checks.append(("price", "range", price_out_of_range(col("price"))))
    results = [
        struct(
            lit(name).alias("column_name"),
            lit(rule).alias("rule"),
            count_if(is_invalid).alias("n"),
        )
        for name, rule, is_invalid in checks
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def table_statistics(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for each column in a single scan.

    Long strings are replaced with their SHA-256 digests to reduce shuffle size.
    """

    def count_distinct(name: str) -> Column:
        value = col(name)
        if isinstance(df.schema[name].dataType, StringType):
            is_short = octet_length(value) < _DIGEST_BYTES
            value = when(is_short, value.cast("binary")).otherwise(
                unhex(sha2(value, 256))
            )
        return F.count_distinct(value).alias("distinct_count")

    return _profile_columns(repartition_if_small(df), count_distinct)


def approx_table_statistics(df: DataFrame) -> DataFrame:
    """Like ``table_statistics``, but estimate distinct counts without shuffling input rows."""
    return _profile_columns(
        df,
        lambda name: hll_sketch_estimate(distinct_sketch(name)).alias(
            "distinct_estimate"
        ),
    )


def by_table(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union one audit's per-table results, adding a leading ``table_name`` column."""
    labelled = [
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def _key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*key).count()
    return counts.selectExpr("asin", "count as rows", "int(count > 1) as repeats")


def _count_ascending_runs(
    df: DataFrame, key: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Count ``rows`` per group within each ``run`` of strictly ascending keys."""

    def count_run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row, last_run_id = None, 0
        for chunk in batched(filter(len, batches), _BATCHES_PER_CHUNK):
            rows = pa.Table.from_batches(chunk)
            previous_rows = pa.concat_tables([last_row or rows[:1], rows[:-1]])
            is_ascending = False
            for name in reversed(key):
                pair = previous_rows[name], rows[name]
                is_ascending = pc.if_else(pc.equal(*pair), is_ascending, pc.less(*pair))
            run_ids = last_run_id + np.cumsum(~is_ascending.fill_null(False).to_numpy())
            last_row, last_run_id = rows[-1:], run_ids[-1]
            groups = rows.append_column("run", [run_ids]).group_by(
                [*group_cols, "run"], use_threads=False
            )
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "rows"}
            )
            yield from counts.select([*group_cols, "run", "rows"]).to_batches()

    schema = StructType([df.schema[name] for name in group_cols]).add("run", "long")
    counts = df.select(*key).mapInArrow(count_run_rows, schema.add("rows", "long"))
    return counts.withColumn("run", shiftleft("run", 24) + spark_partition_id())


def _summarize_key_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("rows", "repeats")]
    per_product = counts.groupBy("asin").agg(*sums)
    totals = per_product.agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        count("asin").alias("product_count"),
        zeroifnull(F.sum("repeats")).alias("repeated_keys"),
    )
    return totals.withColumn("key_ok", col("repeated_keys") == 0)


def _profile_columns(
    df: DataFrame, count_distinct: Callable[[str], Column]
) -> DataFrame:
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            count_distinct(name),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
