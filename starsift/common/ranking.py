"""Sort and rank rows without shuffling an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from starsift.common.columns import unique_column_name
from starsift.common.scratch import materialize
from starsift.common.settings import create_local_table

SortOrder = Sequence[Column | str]


def top_per_group(
    frame: DataFrame, group: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based rank in ``place``.

    Spark applies the limit in each input task before the shuffle (``WindowGroupLimit``), so even
    the largest group shuffles at most ``limit`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn("place", rank).filter(col("place") <= limit)


def get_top_rows(frame: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based rank in ``place``.

    The limit is applied first, so only those rows reach the single-partition window.
    """
    top_rows = frame.orderBy(*order).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def range_partition_and_sort(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Sort into balanced range partitions. Rows with equal sort keys may span partitions."""
    partition_id_col = unique_column_name("_origin", frame)
    partitioned = frame.withColumn(
        partition_id_col, spark_partition_id()
    ).repartitionByRange(*order, partition_id_col)
    return partitioned.sortWithinPartitions(*order).drop(partition_id_col)


def add_row_numbers(frame: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Prepend ``output_col`` with consecutive global row numbers starting at 1.

    Rows are numbered within each range partition, then offset by the row counts of the preceding
    partitions. The partitions are materialized first because Spark picks range boundaries by
    random sampling.
    """
    id_columns = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    partitioned = materialize(
        range_partition_and_sort(frame, order).withColumns(id_columns)
    )

    # Collects only one row per shuffle partition.
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - min_row_id))
        next_row_number += row_count

    offsets_df = create_local_table(
        frame.sparkSession, offsets, "_range int, _shift bigint"
    )
    row_number = col("_row") + col("_shift")
    return partitioned.join(broadcast(offsets_df), "_range").select(
        row_number.alias(output_col), *frame.columns
    )
