"""Row key helpers for processing narrow projections and joining results back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from starsift.common.columns import unique_column_name
from starsift.common.skew import skew_join


def row_key(*columns: str) -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``columns``."""
    digest = xxhash64(*columns, *map(isnull, columns))
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def join_by_row_key(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, whose ``key`` column must be unique."""
    key_name = unique_column_name("_key", df, lookup_df)
    keyed_df = df.withColumn(key_name, key).drop(*lookup_df.drop("key").columns)
    return skew_join(
        keyed_df, lookup_df.withColumnRenamed("key", key_name), [key_name], "left"
    ).drop(key_name)
