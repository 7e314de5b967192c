"""Build inverted indexes as tables of ``lexeme``, document key and ``positions``.

An index is partitioned by document and sorted by lexeme within each file. This avoids shuffling
postings during the build, spreads frequent terms across all files, and lets lookups skip most of
each file using Parquet page statistics.

Each file covers a bounded amount of text, so its postings can be sorted in memory and its key
cardinality is low enough for Parquet dictionary encoding.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    octet_length,
    sort_array,
    when,
    zeroifnull,
)

from starsift.common.pruning import split_by_keys
from starsift.common.scratch import materialize
from starsift.common.sizing import is_small
from starsift.common.skew import skew_join
from starsift.functions.text import Analyzer, review_search_text
from starsift.operators.audits import repeated_keys
from starsift.schemas import REVIEW_KEY

# Approximate maximum bytes of keys and text indexed per task. Segments below the minimum are not
# worth the task overhead.
SEGMENT_BYTES = 8 << 20
_MIN_SEGMENT_BYTES = 1 << 20


def build_title_index(products: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Build an inverted index of product titles."""
    return build_index(products, ["asin"], col("title"), analyzer)


def build_review_index(reviews: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Build an inverted index of review summaries and bodies."""
    return build_index(reviews, REVIEW_KEY, review_search_text(), analyzer)


def build_index(
    df: DataFrame, key: Sequence[str], text: Column, analyzer: Analyzer
) -> DataFrame:
    """Index ``text``. Rows sharing a key are tokenised separately and their positions merged."""
    duplicate_keys = repeated_keys(df, key)
    docs = df.select(*key, text.alias("text"))
    num_partitions = _num_index_partitions(docs)
    if is_small(duplicate_keys):
        unique_docs = skew_join(docs, duplicate_keys, key, "left_anti")
    else:
        # Shuffle only the documents that may have a duplicate key.
        candidates, non_candidates = split_by_keys(docs, duplicate_keys, key)
        docs = materialize(candidates)
        unique_docs = non_candidates.union(
            skew_join(docs, duplicate_keys, key, "left_anti")
        )
    duplicate_docs = skew_join(docs, duplicate_keys, key, "left_semi").distinct()
    if num_partitions > 1:
        unique_docs = unique_docs.repartitionByRange(
            num_partitions, *key
        ).sortWithinPartitions(*key)

    # The size of a merged position list is bounded by the longest text for its key.
    merged_postings = (
        row_postings(duplicate_docs, key, col("text"), analyzer)
        .withColumn("position", explode("positions"))
        .groupBy("lexeme", *key)
        .agg(sort_array(collect_set("position")).alias("positions"))
    )
    postings = row_postings(unique_docs, key, col("text"), analyzer).unionByName(
        merged_postings
    )
    return postings.sortWithinPartitions("lexeme", *key)


def row_postings(
    df: DataFrame, key: Sequence[str], text: Column, analyzer: Analyzer
) -> DataFrame:
    """Return the postings of each row. This is equivalent to the index if keys are unique."""
    return df.select(*key, inline(analyzer.postings(text))).select(
        "lexeme", *key, "positions"
    )


def index_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the postings that differ, with ``change`` set to "added", "removed" or "moved"."""
    key = new.drop("positions").columns
    joined = old.withColumnRenamed("positions", "before").join(new, key, "full")
    change = (
        when(isnull("before"), "added")
        .when(isnull("positions"), "removed")
        .when(col("before") != col("positions"), "moved")
    )
    return joined.select(*key, change.alias("change"), "positions").filter(
        isnotnull("change")
    )


def _num_index_partitions(docs: DataFrame) -> int:
    """Choose a partition count from the uncompressed size, as text compression ratios vary."""
    lengths = [
        zeroifnull(octet_length(col(name).cast("string"))) for name in docs.columns
    ]
    num_bytes = docs.agg(F.sum(sum(lengths))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(num_bytes / SEGMENT_BYTES),
        min(parallelism, num_bytes // _MIN_SEGMENT_BYTES),
    )
