"""Run a job in multiple passes to limit how much shuffle data is on disk at once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from starsift.common.scratch import materialize_result
from starsift.common.sizing import is_small

# Each pass rescans the input. The pass count is fixed, so total work stays linear in input size.
PASSES = 4

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def count_passes(source: DataFrame) -> int:
    """Return the number of passes to use for ``source``."""
    return 1 if is_small(source) else PASSES


def run_in_passes(
    source: DataFrame, build: Callable[[int, int], DataFrame]
) -> DataFrame:
    """Return the union of ``build(part, n_parts)`` over all parts.

    Each part is materialized, and its intermediate data and shuffle files are cleaned up before the
    next part runs. A small ``source`` is processed as a single part.
    """
    spark = source.sparkSession
    n_parts = count_passes(source)
    with shuffles_freed(spark):
        dfs = [
            materialize_result(spark, partial(build, part, n_parts))
            for part in range(n_parts)
        ]
    return reduce(DataFrame.union, dfs)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends, rather than at garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
