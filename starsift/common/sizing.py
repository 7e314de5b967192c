"""Size-based broadcast and partitioning heuristics. None of them triggers a Spark job."""

from pyspark.sql import DataFrame

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Default broadcast join threshold, in estimated bytes, and the config key that overrides it.
BROADCAST_BYTES = 10 << 20
BROADCAST_SETTING = "spark.starsift.broadcastBytes"

# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 512 << 10

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, in bytes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(frame: DataFrame) -> int:
    """Return the broadcast threshold, in bytes, for the session of ``frame``."""
    return int(frame.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def is_small(frame: DataFrame) -> bool:
    """Return whether ``frame`` is small enough to broadcast.

    The size estimate does not account for ``explode``, so materialize exploded DataFrames first.
    """
    return estimated_bytes(frame) <= get_broadcast_threshold(frame)


def is_tiny(frame: DataFrame) -> bool:
    """Return whether ``frame`` is small enough to broadcast and to process in a single task."""
    return is_small(frame) and estimated_bytes(frame) <= _MIN_TASK_BYTES


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the session of ``frame``."""
    return int(frame.sparkSession.conf.get(PARTITIONS_SETTING))


def estimate_partitions(frame: DataFrame) -> int:
    """Estimate a partition count from the size of ``frame``, capped at the shuffle partition count.

    Needed for caches and streaming state, whose partitions adaptive execution does not coalesce.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(frame),
        max(num_cores, estimated_bytes(frame) // _MIN_TASK_BYTES),
    )


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, to parallelize text processing.

    Inputs larger than a few megabytes per core are returned unchanged, without a shuffle.
    """
    size_bytes = estimated_bytes(frame)
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return frame
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    num_splits = max(len(frame.inputFiles()), size_bytes // _MIN_SPLIT_BYTES + 1)
    return (
        frame.repartition(num_partitions) if num_partitions > 2 * num_splits else frame
    )
