"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics. Results are read lazily from these tables, so the tables are
retained unless they were written inside ``temporary_tables``. The ``starsift-<application id>``
directory can be deleted once the application has ended.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starsift.common import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STEPS_BETWEEN_CUTS = 5
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_shared_folder(spark).rstrip('/')}/starsift-{app_id}/{purpose}-{uuid4().hex}"
    )


def materialize(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Eagerly write ``frame`` to a scratch Parquet table using ``options``, and read it back."""
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.options(**(options or {})).parquet(path)
    _temporary_folders.get([]).append(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote inside the block."""
    paths: list[str] = []
    token = _temporary_folders.set(paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in paths:
            filesystem.remove(spark, path)


class TempTableGroup:
    """Materialized tables that are deleted together. Groups can be closed in any order."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: list[str] = []

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` and retain the table until the group is closed."""
        token = _temporary_folders.set(self._written)
        try:
            return materialize(frame)
        finally:
            _temporary_folders.reset(token)

    def close(self) -> None:
        """Delete the tables written by ``store``."""
        while self._written:
            filesystem.remove(self._spark, self._written.pop())


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables."""
    with temporary_tables(spark):
        result = materialize(build())
        result_path = _temporary_folders.get().pop()
    _temporary_folders.get([]).append(result_path)
    return result


def iterate_with_checkpoints(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], times: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state periodically and at the end.

    This keeps the query plan short and limits recomputation after executor loss to a few iterations.
    """
    for iteration in range(1, times + 1):
        state = step(state)
        if iteration % _STEPS_BETWEEN_CUTS == 0 or iteration == times:
            state = materialize(state)
    return state


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the same disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="starsift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
