"""Apply vectorised functions to a DataFrame's text, one block of whole rows at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate text size per block, chosen to keep a task's arrays in the CPU cache.
BLOCK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one block, unless the session already sets a size.

    Spark's default lets batches of long texts grow to tens of megabytes, and both the JVM and the
    Python worker hold several copies off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BLOCK_BYTES)


def share[T](spark: SparkSession, record: T) -> Callable[[], T]:
    """Broadcast a dataclass of bounded size, and return a getter for use in tasks.

    Only the fields are broadcast, since Spark would make executors import the class by name.
    """
    record_type, fields = type(record), spark.sparkContext.broadcast(vars(record))
    return lambda: record_type(**fields.value)


@contextmanager
def lend[T](spark: SparkSession, record: T) -> Iterator[Callable[[], T]]:
    """Broadcast a dataclass like ``share``, and destroy the broadcast when the context exits."""
    record_type, fields = type(record), spark.sparkContext.broadcast(vars(record))
    try:
        yield lambda: record_type(**fields.value)
    finally:
        fields.destroy(blocking=True)


def map_text_blocks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping[str, object]],
    added_ddl: str,
    consumed: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``compute`` per block, replacing ``consumed`` columns with those in ``added_ddl``."""
    configure_arrow_batch_size(df.sparkSession)
    passthrough_schema = df.drop(*consumed).schema
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = passthrough_schema.names
    added_fields = list(to_arrow_schema(added_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            result = block.select(passthrough_cols)
            values = compute(block)
            for field in added_fields:
                result = result.append_column(
                    field, pa.array(values[field.name], field.type)
                )
            yield result

    return df.mapInArrow(
        process_batches, StructType([*passthrough_schema, *added_schema])
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with a bounded amount of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        for start, size in zip(starts, np.diff(starts, append=len(batch)), strict=True):
            yield batch.slice(start, size)
