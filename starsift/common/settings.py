"""Convert small config data, such as rules and stop words, between Python rows and DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Settings are sent to every task, so their row count is capped.
MAX_SETTING_ROWS = 1_000_000


def collect_small_table(df: DataFrame, description: str) -> list[Row]:
    """Collect a small table to the driver, raising instead of truncating if it has too many rows."""
    rows = df.take(MAX_SETTING_ROWS + 1)
    if len(rows) > MAX_SETTING_ROWS:
        raise ValueError(f"more than {MAX_SETTING_ROWS:,} {description}")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from Python rows as a local relation, so Spark knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
