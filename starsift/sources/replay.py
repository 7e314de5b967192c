"""Replay archived inputs as files and streams in their original formats, for backfills.

Rows are written unchanged to a new directory in the shared scratch space.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader

from starsift.common.scratch import new_scratch_path
from starsift.sources.dumps import read_lines

REPLAY_BATCHES = 3


def write_line_files(lines: DataFrame) -> str:
    """Write the ``raw_line`` column as JSON Lines files and return the output directory."""
    path = new_scratch_path(lines.sparkSession, "dump")
    lines.select("raw_line").write.text(path)
    return path


def write_rule_documents(edits: DataFrame) -> str:
    """Write rule documents partitioned by ``edit_id`` and return the output directory."""
    path = new_scratch_path(edits.sparkSession, "rules")
    edits.select("edit_id", "rules_json").write.partitionBy("edit_id").text(path)
    return path


def split_feed(feed: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Split the feed into batches of similar size by hashing ``feed_id``."""
    return [
        feed.filter(_batch_number("feed_id", num_batches) == i)
        for i in range(num_batches)
    ]


def replay_lines(lines: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay the ``raw_line`` column as a JSON Lines file stream in micro-batches."""
    batched = lines.select(
        "raw_line", _batch_number("line_id", num_batches).alias("part")
    )
    return read_lines(*_write_replay_files(batched, "text", num_batches))


def replay_feed(feed: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay the feed as a Parquet file stream in micro-batches, with no ordering guarantee."""
    batched = feed.withColumn("part", _batch_number("feed_id", num_batches))
    reader, path = _write_replay_files(batched, "parquet", num_batches)
    return reader.schema(feed.schema).parquet(path)


def _batch_number(id_col: str, num_batches: int) -> Column:
    return pmod(xxhash64(id_col), lit(num_batches))


def _write_replay_files(
    df: DataFrame, file_format: str, num_batches: int
) -> tuple[DataStreamReader, str]:
    spark = df.sparkSession
    path = new_scratch_path(spark, "landing")
    df.write.partitionBy("part").format(file_format).save(path)
    files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    files_per_batch = max(1, ceil(len(files) / num_batches))
    return (
        spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        ),
        path,
    )
