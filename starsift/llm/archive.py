"""A content-addressed store for WARC records, with deduplicated payloads and verbatim headers.

An archive is a folder with two Parquet tables. ``payloads`` has each distinct ``payload`` keyed by
its SHA-256 ``address``, and ``headers`` has each record's ``header`` with its payload's address.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    when,
)

from starsift.common import filesystem
from starsift.common.scratch import materialize, temporary_tables
from starsift.common.skew import skew_join
from starsift.llm.warc import payload_address

_SCHEMAS = {
    "headers": "header binary, address binary",
    "payloads": "address binary, payload binary",
}
_COMPLETE = "_COMPLETE"


def store_records(records: DataFrame, folder: str) -> None:
    """Write records (``header``, ``payload``) to a new archive, failing if it already exists.

    Payloads that share an address are compared byte for byte, and a hash collision raises an error.
    Only those payloads are shuffled, after map-side deduplication. Duplicate records are preserved.
    Null payloads are treated as empty, and empty payloads have a null address.
    """
    spark = records.sparkSession
    address = when(length("payload") > 0, payload_address(col("payload")))
    hashed = records.select("header", address.alias("address"), "payload")
    _write(hashed.drop("payload"), folder, "headers")

    with temporary_tables(spark):
        counts = (
            _read(spark, folder, "headers")
            .dropna(subset="address")
            .groupBy("address")
            .count()
        )
        duplicates = materialize(counts.filter("count > 1").select("address"))
        payloads = hashed.drop("header").filter(length("payload") > 0)
        if n_addresses := duplicates.count():
            deduped = materialize(
                skew_join(payloads, duplicates, ["address"], "left_semi").distinct()
            )
            if deduped.count() != n_addresses:
                raise ValueError("different payloads have the same SHA-256")
            payloads = skew_join(payloads, duplicates, ["address"], "left_anti").union(
                deduped
            )
        _write(payloads, folder, "payloads")
    filesystem.create_text_file(spark, f"{folder}/{_COMPLETE}", "")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the records of an archive byte for byte, in no particular order.

    Every payload is verified against its address on read. The job fails if a payload is corrupt or
    missing, or if the archive was only partially written.
    """
    if not filesystem.exists(spark, f"{folder}/{_COMPLETE}"):
        raise FileNotFoundError(f"no complete archive in {folder}")
    headers = _read(spark, folder, "headers")
    payloads = _read(spark, folder, "payloads")
    joined = skew_join(
        headers.filter(isnotnull("address")), payloads, ["address"], "left"
    )
    error_message = concat(lit("payload damaged or missing: "), F.hex("address"))
    hash_matches = payload_address(col("payload")) == col("address")
    verified = when(hash_matches, col("payload")).otherwise(raise_error(error_message))
    without_payload = headers.filter(isnull("address")).select("header", lit(b""))
    return joined.select("header", verified.alias("payload")).union(without_payload)


def _write(table: DataFrame, folder: str, name: str) -> None:
    table.write.parquet(f"{folder}/{name}", compression="zstd")


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}")
