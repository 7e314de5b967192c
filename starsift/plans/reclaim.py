"""Reclaim storage left unused by reloads, retags, merges and streams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from starsift.common import filesystem
from starsift.common.concurrent import run_concurrently
from starsift.common.settings import create_local_table
from starsift.operators.audits import by_table
from starsift.sources.warehouse import Warehouse

_DATA_FOLDERS = "tables/*/" + "[0-9a-f]" * 32


def reclaim_storage(warehouse: Warehouse) -> DataFrame:
    """Compact each table into one folder and report the ``bytes`` of each unreferenced ``folder``.

    An unreferenced folder is deleted (``freed``) only if the current application run wrote and
    committed it. Folders from earlier runs and uncommitted folders are reported but not deleted.
    Concurrently committed rows are kept, but files may be deleted while an older version is still
    being read.
    """
    fragmented = [
        table for table in warehouse.tables() if len(warehouse.folders(table)) > 1
    ]
    run_concurrently(
        warehouse.spark, *(partial(warehouse.compact, table) for table in fragmented)
    )

    # A folder committed before this snapshot but absent from it can never be referenced again.
    owned = warehouse.writer.made & warehouse.writer.shown
    snapshot = warehouse.snapshot()
    referenced = {
        folder for table in snapshot.tables() for folder in snapshot.folders(table)
    }
    unreferenced = _stored_folders(warehouse).keys() - referenced

    report = [
        (
            folder,
            filesystem.size(warehouse.spark, warehouse.path(folder)),
            folder in owned,
        )
        for folder in sorted(unreferenced)
    ]
    for folder in owned & unreferenced:
        filesystem.remove(warehouse.spark, warehouse.path(folder))
    return create_local_table(
        warehouse.spark, report, "folder string, bytes bigint, freed boolean"
    )


def storage_audit(warehouse: Warehouse, tables: list[str]) -> DataFrame:
    """Count current (``live_rows``) and on-disk (``stored_rows``) rows per table and product."""
    folder_tables = _stored_folders(warehouse)

    def read_live_and_stored(table: str) -> DataFrame:
        folders = {
            *warehouse.folders(table),
            *(f for f in folder_tables if folder_tables[f] == table),
        }
        stored = warehouse.spark.read.schema("asin string").parquet(
            *map(warehouse.path, folders)
        )
        live = warehouse.read(table).select("asin", lit(True).alias("live"))
        return live.union(stored.withColumn("live", lit(False)))

    combined = by_table({table: read_live_and_stored(table) for table in tables})
    return combined.groupBy("table_name", "asin").agg(
        count_if("live").alias("live_rows"), count_if(~col("live")).alias("stored_rows")
    )


def _stored_folders(warehouse: Warehouse) -> dict[str, str]:
    """Map each data folder on disk to its table, listing multi-table writes by partition."""

    def glob_segments(pattern: str) -> list[list[str]]:
        paths = filesystem.glob_paths(warehouse.spark, warehouse.path(pattern))
        return [path.split("/")[-len(pattern.split("/")) :] for path in paths]

    partitions = glob_segments(f"{_DATA_FOLDERS}/destination=*")
    split_ids = {write_id for _, _, write_id, _ in partitions}
    folder_tables = {
        "/".join(path): path[1]
        for path in glob_segments(_DATA_FOLDERS)
        if path[2] not in split_ids
    }
    return folder_tables | {
        "/".join(path): path[3].removeprefix("destination=") for path in partitions
    }
