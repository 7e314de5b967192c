"""Commit each micro-batch of a stream to a warehouse exactly once."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.common.scratch import temporary_tables
from starsift.schemas import Table
from starsift.sources.warehouse import Staged, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    stage_batch: Callable[[DataFrame], list[Staged]],
    every: str | None = None,
    *,
    serving: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains ``tables``. ``name`` defaults to the first table's.

    ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all
    available input and stops. The checkpoint is stored in the warehouse, so a restart resumes the
    query. With ``serving``, each batch holds the lock shared by jobs that write the serving tables.

    The batch id is committed atomically with the data. If Spark replays the last batch after a
    restart, the replay is detected and not applied again.

    Spark saves streaming state only as a batch is consumed, so ``stage_batch`` must read all of it.
    A join does not guarantee that: if its other side is empty, the batch is optimised away.
    """
    name = f"streams/{name or tables[0].name}"
    for table in tables:
        warehouse.create(table.name, table.ddl)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.progress(name, -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.writer.turn if serving else nullcontext(), temporary_tables(
            warehouse.spark
        ):
            staged_writes = stage_batch(batch_df)
            warehouse.commit(add=staged_writes, progress={name: batch_id})
        for staged in staged_writes:
            warehouse.keep_compact(staged.table)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(name))
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
