"""Aggregate and join large numbers of narrow records by 64-bit hash, packed into array columns.

Records are hash-partitioned into *slices*. Each shuffled row holds a ``slice`` ID and one array per
column, which amortizes Spark's per-row overhead over the batch a task sends to that slice.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ColumnArrays = dict[str, np.ndarray]

# Approximate number of records a task buffers before partitioning or aggregating them.
GATHERED_RECORDS = 1 << 17


@dataclass(frozen=True)
class SumAggregator:
    """Groups records by ``key`` and sums the ``summed`` columns.

    The ``kept`` columns must be constant within each group. All columns are 64-bit integers.
    ``home`` returns the partition key: records with the same value go to the same slice.
    """

    kept: Sequence[str]
    summed: Sequence[str]
    key: Callable[[ColumnArrays], np.ndarray] = itemgetter("gram")
    home: Callable[[ColumnArrays], np.ndarray] = itemgetter("gram")

    def of(self, records: ColumnArrays) -> ColumnArrays:
        """Aggregate an in-memory batch of records by key."""
        group_ids, representative_indices = group_hashes(self.key(records))
        sums = {
            name: np.zeros(len(representative_indices), np.int64)
            for name in self.summed
        }
        for name, total in sums.items():
            np.add.at(total, group_ids, records[name].astype(np.int64, copy=False))
        return {
            name: records[name][representative_indices] for name in self.kept
        } | sums

    def over(
        self,
        rows: DataFrame,
        map_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnArrays]],
        num_slices: int,
        finalize: Callable[[ColumnArrays], dict[str, object]] = dict,
        schema: str | None = None,
    ) -> DataFrame:
        """Aggregate the records ``map_batches`` emits from ``rows``, then ``finalize`` each slice.

        Records are pre-aggregated before the shuffle and merged incrementally after it, so hot keys
        do not increase memory usage.
        """
        column_names = [*self.kept, *self.summed]

        def combine_and_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in map(self.of, _coalesce_chunks(map_batches(batches))):
                yield pack_by_slice(records, place(self.home(records), num_slices))

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: list[ColumnArrays] = []
            for records in _coalesce_chunks(map(unpack, batches)):
                sums = [self.of(_concat_chunks([*sums, records]))]
            yield pa.record_batch(finalize(*sums))

        packed_schema = ", ".join(
            ["slice long", *(f"`{name}` array<long>" for name in column_names)]
        )
        schema = schema or ", ".join(f"`{name}` long" for name in column_names)
        return (
            rows.mapInArrow(combine_and_partition, packed_schema)
            .groupBy("slice")
            .applyInArrow(merge_partial_sums, schema)
        )


def partition_into_slices(rows: DataFrame, num_slices: int) -> DataFrame:
    """Partition unpacked ``rows`` into packed slices by ``gram``. Rows must not contain nulls."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            {name: batch[name].to_numpy() for name in batch.column_names}
            for batch in batches
        )
        for records in _coalesce_chunks(chunks):
            yield pack_by_slice(records, place(records["gram"], num_slices))

    array_fields = [f"`{name}` array<{dtype}>" for name, dtype in rows.dtypes]
    return rows.mapInArrow(partition_batches, ", ".join(["slice long", *array_fields]))


def look_up_ngrams(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Look up each requested ``gram`` in ``table`` and route matches to the ``asker`` slice."""

    def look_up_slice(request_slice: pa.Table, table_slice: pa.Table) -> pa.Table:
        records = unpack(table_slice)
        indices = build_index_lookup(records["gram"])(
            flatten_column(request_slice, "gram")
        )
        target_slices, indices = (
            flatten_column(request_slice, "asker")[indices >= 0],
            indices[indices >= 0],
        )
        return pa.table(
            pack_by_slice(
                {name: column[indices] for name, column in records.items()},
                target_slices,
            )
        )

    cogrouped = requests.groupBy("slice").cogroup(table.groupBy("slice"))
    return cogrouped.applyInArrow(look_up_slice, table.schema)


def place(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes to ``size`` buckets in unsigned order, so each slice's buckets are contiguous."""
    return ((hashes.view(np.uint64) >> 32) * size >> 32).view(np.int64)


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal hashes, returning each hash's group ID and one representative index per group."""
    group_ids, unique_hashes = pd.factorize(hashes)
    representative_indices = np.empty(len(unique_hashes), np.int64)
    representative_indices[group_ids] = np.arange(len(group_ids))
    return group_ids, representative_indices


def build_index_lookup(hashes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps each query hash to an index in ``hashes``, or -1 if not found."""
    index = pd.Index(hashes)
    if index.is_unique:
        return index.get_indexer
    _, representative_indices = group_hashes(hashes)
    return lambda queries: np.append(representative_indices, -1)[
        index[representative_indices].get_indexer(queries)
    ]


def pack_by_slice(records: ColumnArrays, slice_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per distinct slice ID, preserving their order within each slice."""
    sizes = np.bincount(slice_ids)
    order = np.argsort(slice_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    nonempty_slices = np.flatnonzero(sizes)
    arrays = {
        name: to_list_array(column[order], sizes[nonempty_slices])
        for name, column in records.items()
    }
    return pa.record_batch({"slice": nonempty_slices, **arrays})


def unpack(rows: pa.RecordBatch | pa.Table) -> ColumnArrays:
    """Flatten packed ``rows`` into one NumPy array per column, excluding ``slice``."""
    return {
        name: flatten_column(rows, name)
        for name in rows.column_names
        if name != "slice"
    }


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], values)


def flatten_column(rows: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(rows[name]).to_numpy()


def _coalesce_chunks(chunks: Iterable[ColumnArrays]) -> Iterator[ColumnArrays]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(next(iter(chunk.values())))
        if size >= GATHERED_RECORDS:
            yield _concat_chunks(buffer)
            buffer, size = [], 0
    if size:
        yield _concat_chunks(buffer)


def _concat_chunks(chunks: list[ColumnArrays]) -> ColumnArrays:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
