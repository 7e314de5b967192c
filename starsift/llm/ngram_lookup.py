"""Sum each text's n-gram scores using a lookup table that is too large for a single task.

The table is hash-partitioned into *slices* of bounded size. Tasks that read texts use a bounded
``Summary`` of the table to score frequent n-grams locally and filter out most unknown ones. The
rest are shuffled to their slices as arrays, with one row per text block and slice rather than one
per n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from starsift.llm.slices import (
    ColumnArrays,
    SumAggregator,
    build_index_lookup,
    flatten_column,
    to_list_array,
    place,
)

# Each text has a ``row`` id, its partial totals, and ``n_grams`` entries in ``gram`` and ``times``.
REQUEST_SCHEMA = (
    "slice long, row array<long>, n_tokens array<long>, gain array<long>, n_grams array<int>, "
    "gram array<long>, times array<int>"
)

_FILTER_BIT_SHIFTS = (0, 6, 12)
_HOT_ENTRY_DTYPE = np.dtype([("gram", np.int64), ("score", np.int32)])
_SORTED_BITS = 20


@dataclass(frozen=True)
class Summary:
    """A cache of a table's most frequent n-grams and a Bloom filter of all, sent to every task."""

    hot: np.ndarray
    bloom: np.ndarray

    @classmethod
    def of(
        cls, table: DataFrame, n_slices: int, n_slots: int, n_words: int
    ) -> "Summary":
        """Summarize a sliced ``table`` in about ``n_slots`` cache slots and ``n_words`` filter words.

        Each slice builds its own segment, so the driver collects no more than the summary's size.
        """
        n_slots, n_words = max(n_slots // n_slices, 1), max(n_words // n_slices, 1)

        def summarize(chunks: pa.Table) -> pa.Table:
            grams, scores, counts = (
                flatten_column(chunks, name) for name in ("gram", "score", "count")
            )
            hot = np.zeros(n_slots, _HOT_ENTRY_DTYPE)
            bloom = np.zeros(n_words, np.int64)
            np.bitwise_or.at(
                bloom,
                place(grams, n_slices * n_words) % n_words,
                _bloom_filter_mask(grams),
            )
            repeated = np.flatnonzero(counts > 1)
            ranked = repeated[np.argsort(-counts[repeated])]
            slots, first_idx = np.unique(
                place(grams[ranked], n_slices * n_slots), return_index=True
            )
            hot["gram"][slots % n_slots] = grams[ranked[first_idx]]
            hot["score"][slots % n_slots] = scores[ranked[first_idx]]
            serialized = {"hot": [hot.tobytes()], "bloom": [bloom.tobytes()]}
            return pa.table({"slice": chunks["slice"][:1], **serialized})

        hot = np.zeros((n_slices, n_slots), _HOT_ENTRY_DTYPE)
        bloom = np.zeros((n_slices, n_words), np.int64)
        segments = table.groupBy("slice").applyInArrow(
            summarize, "slice long, hot binary, bloom binary"
        )
        for segment in segments.collect():
            hot[segment.slice] = np.frombuffer(segment.hot, _HOT_ENTRY_DTYPE)
            bloom[segment.slice] = np.frombuffer(segment.bloom, np.int64)
        return cls(hot.ravel(), bloom.ravel())

    def hot_scores(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a cache hit mask for ``grams`` and their scores, with 0 for cache misses."""
        entries = self.hot.take(place(grams, len(self.hot)))
        is_hot = entries["gram"] == grams
        return is_hot, entries["score"].astype(np.int64) * is_hot

    def may_hold(self, grams: np.ndarray) -> np.ndarray:
        """Test ``grams`` against the Bloom filter, which has no false negatives."""
        mask = _bloom_filter_mask(grams)
        return self.bloom.take(place(grams, len(self.bloom))) & mask == mask


def build_lookup_requests(
    partials: dict[str, np.ndarray],
    text_indices: np.ndarray,
    grams: np.ndarray,
    n_slices: int,
) -> Iterator[pa.RecordBatch]:
    """Yield ``REQUEST_SCHEMA`` batches for a block of texts.

    ``grams[i]`` belongs to text ``text_indices[i]``. ``partials`` holds each text's ``row`` id, its
    ``n_tokens``, and the ``gain`` from the n-grams that are already scored.
    """
    n_texts = len(partials["row"])

    def build_batch(
        keys: np.ndarray, n_grams: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        slice_ids, rows = np.divmod(keys, n_texts)
        unique_slices, starts, sizes = np.unique(
            slice_ids, return_index=True, return_counts=True
        )
        totals = {
            name: partials[name][rows] * (n_grams == 0) for name in ("n_tokens", "gain")
        }
        by_text = {
            "row": partials["row"][rows],
            **totals,
            "n_grams": n_grams.astype(np.int32),
        }
        columns = {
            name: to_list_array(column, sizes) for name, column in by_text.items()
        }
        sizes = np.add.reduceat(n_grams, starts)
        columns |= {
            "gram": to_list_array(grams, sizes),
            "times": to_list_array(counts.astype(np.int32), sizes),
        }
        return pa.record_batch({"slice": unique_slices, **columns})

    # Route the partial totals through one arbitrary slice, as a request with no n-grams.
    passthrough_keys = place(partials["row"][:1], n_slices) * n_texts + np.arange(
        n_texts
    )
    yield build_batch(
        passthrough_keys, np.zeros_like(passthrough_keys), grams[:0], grams[:0]
    )

    if len(grams):
        keys = place(grams, n_slices) * n_texts + text_indices
        order = np.argsort(keys << _SORTED_BITS | grams & (1 << _SORTED_BITS) - 1)
        keys, grams = keys[order], grams[order]
        run_starts = np.flatnonzero(
            np.r_[True, (keys[1:] != keys[:-1]) | (grams[1:] != grams[:-1])]
        )
        counts = np.diff(run_starts, append=len(grams))
        keys, n_grams = np.unique(keys[run_starts], return_counts=True)
        yield build_batch(keys, n_grams, grams[run_starts], counts)


def sum_scores(requests: DataFrame, table: DataFrame, n_slices: int) -> DataFrame:
    """Look up ``requests`` in a sliced ``table`` and sum ``n_tokens`` and ``gain`` per ``row``.

    Table rows sort before requests, so each task loads its slice into memory and then streams any
    number of requests against it.
    """

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        grams, scores, lookup = [], [], None
        for batch in batches:
            if lookup is None:
                table_rows = batch.slice(0, batch["row"].null_count)
                grams.append(flatten_column(table_rows, "gram"))
                scores.append(flatten_column(table_rows, "score"))
                if not len(batch := batch.slice(len(table_rows))):
                    continue
                # Append a sentinel score of 0 for n-grams that are not in the table.
                lookup = build_index_lookup(np.concatenate(grams))
                scores = np.concatenate([*scores, [0]])
            weighted = scores[lookup(flatten_column(batch, "gram"))] * flatten_column(
                batch, "times"
            )
            cumulative = np.r_[0, np.cumsum(weighted)][
                np.cumsum(flatten_column(batch, "n_grams"))
            ]
            gain = flatten_column(batch, "gain") + np.diff(cumulative, prepend=0)
            yield {
                "row": flatten_column(batch, "row"),
                "n_tokens": flatten_column(batch, "n_tokens"),
                "gain": gain,
            }

    combined = requests.unionByName(table.drop("count"), allowMissingColumns=True)
    combined = combined.repartitionById(n_slices, col("slice").cast("int"))
    agg = SumAggregator(
        ["row"], ["n_tokens", "gain"], itemgetter("row"), itemgetter("row")
    )
    return agg.over(
        combined.sortWithinPartitions(isnotnull("row")), score_requests, n_slices
    )


def _bloom_filter_mask(grams: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or, (1 << (grams >> shift & 63) for shift in _FILTER_BIT_SHIFTS)
    )
