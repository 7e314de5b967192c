"""Count n-grams and aggregate the statistics needed for smoothing.

Counts are stored with one row per slice (hash partition). N-grams are partitioned by their last two
words, so each slice can derive its lower-order n-grams locally, while n-grams that end in a
frequent word are still spread across all slices.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.blocks import iter_text_blocks
from starsift.llm.slices import ColumnArrays, SumAggregator, group_hashes, place
from starsift.llm.words import Texts

NUM_SHARDS = 64
_HASH_ROTATION_BITS = 7
MAX_ORDER = 64 // _HASH_ROTATION_BITS

# Columns that count n-grams by adjusted count: discount bands 1, 2 and 3+, and exact counts 1 to 4.
BAND_COLUMNS = ["band_1", "band_2", "band_3"]
COUNT_OF_COUNTS_COLUMNS = ["seen_1", "seen_2", "seen_3", "seen_4"]

_BOUNDARY_HASH = 0x6A09E667F3BCC908


def tokenize(block: pa.RecordBatch, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the token hashes at each lag below ``order``, and each token's text index."""
    words = Texts.of(block["text"]).words()
    text_indices = np.repeat(np.arange(len(block)), words.counts + order - 1)
    tokens = np.full(len(text_indices), _BOUNDARY_HASH, np.uint64)
    tokens[np.arange(len(words.starts)) + words.owners * (order - 1)] = words.hashes()
    return [np.roll(tokens.view(np.int64), lag) for lag in range(order)], text_indices


def get_shard_key(words: list[np.ndarray]) -> np.ndarray:
    """Return the word that determines an n-gram's shard, given its words in reverse order."""
    return words[:2][-1]


def find_positions_in_part(
    tokens: list[np.ndarray], part: int, n_parts: int
) -> np.ndarray:
    """Return the end positions of the highest-order n-grams whose shard belongs to ``part``."""
    shard_in_part = np.arange(NUM_SHARDS) % n_parts == part
    return np.flatnonzero(shard_in_part[get_shard_key(tokens) & (NUM_SHARDS - 1)])


def hash_ngrams(language: np.ndarray, words: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each n-gram together with its language, given its words in reverse order."""
    hashes = language.view(np.uint64)
    for lag, word in enumerate(words):
        word = word.view(np.uint64)
        rotation = _HASH_ROTATION_BITS * lag
        hashes = hashes ^ (
            word << rotation | word >> 64 - rotation if rotation else word
        )
    return hashes.view(np.int64)


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one order within a slice. Unigram counts are partial, covering only the slice.

    Below the highest order, ``adjusted`` is the continuation count: the number of distinct
    preceding words. ``suffix`` is the index, one level down, of the n-gram without its first word.
    """

    language: np.ndarray
    words: list[np.ndarray]
    count: np.ndarray
    adjusted: np.ndarray
    suffix: np.ndarray

    @property
    def size(self) -> int:
        """The number of words in each n-gram."""
        return len(self.words)

    def grams(self) -> np.ndarray:
        """Return the hash of each n-gram."""
        return hash_ngrams(self.language, self.words)

    def contexts(self) -> np.ndarray:
        """Return the hash of each n-gram's context (all but its last word)."""
        return hash_ngrams(self.language, self.words[1:])

    def labels(self) -> ColumnArrays:
        """Return each n-gram's language and order."""
        return {"language": self.language, "order": np.full(len(self.count), self.size)}


def read_levels(serialized: pa.BinaryScalar) -> list[NgramLevel]:
    """Deserialize one slice's ``counts`` and derive a level for each order, from unigrams up."""
    columns = pa.ipc.open_stream(serialized.as_buffer()).read_next_batch().columns
    language, *words, count = (column.to_numpy() for column in columns)
    adjusted, levels = count, []
    while words:
        suffix, unique_idx = group_hashes(hash_ngrams(language, words[:-1]))
        levels.append(NgramLevel(language, words, count, adjusted, suffix))
        language, words = language[unique_idx], [
            word[unique_idx] for word in words[:-1]
        ]
        count = np.bincount(suffix, count).astype(np.int64)
        adjusted = np.bincount(suffix)
    return levels[::-1]


def count_ngrams(
    texts: DataFrame, order: int, part: int, n_parts: int, n_slices: int
) -> DataFrame:
    """Count one part's highest-order n-grams and return serialized ``counts`` per ``slice``."""
    word_cols = [f"word_{lag}" for lag in range(order)]

    def hash_key(ngrams: ColumnArrays) -> np.ndarray:
        return hash_ngrams(ngrams["language"], map(ngrams.get, word_cols))

    def hash_suffix(ngrams: ColumnArrays) -> np.ndarray:
        return hash_ngrams(ngrams["language"], map(ngrams.get, word_cols[:2]))

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for block in iter_text_blocks(batches):
            tokens, text_indices = tokenize(block, order)
            positions = find_positions_in_part(tokens, part, n_parts)
            ngrams = {
                name: token[positions]
                for name, token in zip(word_cols, tokens, strict=True)
            }
            language = block["language"].to_numpy()[text_indices[positions]]
            yield ngrams | {"language": language, "count": np.ones_like(positions)}

    def serialize_slice(ngrams: ColumnArrays) -> dict[str, object]:
        # Sort by word for better compression.
        batch = pa.record_batch(ngrams).take(np.argsort(ngrams[word_cols[0]]))
        sink = pa.BufferOutputStream()
        opts = {"compression": "zstd", "use_threads": False}
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(**opts)
        ) as writer:
            writer.write_batch(batch)
        return {
            "slice": place(hash_suffix(ngrams)[:1], n_slices),
            "counts": [bytes(sink.getvalue())],
        }

    agg = SumAggregator(["language", *word_cols], ["count"], hash_key, hash_suffix)
    return agg.over(
        texts, extract_ngrams, n_slices, serialize_slice, "slice long, counts binary"
    )


def count_words(counts: DataFrame, n_slices: int) -> DataFrame:
    """Return the language, ``gram``, ``shard``, ``count`` and ``adjusted`` count per unigram."""

    def extract_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for level in _iter_levels(batches):
            if level.size == 1:
                keys = {"language": level.language, "gram": level.grams()}
                yield keys | {"count": level.count, "adjusted": level.adjusted}

    words = SumAggregator(["language", "gram"], ["count", "adjusted"]).over(
        counts, extract_unigrams, n_slices
    )
    return words.selectExpr("*", f"int((gram ^ language) & {NUM_SHARDS - 1}) AS shard")


def count_contexts(counts: DataFrame, min_count: int, n_slices: int) -> DataFrame:
    """Aggregate n-grams above order one by language, ``order`` and context hash (``gram``).

    ``total`` is the sum of adjusted counts, and ``left_out`` is the portion pruned from the model.
    ``BAND_COLUMNS`` count the retained n-grams by discount band. Most contexts occur only once.
    These all have the same aggregates, so they are omitted.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for level in _iter_levels(batches):
            if level.size > 1:
                is_retained = level.count >= min_count
                band = np.minimum(level.adjusted, 3) * is_retained
                yield {
                    **level.labels(),
                    "gram": level.contexts(),
                    "total": level.adjusted,
                    "left_out": level.adjusted * ~is_retained,
                    **{name: band == k for k, name in enumerate(BAND_COLUMNS, 1)},
                }

    def drop_singletons(contexts: ColumnArrays) -> ColumnArrays:
        keep_mask = (contexts["total"] > 1) | (contexts["left_out"] != (min_count > 1))
        return {name: column[keep_mask] for name, column in contexts.items()}

    agg = SumAggregator(
        ["language", "order", "gram"], ["total", "left_out", *BAND_COLUMNS]
    )
    return agg.over(counts, extract_contexts, n_slices, drop_singletons)


def compute_counts_of_counts(counts: DataFrame) -> DataFrame:
    """Count n-grams with adjusted counts 1 to 4, per slice, language and ``order`` above one."""
    agg = SumAggregator(
        ["language", "order"],
        COUNT_OF_COUNTS_COLUMNS,
        lambda ngrams: ngrams["language"],
    )

    def aggregate_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for level in _iter_levels(batches):
            if level.size > 1:
                indicators = {
                    name: level.adjusted == k
                    for k, name in enumerate(COUNT_OF_COUNTS_COLUMNS, 1)
                }
                yield pa.record_batch(agg.of(level.labels() | indicators))

    return counts.mapInArrow(
        aggregate_levels,
        ", ".join(f"`{name}` long" for name in [*agg.kept, *COUNT_OF_COUNTS_COLUMNS]),
    )


def _iter_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[NgramLevel]:
    for batch in batches:
        for serialized in batch["counts"]:
            yield from read_levels(serialized)
