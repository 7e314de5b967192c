"""Tokenize and hash batches of texts using vectorized operations on their UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class ByteSpans:
    """Byte spans, such as words. Text ``i`` contains spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            values = uint64_windows[starts] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            return mix64(values + remaining.astype(np.uint64) * _GOLDEN_RATIO_64)

        # Most spans fit in 8 bytes, so only longer spans are split into additional chunks.
        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) >> 3
        span_idx, chunk_idx = enumerate_ranges(extra_chunks)
        span_idx = long_spans[span_idx]
        byte_offsets = 8 * chunk_idx + 8
        chunk_hashes = hash_chunks(
            self.starts[span_idx] + byte_offsets, lengths[span_idx] - byte_offsets
        )
        hashes[long_spans] += np.diff(
            np.cumsum(chunk_hashes)[np.cumsum(extra_chunks) - 1], prepend=np.uint64(0)
        )
        return hashes


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous byte buffer. Text ``i`` is ``data[borders[i]:borders[i + 1]]``."""

    data: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a batch from an Arrow string array, treating nulls as empty strings."""
        filled = texts.fill_null("").cast(pa.large_binary())
        _, offset_buffer, data = filled.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset :][
            : len(filled) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of bytes with values from ``first`` to ``last``, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.borders)

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def begins_character(self) -> np.ndarray:
        """Return a mask of bytes that start a code point."""
        return ~self.between("\x80", "\xbf")

    def words(self) -> ByteSpans:
        """Split the texts into word spans on ASCII whitespace."""
        return self.runs(~self.is_space())

    def runs(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal spans where ``mask`` is true, split at text boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[:-1] & mask[1:]
        continues[self.borders] = False
        starts = np.flatnonzero(mask & ~continues[:-1])
        ends = np.flatnonzero(mask & ~continues[1:]) + 1
        return ByteSpans(self.data, starts, ends, np.searchsorted(starts, self.borders))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text where ``mask`` is true."""
        bounds = zip(self.borders[:-1].tolist(), self.borders[1:].tolist(), strict=True)
        return np.array(
            [np.count_nonzero(mask[start:end]) for start, end in bounds], np.int64
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` values, indexed by start position."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, size):
        combined = combined * _GOLDEN_RATIO_64 + hashes[offset : offset + num_windows]
    return mix64(combined)


def enumerate_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < sizes[i]`` as two parallel arrays."""
    index = np.repeat(np.arange(len(sizes)), sizes)
    return index, np.arange(len(index)) - (np.cumsum(sizes) - sizes)[index]
