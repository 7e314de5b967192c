"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010).

A signature keeps the low eight bits of each minimum, and packs eight of them into a 64-bit word.
Each word is one LSH band: two signatures form a candidate pair if any band matches exactly.
"""

from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa

from starsift.llm.words import Texts, mix64, window_hashes

BITS_PER_HASH = 8
HASHES_PER_BAND = 64 // BITS_PER_HASH

# Probability that the low bits of two different minima collide.
_COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH

_LOW_SEVEN_BITS_MASK = np.uint64(0x7F7F7F7F7F7F7F7F)
_SHINGLE_BATCH_SIZE = 256
_PARITY_BITS = 1024


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``size`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``size`` words yields a single shingle,
    and a text with no words yields none.
    """
    words = Texts.of(texts).lower().words()
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, size)
    shingle_sets = []
    for start, count in zip(
        words.offsets.tolist(), words.counts.tolist(), strict=False
    ):
        if count < size:
            shingle_sets.append(
                window_hashes(word_hashes[start : start + count], max(count, 1))
            )
        else:
            shingles = np.sort(shingle_hashes[start : start + count - size + 1])
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], n_bands: int) -> np.ndarray:
    """Compute each set's MinHash signature as a row of ``n_bands`` packed 64-bit words."""
    seeds = mix64(np.arange(1, n_bands * HASHES_PER_BAND + 1, dtype=np.uint64))
    permutations = seeds.astype(np.uint32) | 1
    minima = np.full(
        (len(shingle_sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32
    )
    for row_minima, shingles in zip(minima, shingle_sets, strict=True):
        values = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * permutations
            np.minimum(row_minima, permuted.min(axis=0), out=row_minima)
    # The low bits of a product depend only on the low bits of its factors, so mix before truncating.
    return mix64(minima + seeds).astype(np.uint8).view(np.int64)


def estimate_similarity(signature_xor: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the XOR of signature pairs, correcting for collisions."""
    words = signature_xor.view(np.uint64)
    top_bit_if_different = (
        (words & _LOW_SEVEN_BITS_MASK) + _LOW_SEVEN_BITS_MASK
    ) | words
    n_mismatches = np.bitwise_count(top_bit_if_different & ~_LOW_SEVEN_BITS_MASK).sum(
        axis=1
    )
    match_rate = 1 - n_mismatches / (words.shape[1] * HASHES_PER_BAND)
    return (match_rate - _COLLISION_PROBABILITY) / (1 - _COLLISION_PROBABILITY)


def compute_parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Hash shingles into bins and return the parity of each bin's count as packed bits."""
    counts = np.bincount(
        shingles.view(np.int64) & (_PARITY_BITS - 1), minlength=_PARITY_BITS
    )
    return np.packbits(counts & 1).view(np.int64)


def similarity_upper_bound(
    parity_xor: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Return a guaranteed upper bound on the Jaccard similarity of each pair of sets.

    Takes the XOR of the two parity sketches and the sum of the two set sizes. Each bin whose parity
    differs contains at least one shingle from the symmetric difference.
    """
    n_mismatches = np.bitwise_count(parity_xor.view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )
    return (total_sizes - n_mismatches) / (total_sizes + n_mismatches)


def required_bands(threshold: float, miss_rate: float) -> int:
    """Return the band count that caps the false negative rate at ``threshold`` to ``miss_rate``."""
    band_miss_rate = 1 - threshold**HASHES_PER_BAND
    return ceil(log(miss_rate) / log(band_miss_rate)) if band_miss_rate else 1


def similarity_estimate_cutoff(threshold: float, n_bands: int) -> float:
    """Return a cutoff five standard deviations below the expected estimate at ``threshold``."""
    return threshold - 5 * sqrt(
        threshold * (1 - threshold) / (n_bands * HASHES_PER_BAND)
    )
