"""Compare the packed signatures within MinHash buckets, in tiles of bounded size.

A *node* is a distinct shingle set, and a *bucket* holds the nodes that match in one band. Only
nodes outside the bucket's largest (``main``) component need to search for matches. These are its
*probe* nodes, counted in the ``outsiders`` column.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.common.skew import skew_join
from starsift.llm import minhash
from starsift.llm.words import enumerate_ranges

# Columns that approximate a node's shingle set until a candidate pair is verified.
SKETCH_COLUMNS = ("n_shingles", "signature", "parities")

_PAIR_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class SearchLimits:
    """Limits for one search pass. None means unlimited.

    A bucket is split into chunks of ``chunk_nodes``. Each probe node is compared with up to
    ``reach`` chunks, and keeps its top ``quota`` candidates across all its buckets.
    """

    chunk_nodes: int
    reach: int | None
    quota: int | None


def propose_partners(
    members: DataFrame,
    buckets: DataFrame,
    sketches: DataFrame,
    threshold: float,
    effort: SearchLimits,
) -> DataFrame:
    """Return each probe node's top candidate ``partners`` in other components.

    ``members`` has ``node``, ``component``, ``band`` and ``bucket``; ``buckets`` adds ``size``,
    ``main`` and ``outsiders``. In the result, ``put_off`` flags nodes with deferred work. Without a
    quota, a node gets one row for each tile in which it has candidates.
    """
    return _generate_candidates(
        _split_buckets_into_tiles(members, buckets, sketches, effort),
        threshold,
        effort.quota,
    )


def _split_buckets_into_tiles(
    members: DataFrame, buckets: DataFrame, sketches: DataFrame, effort: SearchLimits
) -> DataFrame:
    """Split each bucket into bounded tiles of probe rows (``visitor``) and their target members.

    A chunk with many probes is replicated across several salt values. ``partial`` marks probes that
    skip some chunks.
    """
    n_chunks = ceil(col("size") / effort.chunk_nodes)
    n_probed = least(n_chunks, lit(effort.reach)) if effort.reach else n_chunks
    n_salts = ceil(col("outsiders") / n_chunks * n_probed / effort.chunk_nodes)
    chunk_id = pmod(xxhash64("bucket", "node"), n_chunks)
    probe_salt = pmod(xxhash64("node", "bucket"), n_salts)

    def assign_tile(chunk: Column, salt: Column, is_probe: bool) -> Column:
        tile = xxhash64("bucket", chunk, salt)
        return struct(tile.alias("tile"), lit(is_probe).alias("visitor"))

    def arange(stop: Column) -> Column:
        return sequence(lit(0), stop - 1)

    targets = transform(
        arange(n_salts), lambda salt: assign_tile(chunk_id, salt, False)
    )
    probes = transform(
        arange(n_probed),
        lambda i: assign_tile((chunk_id + i) % n_chunks, probe_salt, True),
    )
    tiles = when(col("component") == col("main"), targets).otherwise(
        concat(targets, probes)
    )
    # A node is in one bucket per band, so the join with its sketch has no hot key.
    joined = skew_join(members, buckets, ["bucket"]).join(sketches, "node")
    is_partial = (n_chunks > n_probed).alias("partial")
    return joined.select(
        "node", "component", "band", *SKETCH_COLUMNS, is_partial, inline(tiles)
    )


def _generate_candidates(
    tiles: DataFrame, threshold: float, quota: int | None
) -> DataFrame:
    tile_quota = quota or sys.maxsize

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            tile = rows["tile"].to_numpy()
            last_tile_start = np.searchsorted(tile, tile[-1])
            yield from _find_best_matches(
                rows.slice(0, last_tile_start), threshold, tile_quota
            )
            pending = [rows.slice(last_tile_start)]
        for rows in pending:
            yield from _find_best_matches(rows, threshold, tile_quota)

    schema = (
        "node bigint, component bigint, put_off boolean, "
        "partners array<struct<estimate: double, partner: bigint, partner_component: bigint>>"
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "visitor", "node"
    )
    candidates = sorted_tiles.mapInArrow(search_tiles, schema)
    if not quota:
        return candidates
    partners = sort_array(flatten(collect_list("partners")), asc=False)
    return candidates.groupBy("node", "component").agg(
        F.slice(partners, 1, quota).alias("partners"),
        (bool_or("put_off") | (F.size(partners) > quota)).alias("put_off"),
    )


def _find_best_matches(
    rows: pa.RecordBatch, threshold: float, quota: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's best matches within its tile. Tiles must be complete and sorted."""
    if not len(rows):
        return
    node, component, is_partial, tile, is_probe = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("node", "component", "partial", "tile", "visitor")
    )
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    first_target = np.searchsorted(tile[targets], tile[probes])
    n_targets = np.searchsorted(tile[targets], tile[probes], "right") - first_target

    split_points = np.flatnonzero(np.diff(np.cumsum(n_targets) // _PAIR_BATCH_SIZE)) + 1
    match_counts = []
    best_targets = []
    best_estimates = []
    for batch in np.split(np.arange(len(probes)), split_points):
        probe_idx, offset = enumerate_ranges(n_targets[batch])
        left = probes[batch][probe_idx]
        right = targets[first_target[batch][probe_idx] + offset]
        is_unmerged = component[left] != component[right]
        probe_idx = probe_idx[is_unmerged]
        left = left[is_unmerged]
        right = right[is_unmerged]
        estimate, matches = _screen_pairs(rows, left, right, threshold)
        ranked = matches[np.lexsort((-estimate[matches], probe_idx[matches]))]
        match_counts.append(np.bincount(probe_idx[matches], minlength=len(batch)))
        best = ranked[enumerate_ranges(match_counts[-1])[1] < quota]
        best_targets.append(right[best])
        best_estimates.append(estimate[best])

    counts = np.concatenate(match_counts)
    selected = np.concatenate(best_targets)
    partners = pa.StructArray.from_arrays(
        [np.concatenate(best_estimates), node[selected], component[selected]],
        ["estimate", "partner", "partner_component"],
    )
    is_deferred = is_partial[probes] | (counts > quota)
    offsets = np.append(0, np.cumsum(np.minimum(counts, quota)))
    columns = {
        "node": node[probes],
        "component": component[probes],
        "put_off": is_deferred,
        "partners": pa.ListArray.from_arrays(offsets, partners),
    }
    yield pa.record_batch(columns).filter(is_deferred | (counts > 0))


def _screen_pairs(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's estimated similarity, and the indices of the pairs worth verifying."""
    band = rows["band"].to_numpy()
    size = rows["n_shingles"].to_numpy()
    signature, parities = (
        rows[name].flatten().to_numpy().reshape(len(rows), -1)
        for name in ("signature", "parities")
    )
    differences = signature[left] ^ signature[right]
    estimate = minhash.estimate_similarity(differences)
    meets_cutoff = estimate >= minhash.similarity_estimate_cutoff(
        threshold, signature.shape[1]
    )
    # Deduplicate across bands by keeping a pair only in its first matching band.
    candidates = np.flatnonzero(
        meets_cutoff & ((differences == 0).argmax(axis=1) == band[left])
    )
    left, right = left[candidates], right[candidates]
    total_sizes = size[left] + size[right]
    upper_bound = minhash.similarity_upper_bound(
        parities[left] ^ parities[right], total_sizes
    )
    return estimate, candidates[upper_bound >= threshold]
