"""Distributed connected components for graphs that are too large for one machine."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from starsift.common.scratch import materialize
from starsift.common.sizing import is_tiny
from starsift.common.skew import skew_join

# A task flushes and resets its union-find state once it holds this many nodes.
MAX_TASK_NODES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` must be materialized and have ``source`` and ``target`` columns.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into a nearby leader, shrinking the graph by a constant factor. Even a single long chain
    therefore takes a logarithmic number of iterations, and the total work is linear.
    """
    leader_mappings: list[DataFrame] = []
    while (num_edges := edges.count()) and not (
        is_tiny(edges) and 2 * num_edges < MAX_TASK_NODES
    ):
        leaders, edges = _merge_into_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)

    labels = (
        edges.limit(0)
        if not num_edges
        else materialize(_contract_within_partitions(edges.coalesce(1), seed=0))
    )
    for leaders in reversed(leader_mappings):
        joined = skew_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "leader").alias("root"))
        )
    return labels.toDF("node", "component")


def _rank(node: str, seed: int) -> Column:
    return xxhash64(lit(seed), node).alias(f"{node}_rank")


def _merge_into_leaders(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the node-to-``leader`` mapping and the remaining edges between leaders."""
    node_roots = materialize(_contract_within_partitions(edges, seed))
    leader = F.min(struct(_rank("root", seed), "root"))["root"]
    leaders = materialize(node_roots.groupBy("node").agg(leader.alias("leader")))

    leader_edges = skew_join(node_roots, leaders.toDF("root", "target"), ["root"])
    leader_edges = skew_join(
        leader_edges, leaders.toDF("node", "source"), ["node"], costly=True
    )
    remaining_edges = leader_edges.filter("source != target").select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return leaders, materialize(remaining_edges.distinct())


def _contract_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find per partition to map each ``node`` to its lowest-ranked reachable ``root``.

    Like a partial aggregation, this reduces the data locally before the shuffle.
    """
    max_nodes = MAX_TASK_NODES

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents: dict[tuple[int, Hashable], tuple[int, Hashable]] = {}

        def find_root(node: tuple[int, Hashable]) -> tuple[int, Hashable]:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        def flush_roots() -> pa.RecordBatch:
            roots = {
                node_id: find_root((rank, node_id))[1] for rank, node_id in parents
            }
            parents.clear()
            return pa.record_batch({"node": list(roots), "root": list(roots.values())})

        for batch in batches:
            for edge in zip(*batch.to_pydict().values(), strict=True):
                min_root, max_root = sorted([find_root(edge[:2]), find_root(edge[2:])])
                parents[max_root] = min_root
            if len(parents) >= max_nodes:
                yield flush_roots()
        if parents:
            yield flush_roots()

    node_type = edges.schema["source"].dataType.simpleString()
    ranked = edges.select(
        _rank("source", seed), "source", _rank("target", seed), "target"
    )
    return ranked.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
