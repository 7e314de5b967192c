"""Graph algorithms over the catalogue's "bought together" and "also bought" links.

Self-loops and edges to unknown products are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
    zeroifnull,
)

from starsift.common.components import connected_components
from starsift.common.scratch import iterate_with_checkpoints, materialize
from starsift.common.skew import repeated_join, skew_join


def product_families(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Assign each product a ``family``: its connected component in the bought-together graph.

    A family is identified by its smallest product id, and its review count is summed over members.
    """
    components = connected_components(_extract_edges(products, "bought_together"))
    members = materialize(
        products.select("asin")
        .distinct()
        .join(components.withColumnRenamed("node", "asin"), "asin", "left")
        .join(reviews.groupBy("asin").count(), "asin", "left")
        .withColumn("component", coalesce("component", "asin"))
    )
    families = members.groupBy("component").agg(
        F.min("asin").alias("family"),
        count("*").alias("family_size"),
        zeroifnull(F.sum("count")).alias("family_reviews"),
    )
    return skew_join(members.drop("count"), families, ["component"]).drop("component")


def product_link_rank(
    products: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank ``score`` and ``in_links`` in the also-bought graph.

    Dangling nodes distribute their score across all products. A virtual node holds their total, so
    each iteration is one join and one sum. Edges are shuffled once; after that, only scores are.
    """
    edges = _extract_edges(products, "also_bought")
    nodes = materialize(
        products.select(col("asin").alias("source"))
        .distinct()
        .join(
            edges.groupBy("source").agg(count("*").alias("out_links")), "source", "left"
        )
    )
    num_nodes, num_sources, max_id = nodes.agg(
        count("*"), count("out_links"), F.max("source")
    ).first()
    # The virtual node's id sorts after every product id, so it cannot collide with one.
    virtual_id = f"{max_id}+"
    uniform_weight = 1 / max(num_nodes, 1)
    transitions = materialize(
        _build_transition_edges(edges, nodes, virtual_id, uniform_weight)
    )

    def initial_score(node_col: str) -> Column:
        return (
            when(col(node_col) == virtual_id, num_nodes - num_sources).otherwise(1)
            * uniform_weight
        )

    incoming_score = F.sum(col("score") * col("share"))
    score = (1 - damping) * initial_score("target") + damping * incoming_score
    initial_ranks = transitions.select(
        "source", initial_score("source").alias("score")
    ).distinct()
    with repeated_join(transitions, ["source"]) as join_transitions:

        def update_ranks(scores: DataFrame) -> DataFrame:
            return (
                join_transitions(scores)
                .groupBy("target")
                .agg(score)
                .toDF("source", "score")
            )

        ranks = iterate_with_checkpoints(initial_ranks, update_ranks, iterations).toDF(
            "asin", "score"
        )

    in_degrees = edges.groupBy(col("target").alias("asin")).count()
    ranked = ranks.filter(col("asin") != virtual_id).join(in_degrees, "asin", "left")
    return ranked.select("asin", "score", zeroifnull("count").alias("in_links"))


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, virtual_id: str, uniform_weight: float
) -> DataFrame:
    """Compute the transition weight (``share``) from each ``source`` to each ``target``.

    The virtual node links to every product and receives a copy of all dangling nodes' inflow.
    """
    product_edges = skew_join(edges, nodes, ["source"]).select(
        "source", "target", (1 / col("out_links")).alias("share")
    )
    transitions = product_edges.union(
        nodes.select(lit(virtual_id), "source", lit(uniform_weight))
    )
    joined = skew_join(
        transitions, nodes.toDF("target", "out_links"), ["target"], costly=True
    )
    dangling_weight = F.sum(when(isnull("out_links"), col("share")).otherwise(0)).alias(
        "share"
    )
    virtual_edges = joined.groupBy("source", lit(virtual_id)).agg(dangling_weight)
    # Keep the virtual node's self-loop even at zero weight, or it would drop out of the scores.
    return transitions.union(
        virtual_edges.filter((col("share") > 0) | (col("source") == virtual_id))
    )


def _extract_edges(products: DataFrame, relation: str) -> DataFrame:
    """Extract distinct ``source`` to ``target`` edges from one of the ``related`` lists."""
    target = explode(col("related")[relation]).alias("target")
    raw_edges = products.select(col("asin").alias("source"), target).filter(
        "source != target"
    )
    valid_targets = products.select(col("asin").alias("target")).distinct()
    edges = skew_join(raw_edges, valid_targets, ["target"], "left_semi")
    return materialize(edges.select("source", "target").distinct())
