"""Mix sources into a single training order using time-varying sampling weights.

Training time is normalized to [0, 1]. Integrating a source's weight over time gives its share of
the word budget and its cumulative demand at any time. Each source's documents are shuffled and
concatenated for as many epochs as needed, then scheduled by inverting the cumulative demand.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from starsift.common.ranking import range_partition_and_sort
from starsift.common.scratch import materialize, materialize_result
from starsift.common.settings import collect_small_table, create_local_table
from starsift.common.skew import skew_join
from starsift.llm.arrays import bind_once
from starsift.llm.blocks import map_text_blocks
from starsift.llm.rows import join_by_row_key, row_key
from starsift.llm.words import Texts

Source = str | None

# Per-source weights at evenly spaced knots in [0, 1], linearly interpolated between knots.
Schedules = Mapping[Source, Sequence[float]]


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules | Callable[[list[Source]], Schedules],
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the training ``positions``.

    ``docs`` must include a ``source`` column; sizes are word counts. ``schedules`` may be a callable
    that receives all sources, sorted by code point with null last. A total of ``budget`` times the
    corpus size is allocated in proportion to the sources' mean weights. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed. Sources without a schedule are
    excluded from the mix. At most one million sources are supported.

    Documents are sampled whole, once per position, so a source deviates from its target by at most
    half a document. A position is the mix's cumulative word demand at the document's midpoint.
    Documents without words get no positions. Duplicate rows count as one document and share its
    positions.
    """
    spark = docs.sparkSession
    key = row_key("text", "source")

    def build_plan() -> DataFrame:
        keyed_docs = docs.select(
            key.alias("key"), struct("source").alias("origin"), "text"
        )
        doc_sizes = map_text_blocks(
            keyed_docs,
            lambda b: {"size": Texts.of(b["text"]).words().counts},
            "size long",
        )
        unique_docs = materialize(
            doc_sizes.groupBy(doc_sizes.columns).agg(F.sum("size").alias("words"))
        )
        source_totals = unique_docs.groupBy("origin.source").agg(
            F.sum("words"), count("*")
        )
        source_stats = sorted(
            collect_small_table(source_totals, "sources"),
            key=lambda row: (row[0] is None, row[0]),
        )
        names, sizes, counts = (
            [row[column] for row in source_stats] for column in range(3)
        )

        weights = _build_weight_matrix(
            names, schedules(names) if callable(schedules) else schedules
        )
        mean_weights = _integrate(weights)[:, -1]
        targets = allocate_with_caps(
            budget * sum(sizes), mean_weights, max_epochs * np.array(sizes, float)
        )
        rates = (
            weights * (targets / np.where(mean_weights > 0, mean_weights, 1))[:, None]
        )
        columns = (
            names,
            sizes,
            counts,
            targets.tolist(),
            rates.tolist(),
            _integrate(rates).tolist(),
        )
        sources = create_local_table(
            spark,
            zip(*columns, strict=True),
            "source string, source_size long, units long, target double, "
            "rates array<double>, demand array<double>",
        ).withColumn("origin", struct("source"))

        with_counts = skew_join(
            unique_docs, sources.select("origin", "units"), ["origin"]
        )
        with_offsets = skew_join(
            _with_offsets(with_counts, seed), sources.drop("units"), ["origin"]
        )
        positions = _training_positions(rates.sum(axis=0), max_epochs).alias(
            "positions"
        )
        return with_offsets.select("key", "size", "source_size", "target", positions)

    return join_by_row_key(docs, key, materialize_result(spark, build_plan))


def order_curriculum(planned_docs: DataFrame) -> DataFrame:
    """Explode planned documents to one row per ``position``, range-sorted into training order."""
    exploded = planned_docs.withColumn("position", explode("positions")).drop(
        "positions"
    )
    return range_partition_and_sort(exploded, ["position", "doc_id"])


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    allocations = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - allocations[~is_active].sum()
        allocations[is_active] = (
            remaining * weights[is_active] / weights[is_active].sum()
        )
        exceeds_cap = allocations > caps
        if not exceeds_cap.any():
            break
        allocations[exceeds_cap], is_active[exceeds_cap] = caps[exceeds_cap], False
    return allocations


def _build_weight_matrix(sources: list[Source], schedules: Schedules) -> np.ndarray:
    """Return one row of weights per source, treating single-weight schedules as constant."""
    num_knots = max([2, *map(len, schedules.values())])
    if any(
        len(schedule) not in (1, num_knots) or min(schedule) < 0
        for schedule in schedules.values()
    ):
        raise ValueError(
            "schedules must be constant or equally long, and never negative"
        )
    rows = [
        np.broadcast_to(schedules.get(source, [0]), num_knots) for source in sources
    ]
    return np.array(rows, float).reshape(len(sources), num_knots)


def _integrate(rates: np.ndarray) -> np.ndarray:
    """Integrate piecewise linear ``rates`` from time 0 to each knot."""
    areas = (rates[..., :-1] + rates[..., 1:]) / 2 / (rates.shape[-1] - 1)
    return np.cumsum(np.insert(areas, 0, 0, axis=-1), axis=-1)


def _with_offsets(unique_docs: DataFrame, seed: int) -> DataFrame:
    """Randomly order each source's documents and add each one's starting word ``offset``.

    Uses a two-level prefix sum: a source of n documents is split into about sqrt(n) buckets, each
    summed independently and then shifted by the total of the preceding buckets. This limits window
    partitions to roughly sqrt(n) rows.
    """
    random_value = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / (1 << 53)
    bucketed = unique_docs.withColumns(
        {"draw": random_value, "range": floor(random_value * ceil(sqrt("units")))}
    )

    def sum_preceding_words(partition_cols: list[str], *order_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("words").over(window) - col("words")

    bucket_totals = bucketed.groupBy("origin", "range").agg(
        F.sum("words").alias("words")
    )
    bucket_offsets = bucket_totals.select(
        "origin", "range", sum_preceding_words(["origin"], "range").alias("shift")
    )
    offset = col("shift") + sum_preceding_words(["origin", "range"], "draw", "key")
    return bucketed.join(bucket_offsets, ["origin", "range"]).withColumn(
        "offset", offset
    )


def _training_positions(total_rates: np.ndarray, max_epochs: int) -> Column:
    """Return a document's position for each epoch where its midpoint is below the source's target."""
    num_segments = len(total_rates) - 1
    mix_rates = lit(total_rates.tolist())
    mix_demand = lit(_integrate(total_rates).tolist())

    def compute_position(word_offset: Column) -> Column:
        segment_index = size(
            F.filter(
                F.slice("demand", 2, num_segments - 1),
                lambda demand: demand <= word_offset,
            )
        )
        return bind_once(
            segment_index, lambda segment: interpolate_position(word_offset, segment)
        )

    def interpolate_position(word_offset: Column, segment: Column) -> Column:
        # Demand is quadratic within a segment; this form of the root is also exact for a constant rate.
        area = (word_offset - col("demand")[segment]) * num_segments
        start = col("rates")[segment]
        end = col("rates")[segment + 1]
        rate_at_offset = sqrt(
            greatest(start * start + 2 * (end - start) * area, lit(0.0))
        )
        elapsed = zeroifnull(try_divide(2 * area, start + rate_at_offset))
        start = mix_rates[segment]
        end = mix_rates[segment + 1]
        return (
            mix_demand[segment]
            + elapsed * (start + (end - start) * elapsed / 2) / num_segments
        )

    first_midpoint = col("offset") + col("words") / 2
    epochs = sequence(lit(0), lit(max_epochs - 1))
    midpoints = transform(
        epochs, lambda epoch: first_midpoint + epoch * col("source_size")
    )
    selected = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    return transform(selected, lambda midpoint: compute_position(midpoint))
