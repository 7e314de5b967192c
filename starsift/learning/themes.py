"""Discover review themes without supervision, and propose them as a rule document.

All words of all reviews are used. Two words share an edge if they co-occur more often than expected
by chance, and themes are the factors of that sparse word-by-word matrix (Yan et al., 2013). Factors
are kept orthogonal, so each word has one theme. The matrix and the factors are both DataFrames.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from starsift.common.costly import explode_once
from starsift.common.ranking import top_per_group
from starsift.common.scratch import materialize, temporary_tables
from starsift.common.settings import create_local_table
from starsift.common.sizing import is_small, repartition_if_small
from starsift.common.skew import skew_join
from starsift.functions.keywords import Rules, match_topics
from starsift.functions.text import Analyzer, split_sentences
from starsift.operators.reviews import sentiment_counts
from starsift.sources.rules import rules_to_table

# Keywords match as substrings, so those shorter than this are padded with spaces.
_SAFE_WORD_LENGTH = 3

# Co-occurrence window: the maximum distance between two words, ignoring stop words.
_REACH = 3

# A pair's count is reduced by this many standard errors before it is compared with chance.
_STANDARD_ERRORS = 2

# Factors converge once an iteration changes no word's theme, and no weight by more than this.
_TOLERANCE = 1e-6

# Oscillating iterations allowed before damping starts, and the inertia added by each further one.
_FREE_SWAPS = 30
_INERTIA_STEP = 0.01

# Raise an error if the factors have not converged after this many iterations.
_MAX_STEPS = 10_000
_UNSETTLED = f"the themes did not settle in {_MAX_STEPS:,} steps"

# Minimum keyword weight, as a fraction of the highest weight in its theme.
_MIN_WEIGHT = 0.1


def discover_topics(
    reviews: DataFrame, analyzer: Analyzer, themes: int = 20, keywords: int = 8
) -> DataFrame:
    """Return one row per proposed ``topic``, with its ``keywords`` by descending weight.

    ``reviews`` and ``negative_share`` describe the reviews the topic would tag. ``rules_json`` is
    the full proposal as a rule document, ready for ``refresh_topics``.
    """
    reviews = repartition_if_small(reviews)
    with temporary_tables(reviews.sparkSession):
        edges = _build_affinity_graph(reviews, analyzer)
        rules = _propose_rules(
            _factorise(edges, _select_seed_words(edges, themes)), keywords
        )

    proposal = rules_to_table(reviews.sparkSession, rules)
    tags = explode_once(reviews, match_topics(col("review_text"), rules), "topic")
    counts = tags.groupBy("topic").agg(*sentiment_counts())
    review_count = zeroifnull(col("positive") + col("negative"))
    return proposal.join(counts, "topic", "left").select(
        *proposal.columns,
        review_count.alias("reviews"),
        try_divide("negative", review_count).alias("negative_share"),
        lit(json.dumps(rules, ensure_ascii=False)).alias("rules_json"),
    )


def _build_affinity_graph(reviews: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return co-occurrence edges (``word``, ``other``, ``affinity``) in both directions."""
    next_words = array(*[get("words", col("index") + n + 1) for n in range(_REACH)])
    pairs = materialize(
        reviews.select(explode(split_sentences("review_text")).alias("sentence"))
        .select(analyzer.words("sentence").alias("words"))
        .select("words", posexplode("words").alias("index", "first"))
        .select("first", explode(next_words).alias("second"))
        .filter("first != second")
        .selectExpr("least(first, second) as word", "greatest(first, second) as other")
        .groupBy("word", "other")
        .count()
    )
    pairs = pairs.union(pairs.select("other", "word", "count"))
    totals = materialize(
        pairs.groupBy("word").agg(F.sum("count").cast("double").alias("total"))
    )
    grand_total = totals.agg(F.sum("total")).first()[0] or 1

    lower_bound = col("count") - _STANDARD_ERRORS * sqrt("count")
    product = col("total") * col("other_total")
    affinity = ((lower_bound - product / grand_total) / sqrt(product)).alias("affinity")
    pairs = skew_join(pairs.filter(lower_bound > 0), totals, ["word"])
    pairs = skew_join(
        pairs, totals.toDF("other", "other_total"), ["other"], costly=True
    )
    return materialize(pairs.select("word", "other", affinity).filter("affinity > 0"))


def _select_seed_words(edges: DataFrame, themes: int) -> list[str]:
    """Select an independent set of words with a high total affinity.

    Each pass picks the words stronger than all their remaining neighbours, then removes them and
    their neighbours from the candidates.
    """
    strength = F.round(F.sum("affinity"), 9).alias("strength")
    remaining = materialize(edges.groupBy("word").agg(strength))
    seeds = []
    while len(seeds) < themes:
        neighbours = skew_join(edges, remaining.toDF("other", "strength"), ["other"])
        neighbours = neighbours.groupBy("word").agg(
            F.max(struct("strength", "other")).alias("rival")
        )
        local_maxima = remaining.join(neighbours, "word", "left").filter(
            "rival is null or (strength, word) > (rival.strength, rival.other)"
        )
        new_seeds = local_maxima.orderBy(desc("strength"), "word").take(
            themes - len(seeds)
        )
        if not new_seeds:
            break
        seeds += [row.word for row in new_seeds]
        covered = edges.filter(col("other").isin(seeds)).select(
            explode(array("word", "other"))
        )
        remaining = materialize(
            remaining.join(covered.distinct().toDF("word"), "word", "left_anti")
        )
    return seeds


@dataclass
class _Inertia:
    """Damping term that raises a word's score for its current theme, per unit of its weight.

    All words are updated synchronously, so two connected groups can swap themes indefinitely. The
    affinity matrix has no eigenvalue below -1, so an inertia of 1 is enough to guarantee that every
    iteration improves the fit and no state repeats.
    """

    swaps: int = 0

    @property
    def pull(self) -> float:
        """Damping factor: zero at first, then increasing with each oscillating iteration."""
        return max(0, self.swaps - _FREE_SWAPS) * _INERTIA_STEP


def _factorise(edges: DataFrame, seed_words: list[str]) -> DataFrame:
    """Factorise the affinity matrix into a ``theme`` and ``weight`` for each ``word``.

    In each iteration, every theme scores the neighbours of its words, and each word is assigned to
    its highest-scoring theme. Inertia favours the current theme, and grows while words oscillate.
    Convergence can take hundreds of iterations, so graphs small enough to broadcast run in memory.
    """
    spark = edges.sparkSession
    schema = "word string, theme string, weight double"
    if seed_words and is_small(edges):
        return create_local_table(
            spark, _factorise_in_memory(edges, seed_words), schema
        )

    weights = create_local_table(
        spark, [(word, word, 1.0) for word in seed_words], schema
    )
    weights = weights.withColumn("old_theme", col("theme"))
    inertia = _Inertia()
    has_changed = ~col("theme").eqNullSafe(col("old_theme"))
    for _ in range(_MAX_STEPS):
        updated = materialize(_update_theme_assignments(edges, weights, inertia.pull))
        stats = updated.groupBy("theme").agg(
            sqrt(F.sum(F.pow("weight", 2))).alias("norm"),
            bool_or(has_changed).alias("gained"),
            bool_or(has_changed & (col("theme") == col("older_theme"))).alias(
                "regained"
            ),
        )
        stats = stats.collect()
        if not stats:
            return weights.drop("old_theme")
        norms = create_map(
            *(lit(value) for row in stats for value in (row.theme, row.norm))
        )
        weights = updated.withColumn(
            "weight", try_divide("weight", norms[col("theme")])
        )
        inertia.swaps += any(row.regained for row in stats)
        delta = F.abs(zeroifnull("weight") - zeroifnull("old_weight"))
        if (
            not any(row.gained for row in stats)
            and weights.filter(delta > _TOLERANCE).isEmpty()
        ):
            return weights.select("word", "theme", "weight")
    raise RuntimeError(_UNSETTLED)


def _update_theme_assignments(
    edges: DataFrame, weights: DataFrame, inertia: float
) -> DataFrame:
    """Return each word's next ``theme`` and unnormalised ``weight``, with its previous values."""
    joined = skew_join(
        edges, weights.selectExpr("word as other", "theme", "weight"), ["other"]
    )
    shares = inline(
        expr("array((word, 1D as share), (other as word, affinity as share))")
    )
    scores = joined.select(
        "theme", shares, (col("affinity") * col("weight")).alias("pull")
    )
    history = {"old_theme": "theme", "older_theme": "old_theme", "old_weight": "weight"}
    current = weights.select(
        "word",
        "theme",
        lit(inertia).alias("share"),
        col("weight").alias("pull"),
        *(col(source).alias(name) for name, source in history.items()),
    )
    score = F.round(F.sum(col("pull") * col("share")), 9).alias("weight")
    scores = (
        scores.union(current.select(scores.columns)).groupBy("word", "theme").agg(score)
    )
    candidates = scores.select("word", struct("weight", "theme").alias("best"))
    candidates = candidates.unionByName(
        current.select("word", *history), allowMissingColumns=True
    )
    best = candidates.groupBy("word").agg(
        *(F.max(name).alias(name) for name in ["best", *history])
    )
    return best.select("word", "best.theme", "best.weight", *history)


def _factorise_in_memory(edges: DataFrame, seed_words: list[str]) -> list[tuple]:
    """Run the ``_factorise`` algorithm on the driver. Theme -1 marks words not yet assigned."""
    table = edges.toArrow()
    words, word = np.unique(table["word"].to_numpy(), return_inverse=True)
    other = words.searchsorted(table["other"].to_numpy())
    affinity = table["affinity"].to_numpy()
    # Break score ties in favour of the theme whose name sorts last.
    names = sorted(seed_words, reverse=True)
    themes, weights = np.full(len(words), -1), np.zeros(len(words))
    seed_indices = words.searchsorted(names)
    themes[seed_indices], weights[seed_indices] = range(len(names)), 1
    old_themes, inertia = themes, _Inertia()
    for _ in range(_MAX_STEPS):
        older_themes = old_themes
        old_themes = themes
        old_weights = weights
        scores = np.zeros((len(words), len(names) + 1))
        scores[np.arange(len(words)), themes] = inertia.pull * weights
        reached = np.zeros(scores.shape, bool)
        for target, share in ((word, 1), (other, affinity)):
            np.add.at(
                scores, (target, themes[other]), affinity * weights[other] * share
            )
            reached[target, themes[other]] = True
        scores = np.where(reached, scores.round(9), -1)[:, :-1]
        themes = np.where(scores.max(axis=1) >= 0, scores.argmax(axis=1), -1)
        weights = scores.max(axis=1).clip(0)
        norms = np.sqrt(np.bincount(themes + 1, weights**2))[themes + 1]
        weights = weights / np.where(norms > 0, norms, 1)
        inertia.swaps += bool(((themes != old_themes) & (themes == older_themes)).any())
        if (themes == old_themes).all() and np.abs(
            weights - old_weights
        ).max() <= _TOLERANCE:
            assigned = np.flatnonzero(themes >= 0)
            return [(words[i], names[themes[i]], float(weights[i])) for i in assigned]
    raise RuntimeError(_UNSETTLED)


def _propose_rules(weights: DataFrame, keywords: int) -> Rules:
    """Build one rule per theme from its highest-weighted words, named after the top two."""
    top_words = top_per_group(weights, ["theme"], [desc("weight"), "word"], keywords)
    ranked = sort_array(collect_list(struct("place", "word", "weight")))
    rules = {}
    for _, entries in top_words.dropna().groupBy("theme").agg(ranked).collect():
        words = [
            word
            for _, word, weight in entries
            if weight >= _MIN_WEIGHT * entries[0].weight
        ]
        rules[" ".join(words[:2])] = [
            w if len(w) >= _SAFE_WORD_LENGTH else f" {w} " for w in words
        ]
    return dict(sorted(rules.items()))
