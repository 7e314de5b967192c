"""Detect and redact PII by classifying candidate spans with boosted trees.

High-recall patterns generate candidates, the trees score them on format and context features, and a
calibrated threshold per PII kind filters them. The trees are compiled into a Spark expression, so
the corpus is scanned once, using only built-in functions and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.common.costly import compute_once
from starsift.llm.arrays import bind_once, prefix_scan
from starsift.llm.boosting import BoostedTrees
from starsift.llm.pii_candidates import PII_KINDS, find_candidate_spans

_BOOSTING_ROUNDS = 24
_MAX_TREE_DEPTH = 4
_NUM_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over ``width`` features, with one probability threshold per PII kind."""

    trees: BoostedTrees
    width: int
    thresholds: tuple[float, ...]


def fit_span_model(
    annotated: DataFrame,
    false_negative_cost: float = 2.0,
    max_candidates: int = 200_000,
) -> SpanModel:
    """Train a classifier on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is labelled positive if its intersection over union with a ground-truth span of the
    same kind exceeds 0.5. Up to ``max_candidates`` are sampled by text hash. Candidates from two
    thirds of the texts train the trees. The rest are held out to calibrate the probabilities and
    select minimum-cost thresholds, where a false negative costs ``false_negative_cost`` times as
    much as a false positive.
    """

    def matches_candidate(span: Column) -> Column:
        intersection = least(span.end, "end") - greatest(span.start, "start")
        union = greatest(span.end, "end") - least(span.start, "start")
        return (span.kind == lit(list(PII_KINDS))[col("kind")]) & (
            2 * intersection > union
        )

    text_hash = xxhash64("text").alias("draw")
    candidates = annotated.select(
        text_hash, "spans", inline(find_candidate_spans(col("text")))
    )
    sample = (
        candidates.filter("NOT certain")
        .withColumn("label", coalesce(exists("spans", matches_candidate), lit(False)))
        .select("draw", "kind", "features", "label")
        .orderBy("draw", "kind", "features", "label")
        .take(max_candidates)
    )
    if not sample:
        return SpanModel(BoostedTrees(()), 0, (1.0,) * len(PII_KINDS))
    text_hashes, kinds, features, labels = map(np.array, zip(*sample, strict=True))
    held_out = text_hashes % _NUM_FOLDS == 0
    trees = BoostedTrees.fit(
        features[~held_out], labels[~held_out], _BOOSTING_ROUNDS, _MAX_TREE_DEPTH
    )
    trees = trees.calibrated(features[held_out], labels[held_out])
    probabilities = trees.predict(features)
    kind_masks = (held_out & (kinds == kind) for kind in range(len(PII_KINDS)))
    thresholds = tuple(
        _select_threshold(probabilities[mask], labels[mask], false_negative_cost)
        for mask in kind_masks
    )
    return SpanModel(trees, features.shape[1], thresholds)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``probability`` of each PII match.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Spans are sorted by start,
    then in ``PII_KINDS`` order. Well-formed email and IPv4 addresses, card numbers and
    international phone numbers are marked ``certain`` and reported regardless of the model's score.
    Other detections are dropped if they are contained in an earlier or longer span. Null and empty
    texts have no spans.
    """
    thresholds = lit(list(model.thresholds))

    def score_candidate(candidate: Column) -> Column:
        features = [candidate.features[i] for i in range(model.width)]
        probability = when(candidate.certain, 1.0).otherwise(
            model.trees.probability(features)
        )
        fields = [
            candidate[name].alias(name) for name in ("start", "kind", "end", "certain")
        ]
        return struct(*fields, probability.alias("probability"))

    def with_kind_name(span: Column) -> Column:
        return span.withField("kind", lit(list(PII_KINDS))[span.kind])

    scored = transform(find_candidate_spans(col("text")), score_candidate)
    accepted = F.filter(scored, lambda span: span.probability >= thresholds[span.kind])
    spans = transform(sort_array(_drop_nested_spans(accepted)), with_kind_name)
    return compute_once(docs, spans, "spans")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the kind of the first span. Null text stays null.
    """

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            previous_end = _previous_max_end(max_ends, index)
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    redacted = bind_once(
        split(text, ""),
        lambda chars: bind_once(
            _running_max_end(spans), lambda ends: replace_spans(chars, ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of ``end`` over spans sorted by start."""
    return prefix_scan(spans["end"], greatest)


def _previous_max_end(max_ends: Column, index: Column) -> Column:
    return zeroifnull(get(max_ends, index - 1))


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = span.start, -span.end, ~span.certain, -span.probability
        return struct(struct(*sort_key).alias("order"), span.alias("span"))

    def drop_contained(sorted_spans: Column) -> Column:
        return bind_once(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda s, i: s.certain | (s.end > _previous_max_end(max_ends, i)),
            ),
        )

    return bind_once(
        sort_array(transform(spans, with_sort_key))["span"], drop_contained
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost.

    Ties are broken by distance from the optimal threshold for a perfectly calibrated model.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)

    def compute_cost(threshold: float) -> tuple[float, float]:
        predicted = probabilities >= threshold
        return np.sum(predicted & ~labels) + false_negative_cost * np.sum(
            labels & ~predicted
        ), abs(threshold - bayes_threshold)

    return min(
        [bayes_threshold, *np.linspace(0.05, 0.95, 19).tolist()], key=compute_cost
    )
