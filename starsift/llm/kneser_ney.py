"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) as Spark tables.

One model is trained per value of ``lang``. Text is split on ASCII whitespace without normalization,
and words are represented by 64-bit hashes. Each text is padded on both sides with ``order - 1``
boundary tokens; the trailing ones are predicted like words.

The model is stored in additive form. A text's log-probability is a baseline that treats every token
as unknown, plus one ``score`` per occurrence of a stored n-gram of any order. Lookups are
independent, so scoring is a single join that can be sharded by n-gram.

Counting and scoring both shuffle more data than the input size, so both run in multiple passes over
model shards. An n-gram's shard key is its second-to-last word, which it shares with its suffixes
down to the bigram. A unigram's shard key is the word itself. Within a pass, n-grams are packed into
arrays and shuffled to slices of bounded size.
"""

from collections.abc import Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    posexplode,
    rint,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starsift.common.scratch import TempTableGroup, materialize
from starsift.common.sizing import estimated_bytes
from starsift.common.skew import skew_join
from starsift.llm.blocks import lend, iter_text_blocks, configure_arrow_batch_size
from starsift.llm.ngram_counts import (
    BAND_COLUMNS,
    MAX_ORDER,
    COUNT_OF_COUNTS_COLUMNS,
    NUM_SHARDS,
    NgramLevel,
    count_contexts,
    compute_counts_of_counts,
    count_ngrams,
    count_words,
    hash_ngrams,
    get_shard_key,
    find_positions_in_part,
    read_levels,
    tokenize,
)
from starsift.llm.ngram_lookup import (
    REQUEST_SCHEMA,
    Summary,
    build_lookup_requests,
    sum_scores,
)
from starsift.llm.passes import count_passes, run_in_passes, shuffles_freed
from starsift.llm.slices import (
    build_index_lookup,
    group_hashes,
    look_up_ngrams,
    pack_by_slice,
    place,
    partition_into_slices,
    unpack,
)

# Frequent n-grams would skew the join, so every task gets a lookup table of at most this many
# slots. Each slot holds the most frequent n-gram that hashes to it.
HOT_NGRAMS = 1 << 20

# Maximum size, in 64-bit words, of the Bloom filter that prunes most unseen n-grams before the join.
MAX_FILTER_WORDS = 1 << 22

# Up to those limits, both structures get one entry per this many model bytes (about four n-grams).
_BYTES_PER_ENTRY = 40

# Approximate maximum bytes of stored training text per slice. A task loads one slice at a time.
SLICE_BYTES = 1 << 20

# Scores are fixed-point integers (millionths of a nat), so sums are independent of addition order.
_UNITS_PER_NAT = 1_000_000

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Parquet v2 delta-encodes the sorted hashes and bit-packs the scores.
_COMPACT = {"parquet.writer.version": "v2"}

_PHRASES = "slice long, gram array<long>, score array<int>, count array<long>, order array<tinyint>"


@dataclass(frozen=True)
class LanguageModel:
    """Model tables storing each hashed ``gram`` with its ``order``, ``count`` and ``score``.

    ``words`` holds the unigrams with their ``shard``, plus one order-0 row per language, keyed by
    the language hash, with the unknown-word score. Each table in ``phrases`` holds the higher-order
    n-grams of one pass, as arrays pre-partitioned into ``slices`` slices.
    """

    order: int
    slices: int
    words: DataFrame
    phrases: list[DataFrame]

    @property
    def ngrams(self) -> DataFrame:
        """The full model, with one row per n-gram."""
        columns = ["gram", "order", "count", "score"]
        higher_order = [
            table.select(inline(arrays_zip(*columns))) for table in self.phrases
        ]
        return reduce(DataFrame.union, higher_order, self.words.select(*columns))

    def shards(self, part: int, num_parts: int) -> tuple[DataFrame, int]:
        """Return slices covering at least one pass's n-grams, and their estimated size in bytes."""
        phrases = (
            self.phrases
            if len(self.phrases) % num_parts
            else self.phrases[part::num_parts]
        )
        unigrams = self.words.filter(
            col("shard").isin(*range(part, NUM_SHARDS, num_parts))
        )
        unigrams = partition_into_slices(
            unigrams.select("gram", col("score").cast("int"), "count"), self.slices
        )
        size_bytes = estimated_bytes(self.words) // num_parts + sum(
            map(estimated_bytes, phrases)
        )
        return (
            reduce(
                DataFrame.union, [table.drop("order") for table in phrases], unigrams
            ),
            size_bytes,
        )


def train_language_model(
    texts: DataFrame, order: int = 3, min_count: int = 1
) -> LanguageModel:
    """Train one model per ``lang`` on all of ``text``, treating null as a separate language.

    N-grams of order two or higher that occur fewer than ``min_count`` times contribute to all counts
    but are pruned from the model; their probability mass goes to the next lower order.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    corpus = texts.filter(col("text").rlike(r"\S"))
    corpus = corpus.select("text", xxhash64("lang").alias("language"))
    spark = texts.sparkSession
    configure_arrow_batch_size(spark)

    with shuffles_freed(spark), ExitStack() as stack:

        def create_table_group() -> TempTableGroup:
            return stack.enter_context(closing(TempTableGroup(spark)))

        corpus_group = create_table_group()
        stats_group = create_table_group()
        corpus = corpus_group.store(corpus)
        num_parts = count_passes(corpus)
        min_slices = ceil(estimated_bytes(corpus) / num_parts / SLICE_BYTES)
        num_slices = max(spark.sparkContext.defaultParallelism, min_slices)
        count_groups = [create_table_group() for _ in range(num_parts)]
        counts = [
            group.store(count_ngrams(corpus, order, part, num_parts, num_slices))
            for part, group in enumerate(count_groups)
        ]
        corpus_group.close()

        all_counts = reduce(DataFrame.union, counts)
        estimator = _Estimator.of(all_counts, order, min_count, num_slices, stats_group)
        unigrams, phrases = estimator.word_scores(), []
        if order > 1:
            weights = create_table_group().store(
                partition_into_slices(estimator.weights(), num_slices)
            )
            stats_group.close()
            # Drop each part's counts once its scores are written, to avoid storing n-grams twice.
            for part_counts, group in zip(counts, count_groups, strict=True):
                scores = _score_higher_order_ngrams(
                    part_counts, weights, min_count, num_slices
                )
                phrases.append(materialize(scores, _COMPACT))
                group.close()
    return LanguageModel(order, num_slices, unigrams, phrases)


def with_log_perplexity(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``key``, ``lang`` and the ``log_perplexity`` of ``text`` for each row of ``texts``.

    The log perplexity is null for texts without words and for languages missing from the model.
    """
    spark = texts.sparkSession
    order = model.order
    num_slices = model.slices
    docs = texts.select("key", "lang", "text", xxhash64("lang").alias("language"))
    docs = docs.withColumn("row", xxhash64("key", "language", "text"))
    configure_arrow_batch_size(spark)

    def score_part(part: int, num_parts: int) -> DataFrame:
        model_slices, size_bytes = model.shards(part, num_parts)
        hot_slots = min(size_bytes // _BYTES_PER_ENTRY, HOT_NGRAMS)
        filter_words = min(size_bytes // _BYTES_PER_ENTRY, MAX_FILTER_WORDS)
        # The previous pass is already materialized, so its summary can be released.
        stack.close()
        get_summary = stack.enter_context(
            lend(spark, Summary.of(model_slices, num_slices, hot_slots, filter_words))
        )

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                yield from build_lookup_requests(
                    *_compute_partial_scores(
                        block, get_summary(), order, part, num_parts
                    ),
                    num_slices,
                )

        requests = docs.select("row", "language", "text").mapInArrow(
            generate_requests, REQUEST_SCHEMA
        )
        return sum_scores(requests, model_slices, num_slices)

    with ExitStack() as stack:
        partial_scores = run_in_passes(docs, score_part).groupBy("row")
    gains = materialize(
        partial_scores.agg(*(F.sum(name).alias(name) for name in ("n_tokens", "gain")))
    )
    unknown_word_scores = model.words.filter("order = 0").selectExpr(
        "gram AS language", "score"
    )
    scored = skew_join(docs.drop("text"), gains, ["row"], costly=True)
    scored = skew_join(scored, materialize(unknown_word_scores), ["language"], "left")
    # Duplicate rows scale the gain and token count equally, so the per-token score is unaffected.
    log_probability = expr("n_tokens * score + gain")
    log_perplexity = try_divide(-log_probability, "n_tokens") / _UNITS_PER_NAT
    return scored.select("key", "lang", log_perplexity.alias("log_perplexity"))


def _compute_partial_scores(
    block: pa.RecordBatch, summary: Summary, order: int, part: int, num_parts: int
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return each text's token count, hot score sum and n-grams left to look up for one ``part``.

    The words preceding a text's tokens form the same multiset as the tokens, so they serve as the
    unigrams.
    """
    tokens, token_rows = tokenize(block, order)
    positions, languages = (
        find_positions_in_part(tokens, part, num_parts),
        block["language"].to_numpy(),
    )
    has_words = np.bincount(token_rows, minlength=len(block)) >= order
    n_tokens = np.bincount(token_rows[positions], minlength=len(block)) * has_words
    gain = np.zeros(len(block), np.int64)
    cold_ngrams = []
    for ngram in [
        [get_shard_key(tokens)],
        *(tokens[:size] for size in range(2, order + 1)),
    ]:
        row_indices = token_rows[positions]
        grams = hash_ngrams(
            languages[row_indices], (words[positions] for words in ngram)
        )
        hit_mask, scores = summary.hot_scores(grams)
        np.add.at(gain, row_indices, scores)

        cold_indices = np.flatnonzero(~hit_mask)
        cold_indices = cold_indices[summary.may_hold(grams[cold_indices])]
        cold_ngrams.append((row_indices[cold_indices], grams[cold_indices]))
        # Prune misses: an n-gram can be in the model only if the shorter n-grams it contains are too.
        hit_mask[cold_indices] = True
        positions = positions[hit_mask]

    return {
        "row": block["row"].to_numpy(),
        "n_tokens": n_tokens,
        "gain": gain,
    }, *np.hstack(cold_ngrams)


@dataclass(frozen=True)
class _Estimator:
    """Global statistics used to convert each slice's counts into scores.

    ``words`` holds the unigram probabilities, and ``contexts`` holds the repeated contexts.
    """

    order: int
    min_count: int
    discounts: DataFrame
    words: DataFrame
    contexts: DataFrame

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        order: int,
        min_count: int,
        num_slices: int,
        tables: TempTableGroup,
    ) -> "_Estimator":
        contexts = tables.store(count_contexts(counts, min_count, num_slices))
        unigrams = tables.store(count_words(counts, num_slices))
        adjusted = col("adjusted")
        band = least(adjusted, lit(3)).cast("int")
        language_stats = unigrams.groupBy("language").agg(
            lit(1).alias("order"),
            F.sum(adjusted).alias("total"),
            lit(0).alias("left_out"),
            *(
                count_if(band == k).alias(name)
                for k, name in enumerate(BAND_COLUMNS, 1)
            ),
            *(
                count_if(adjusted == count).alias(name)
                for count, name in enumerate(COUNT_OF_COUNTS_COLUMNS, 1)
            ),
        )
        language_stats = tables.store(language_stats)
        counts_of_counts = compute_counts_of_counts(counts).union(
            language_stats.select("language", "order", *COUNT_OF_COUNTS_COLUMNS)
        )
        discounts = tables.store(_estimate_discounts(counts_of_counts))

        # Unigrams back off to a uniform distribution over the vocabulary plus one unknown word.
        unigrams = skew_join(
            skew_join(unigrams, language_stats, ["language"]), discounts, ["language"]
        )
        unigrams = unigrams.withColumn(
            "backed_off", _backoff_weight() * (1 / (sum(map(col, BAND_COLUMNS)) + 1))
        )
        discount = element_at(col("discounts")[1], band)
        probability = (adjusted - discount) / col("total") + col("backed_off")
        unigrams = unigrams.withColumn("probability", probability)

        contexts = skew_join(contexts, discounts, ["language"])
        contexts = contexts.select(
            "order", "gram", "total", _backoff_weight().alias("weight")
        )
        return cls(order, min_count, discounts, unigrams, contexts)

    def word_scores(self) -> DataFrame:
        """Return the model rows for unigrams and for each language's unknown word."""
        unknown_word_scores = self.words.groupBy(col("language").alias("gram")).agg(
            lit(0).alias("order"),
            lit(None).cast("int").alias("shard"),
            F.max("total").alias("count"),
            _to_fixed_point(log(F.max("backed_off"))).alias("score"),
        )
        unigrams = self.words
        score = log(col("probability") / col("backed_off"))
        if self.order > 1:
            context_weights = self.contexts.filter("order = 2").select("gram", "weight")
            unigrams = unigrams.join(context_weights.hint("merge"), "gram", "left")
            singleton_weight = (
                col("discounts")[2][0] if self.min_count <= 1 else lit(1.0)
            )
            score += log(coalesce("weight", singleton_weight))
        unigrams = unigrams.select(
            "gram", "order", "shard", "count", _to_fixed_point(score)
        )
        return materialize(
            unknown_word_scores.union(unigrams).sortWithinPartitions("gram"), _COMPACT
        )

    def weights(self) -> DataFrame:
        """Return a lookup table of every ``weight`` a slice may request, keyed by the hash ``gram``.

        A context's backoff weight and ``total`` are keyed by its hash, a unigram's probability by
        the bitwise complement of its hash, and a discount by its ``_discount_key``.
        """
        unigrams = self.words.select(bitwise_not("gram"), lit(0), "probability")
        by_order = self.discounts.select(
            "language", explode("discounts").alias("order", "three")
        )
        by_band = by_order.select("*", posexplode("three").alias("band", "discount"))
        key = _discount_key(shiftright("language", 1), col("order"), col("band"))
        discounts = by_band.select(key, lit(0), "discount")
        return self.contexts.drop("order").union(unigrams).union(discounts)


def _discount_key[T](halved_language_hash: T, order: T | int, band: T | int) -> T:
    """Return a discount's lookup key. The language hash must be halved so the sum cannot overflow."""
    return halved_language_hash + len(BAND_COLUMNS) * order + band


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` per language and order from partial counts of counts."""
    totals = {
        count: F.sum(name) for count, name in enumerate(COUNT_OF_COUNTS_COLUMNS, 1)
    }
    scale = try_divide(totals[1], totals[1] + 2 * totals[2])
    estimates = {
        k: k - (k + 1) * scale * try_divide(totals[k + 1], totals[k]) for k in (1, 2, 3)
    }
    is_valid = reduce(
        and_, [(value > 0) & (value < k) for k, value in estimates.items()]
    )
    fallback = lit(list(_FALLBACK_DISCOUNTS))
    band_discounts = (
        when(is_valid, array(*estimates.values())).otherwise(fallback).alias("three")
    )
    by_order = counts.groupBy("language", "order").agg(band_discounts)
    discounts = map_from_entries(collect_list(struct("order", "three")))
    return by_order.groupBy("language").agg(discounts.alias("discounts"))


def _backoff_weight() -> Column:
    """Return the probability mass that a context at a given ``order`` reserves for the next lower one."""
    discounts = col("discounts")[col("order")]
    total_discount = sum(
        col(band) * discounts[k] for k, band in enumerate(BAND_COLUMNS)
    )
    return (col("left_out") + total_discount) / col("total")


def _score_higher_order_ngrams(
    counts: DataFrame, weights: DataFrame, min_count: int, num_slices: int
) -> DataFrame:
    """Return model rows for one part's higher-order n-grams. Each slice looks up the weights it needs."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_id, stored_counts in zip(
                batch["slice"].to_pylist(), batch["counts"], strict=True
            ):
                keys = np.concatenate([*_iter_weight_keys(read_levels(stored_counts))])
                keys = keys[group_hashes(keys)[1]]
                request_columns = {
                    "gram": keys,
                    "asker": np.full(len(keys), slice_id, np.int32),
                }
                yield pack_by_slice(request_columns, place(keys, num_slices))

    def score_slice(slice_counts: pa.Table, slice_weights: pa.Table) -> pa.Table:
        ngrams = pa.concat_tables(
            _interpolate(
                read_levels(slice_counts["counts"][0]), slice_weights, min_count
            )
        )
        ngrams = ngrams.take(np.argsort(ngrams["gram"].to_numpy().view(np.uint64)))
        columns = {name: ngrams[name].to_numpy() for name in ngrams.column_names}
        return pa.table(pack_by_slice(columns, place(columns["gram"], num_slices)))

    requests = counts.mapInArrow(
        generate_requests, "slice long, gram array<long>, asker array<int>"
    )
    cogrouped = counts.groupBy("slice").cogroup(
        look_up_ngrams(requests, weights).groupBy("slice")
    )
    return cogrouped.applyInArrow(score_slice, _PHRASES)


def _iter_weight_keys(levels: list[NgramLevel]) -> Iterator[np.ndarray]:
    """Yield the weight lookup keys required by ``_interpolate``."""
    yield ~levels[0].grams()
    halved_language_hashes = np.unique(levels[0].language) >> 1
    for level in levels[1:]:
        yield from (
            _discount_key(halved_language_hashes, level.size, band)
            for band in range(len(BAND_COLUMNS))
        )
        yield level.contexts()
    yield from (level.grams() for level in levels[1:-1])


def _interpolate(
    levels: list[NgramLevel], slice_weights: pa.Table, min_count: int
) -> Iterator[pa.Table]:
    """Yield model rows for a slice's higher-order n-grams, lowest order first.

    An n-gram's score is the log ratio of its probability to its backoff probability, plus the log
    backoff weight that applies when it is the context of the next word.
    """
    hashes, totals, weights = unpack(slice_weights).values()
    find_indices = build_index_lookup(hashes)

    def get_discounts(
        level: NgramLevel, order: int, band: np.ndarray | int
    ) -> np.ndarray:
        return weights[find_indices(_discount_key(level.language >> 1, order, band))]

    def get_backoff_weights(
        level: NgramLevel, order: int, context_indices: np.ndarray
    ) -> np.ndarray:
        singleton_weight = get_discounts(level, order, 0) if min_count <= 1 else 1.0
        return np.where(context_indices < 0, singleton_weight, weights[context_indices])

    probability = weights[find_indices(~levels[0].grams())]
    for level in levels[1:]:
        order, grams, context_indices = (
            level.size,
            level.grams(),
            find_indices(level.contexts()),
        )
        discounted = level.adjusted - get_discounts(
            level, order, np.minimum(level.adjusted, 3) - 1
        )
        backoff_probability = (
            get_backoff_weights(level, order, context_indices)
            * probability[level.suffix]
        )
        probability = (
            discounted / np.where(context_indices < 0, 1, totals[context_indices])
            + backoff_probability
        )
        score = np.log(probability / backoff_probability)
        if order < len(levels):
            score += np.log(get_backoff_weights(level, order + 1, find_indices(grams)))
        columns = {
            "gram": grams,
            "score": np.rint(score * _UNITS_PER_NAT).astype(np.int32),
            "count": level.count,
            "order": np.full(len(grams), order, np.int8),
        }
        yield pa.table(columns).filter(level.count >= min_count)


def _to_fixed_point(nats: Column) -> Column:
    return rint(nats * _UNITS_PER_NAT).cast("long")
