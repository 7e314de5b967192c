"""Filter documents by perplexity under per-language models trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
)

from starsift.common.scratch import materialize, materialize_result
from starsift.common.skew import skew_join
from starsift.llm.kneser_ney import train_language_model, with_log_perplexity
from starsift.llm.passes import shuffles_freed
from starsift.llm.rows import join_by_row_key, row_key

# Minimum fraction of trusted documents held out to calibrate the thresholds.
_MIN_HELD_OUT_SHARE = 0.5

# Log-perplexities are rounded up into this many buckets per nat, so exact quantiles can be
# computed from a histogram of bounded size.
_STEPS_PER_NAT = 1000


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    order: int = 3,
    quantile: float = 0.995,
    max_training_bytes: int | None = None,
    min_held_out: int = 10,
) -> DataFrame:
    """Add each document's ``perplexity``, its language's ``max_perplexity``, and a ``kept`` flag.

    ``docs`` must include ``lang``, and ``trusted_ids`` lists the ``doc_id`` of known-good
    documents. One Kneser-Ney model per language is trained on half of the trusted documents,
    sampled by text hash, so model size grows with the corpus. Set ``max_training_bytes`` to limit
    the sample per language. Every document is then scored in full. A language's threshold is the
    ``quantile`` of its held-out trusted documents' scores, so roughly that fraction of good text is
    kept regardless of how much low-quality text the corpus contains. Text that only repeats common
    words has low perplexity and is caught by ``quality_rules`` instead.

    A language with fewer than ``min_held_out`` held-out documents falls back to a model and
    threshold pooled over all languages; its own held-out documents can raise that threshold. A
    language without trusted text is therefore rejected unless it resembles another language. Only
    when the entire training or held-out split is empty is ``max_perplexity`` null, in which case
    documents are kept by default.

    Documents without words have no perplexity and are rejected. A null ``lang`` is treated as a
    separate language. Null and duplicate trusted IDs are ignored.
    """
    key = row_key("text", "lang")
    lang_key = struct("lang")
    has_words = col("text").rlike(r"\S")

    def classify() -> DataFrame:
        keyed_docs = docs.select("doc_id", key.alias("key"), "lang", "text").filter(
            has_words
        )
        trusted = _split_trusted(keyed_docs, trusted_ids, max_training_bytes)
        training_keys = materialize(trusted.filter("trains").select("key"))
        training = (
            skew_join(keyed_docs, training_keys, ["key"], "left_semi")
            .select("lang", "text")
            .distinct()
        )
        held_out_keys = trusted.filter("NOT trains").select("key")

        scores = _train_and_score(keyed_docs, training, order)
        held_out_scores = scores.join(held_out_keys, "key", "left_semi")
        with_thresholds = join_by_row_key(
            scores,
            lang_key,
            _compute_thresholds(held_out_scores, quantile, min_held_out),
        )
        fallback_docs = with_thresholds.filter(isnull("threshold")).select(
            "key", "lang"
        )
        if not (fallback_docs.isEmpty() or held_out_keys.isEmpty()):
            pooled = _score_with_pooled_model(
                fallback_docs, keyed_docs, training, held_out_keys, order, quantile
            )
            with_thresholds = with_thresholds.filter(
                isnotnull("threshold")
            ).unionByName(pooled)
        return with_thresholds.select(
            "key",
            exp("log_perplexity").alias("perplexity"),
            exp("threshold").alias("max_perplexity"),
            coalesce(col("log_perplexity") <= col("threshold"), lit(True)).alias(
                "kept"
            ),
        )

    with shuffles_freed(docs.sparkSession):
        classified = join_by_row_key(
            docs, key, materialize_result(docs.sparkSession, classify)
        )
    return classified.withColumn("kept", coalesce("kept", lit(False)))


def _split_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_bytes: int | None
) -> DataFrame:
    """Flag each trusted ``key`` as training (``trains``) or held out; duplicates share a split."""
    hash_fraction = (pmod(xxhash64("text"), 1 << 52) / (1 << 52)).alias("draw")
    doc_sizes = docs.select(
        "doc_id", "key", "lang", hash_fraction, octet_length("text").alias("bytes")
    )
    ids = materialize(trusted_ids.select("doc_id").distinct())
    doc_sizes = materialize(
        skew_join(doc_sizes, ids, ["doc_id"], "left_semi").distinct()
    )
    train_fraction = lit(1 - _MIN_HELD_OUT_SHARE)
    if max_bytes is not None:
        train_fraction = least(train_fraction, max_bytes / F.sum("bytes"))
    fractions_by_lang = materialize(
        doc_sizes.groupBy(struct("lang").alias("key")).agg(
            train_fraction.alias("share")
        )
    )
    is_training = (col("draw") < col("share")).alias("trains")
    return join_by_row_key(doc_sizes, struct("lang"), fractions_by_lang).select(
        "key", is_training
    )


def _train_and_score(docs: DataFrame, training: DataFrame, order: int) -> DataFrame:
    """Compute each key's ``log_perplexity`` with a temporary model fitted on ``training``."""
    return materialize_result(
        docs.sparkSession,
        lambda: with_log_perplexity(
            docs, train_language_model(training, order)
        ).distinct(),
    )


def _score_with_pooled_model(
    fallback_docs: DataFrame,
    docs: DataFrame,
    training: DataFrame,
    held_out_keys: DataFrame,
    order: int,
    quantile: float,
) -> DataFrame:
    """Add ``log_perplexity`` and ``threshold`` to ``fallback_docs`` using an all-language model."""
    pooled_lang = lit("all")
    keys_to_score = materialize(
        fallback_docs.select("key").union(held_out_keys).distinct()
    )
    docs_to_score = materialize(
        skew_join(docs, keys_to_score, ["key"], "left_semi").withColumn(
            "lang", pooled_lang
        )
    )
    scores = _train_and_score(
        docs_to_score, training.withColumn("lang", pooled_lang), order
    )
    global_threshold = (
        _compute_thresholds(scores.join(held_out_keys, "key", "left_semi"), quantile, 1)
        .first()
        .threshold
    )

    scores = materialize(fallback_docs.join(scores.drop("lang"), "key"))
    lang_thresholds = _compute_thresholds(
        scores.join(held_out_keys, "key", "left_semi"), quantile, 1
    )
    with_thresholds = join_by_row_key(scores, struct("lang"), lang_thresholds)
    return with_thresholds.withColumn(
        "threshold", greatest("threshold", lit(global_threshold))
    )


def _compute_thresholds(
    held_out_scores: DataFrame, quantile: float, min_documents: int
) -> DataFrame:
    """Compute each language's log-perplexity ``threshold``, or null if it has too few documents."""
    quantile_bucket = percentile(ceil(col("log_perplexity") * _STEPS_PER_NAT), quantile)
    threshold = when(
        count("log_perplexity") >= min_documents, quantile_bucket / _STEPS_PER_NAT
    )
    by_language = held_out_scores.groupBy(struct("lang").alias("key"))
    return materialize(by_language.agg(threshold.alias("threshold")))
