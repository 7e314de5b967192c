"""Predict root categories from product text to classify new products and audit existing labels.

The model is multinomial naive Bayes, which is fully determined by counts. Subtracting a product's
own counts gives exactly the model trained on all other products, so a single pass produces a
leave-one-out prediction for every product without label leakage.

Every product is scored against every root category, so the job assumes low category cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exp,
    get,
    lit,
    log,
    log1p,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starsift.common.costly import explode_once
from starsift.common.scratch import materialize
from starsift.common.skew import skew_join
from starsift.functions.text import Analyzer
from starsift.learning.results import ModelResult
from starsift.operators.products import product_categories

# Additive smoothing pseudocount for each (word, category) pair.
_SMOOTHING = 0.5


def predict_product_categories(products: DataFrame, analyzer: Analyzer) -> ModelResult:
    """Return each product's ``known`` categories, ``predicted`` category and ``confidence``."""
    labels = materialize(product_categories(products).distinct())
    known_categories = labels.groupBy("asin").agg(
        sort_array(collect_list("category")).alias("known")
    )
    # Append an empty sentinel token to every product; its counts give the category sizes.
    lexemes = analyzer.lexemes(concat_ws(" ", "title", "description", "brand"))
    words = explode_once(products, array_append(lexemes, ""), "word").select(
        "asin", "word"
    )
    words = materialize(words.distinct())

    scores = _compute_held_out_scores(words, labels, known_categories)
    ranked = scores.groupBy("asin").agg(
        sort_array(collect_list(struct(-col("score"), "score", "category"))).alias(
            "ranked"
        )
    )
    best = get("ranked", 0)
    normalizer = aggregate(
        "ranked", lit(0.0), lambda acc, x: acc + exp(x["score"] - best["score"])
    )
    predictions = materialize(
        words.filter("word = ''")
        .join(known_categories, "asin", "left")
        .join(ranked, "asin", "left")
        .select(
            "asin",
            coalesce("known", array()).alias("known"),
            best["category"].alias("predicted"),
            (1 / normalizer).alias("confidence"),
        )
    )
    return ModelResult(predictions, _compute_metrics(predictions, labels))


def _compute_held_out_scores(
    words: DataFrame, labels: DataFrame, known_categories: DataFrame
) -> DataFrame:
    """Compute each product's log-likelihood ``score`` for every category with other products."""
    labelled_words = skew_join(words, labels, ["asin"])
    word_counts = materialize(
        labelled_words.groupBy("word", "category").agg(count("*").alias("n"))
    )
    category_totals = word_counts.groupBy("category").agg(F.sum("n").alias("volume"))
    doc_lengths = words.groupBy("asin").agg(count("*").alias("length"))
    vocab_size = words.select("word").distinct().count()

    is_own_category = (
        array_contains("known", col("category")).eqNullSafe(True).cast("int")
    )
    leave_one_out_count = col("n") - col("own")
    score_terms = (
        skew_join(
            skew_join(words, known_categories, ["asin"], "left"),
            word_counts,
            ["word"],
            costly=True,
        )
        .withColumn("own", is_own_category)
        .groupBy("asin", "category", "own")
        .agg(
            F.sum(when(col("word") == "", leave_one_out_count)).alias("members"),
            F.sum(
                when(col("word") != "", log1p(leave_one_out_count / _SMOOTHING))
            ).alias("evidence"),
        )
        .filter("members > 0")
        .join(doc_lengths, "asin")
    )
    # Words unseen in a category add nothing to ``evidence``, but this denominator still applies.
    denominator = (col("volume") - col("own") * col("length")) / _SMOOTHING + vocab_size
    log_likelihood = zeroifnull("evidence") - (col("length") - 1) * log(denominator)
    score = F.round(log("members") + log_likelihood, 9)
    with_totals = skew_join(
        score_terms, materialize(category_totals), ["category"], costly=True
    )
    return with_totals.select("asin", "category", score.alias("score"))


def _compute_metrics(
    predictions: DataFrame, labels: DataFrame
) -> dict[str, float | None]:
    """Compute held-out accuracy and the majority-class baseline accuracy."""
    is_correct = array_contains("known", col("predicted")).eqNullSafe(True).cast("int")
    majority_class_count = (
        labels.groupBy("category").count().agg(F.max("count")).scalar()
    )
    metrics = predictions.filter(size("known") > 0).agg(
        count("*").alias("held_out_products"), avg(is_correct).alias("accuracy")
    )
    baseline = try_divide(majority_class_count, "held_out_products")
    return metrics.withColumn("baseline_accuracy", baseline).first().asDict()
