"""Predict sentiment from text to label unrated reviews and flag ratings that contradict the text."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, isnotnull, lit, when

from starsift.common.concurrent import run_concurrently
from starsift.common.scratch import materialize
from starsift.common.sizing import repartition_if_small
from starsift.functions.text import Analyzer
from starsift.learning.results import TRAINING_CUTOFF, ModelResult
from starsift.operators.reviews import sentiment_counts
from starsift.schemas import POSITIVE, REVIEW_KEY

# Feature hashing keeps the model at this size regardless of the vocabulary size.
_NUM_FEATURES = 1 << 16

_SCORE_BINS = 10_000

# Candidate regularization strengths. The first wins ties and is the default if tuning is skipped.
_REG_PARAMS = (0.01, 0.003, 0.03)

# Training stops when the relative change in loss is below this. The iteration cap is only a safeguard.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 500


def predict_text_sentiment(
    reviews: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> ModelResult:
    """Train on rated reviews before ``training_cutoff`` and predict a ``score`` for all others.

    The model is a sparse logistic regression on binary bag-of-words features. Regularization is
    tuned within the training set by fitting on earlier years and validating on the last year.
    ``sentiment`` is the review's actual label, or null if it is unrated.
    """
    is_rated = isnotnull("overall")
    examples = materialize(
        _with_features(repartition_if_small(reviews)).select(
            *REVIEW_KEY,
            "features",
            "review_date",
            when(is_rated, col("sentiment")).alias("sentiment"),
            (is_rated & (col("review_date") < training_cutoff))
            .eqNullSafe(True)
            .alias("trains"),
        )
    )
    train_df = examples.filter("trains")
    held_out_df = examples.filter("not trains")

    training_metrics: dict[str, float | None] = {}
    if train_df.isEmpty():
        scored = held_out_df.withColumn("score", lit(0.5))
    else:
        reg_param = _tune_reg_param(
            train_df, last_year_begins=training_cutoff - timedelta(days=365)
        )
        model = _fit(train_df, reg_param)
        iterations = model.summary.totalIterations
        training_metrics = {
            "penalty": reg_param,
            "iterations": iterations,
            "converged": float(iterations < _MAX_ITERATIONS),
        }
        predictions = model.transform(held_out_df)
        positive_prob = vector_to_array(col("probability"))[POSITIVE]
        # Round for reproducibility: low-order digits depend on training task completion order.
        scored = predictions.withColumn("score", F.round(positive_prob, 6))

    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    rows = materialize(scored.select(*REVIEW_KEY, "sentiment", "score", predicted))
    return ModelResult(rows, _compute_metrics(rows) | training_metrics)


def _fit(train_df: DataFrame, reg_param: float) -> LogisticRegressionModel:
    convergence_params = {"maxIter": _MAX_ITERATIONS, "tol": _TOLERANCE}
    elastic_net_params = {"regParam": reg_param, "elasticNetParam": 0.4}
    return LogisticRegression(
        labelCol="sentiment", **convergence_params, **elastic_net_params
    ).fit(train_df)


def _tune_reg_param(examples: DataFrame, last_year_begins: date) -> float:
    is_training = col("review_date") < last_year_begins
    train_df = examples.filter(is_training)
    validation_df = examples.filter(~is_training)
    if train_df.isEmpty() or validation_df.isEmpty():
        return _REG_PARAMS[0]

    def evaluate_auc(reg_param: float) -> float:
        predictions = _fit(train_df, reg_param).transform(validation_df)
        positive_prob = vector_to_array(col("probability"))[POSITIVE]
        return (
            _compute_metrics(predictions.withColumn("score", positive_prob))["roc_area"]
            or 0.0
        )

    auc_scores = run_concurrently(
        examples.sparkSession,
        *(partial(evaluate_auc, candidate) for candidate in _REG_PARAMS),
    )
    return _REG_PARAMS[auc_scores.index(max(auc_scores))]


def _with_features(reviews: DataFrame) -> DataFrame:
    # Keep stop words: negations such as "not" and "no" are strong sentiment signals.
    words = Analyzer(stop_words=frozenset()).words(
        concat_ws(" ", "summary", "review_text")
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(reviews.withColumn("words", words))


def _compute_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute accuracy and ROC AUC from a histogram of the rated reviews' scores."""
    histogram = scored.groupBy(floor(col("score") * _SCORE_BINS)).agg(
        *sentiment_counts()
    )
    num_positives = num_negatives = num_correct = concordant_pairs = 0
    for score_bin, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (num_negatives + bin_negatives / 2)
        num_correct += bin_positives if 2 * score_bin >= _SCORE_BINS else bin_negatives
        num_positives += bin_positives
        num_negatives += bin_negatives
    num_rated = num_positives + num_negatives
    return {
        "held_out_reviews": num_rated,
        "accuracy": num_correct / num_rated if num_rated else None,
        "roc_area": (
            concordant_pairs / (num_positives * num_negatives)
            if num_positives and num_negatives
            else None
        ),
    }
