"""Adjust ratings for reviewer bias using the baseline predictor of Koren (2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from starsift.common.scratch import iterate_with_checkpoints, materialize
from starsift.common.skew import repeated_join
from starsift.schemas import REVIEW_KEY


def bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, damping: int = 5
) -> DataFrame:
    """Compute each rated product's unadjusted mean and ``adjusted_rating``.

    A rating is modelled as the global mean plus a product bias plus a reviewer bias, fitted by
    alternating least squares. ``damping`` regularises the biases like that many average ratings,
    shrinking products and reviewers with few ratings towards the mean.

    Ratings are partitioned once by product and once by reviewer; only biases are shuffled again.
    """
    ratings = materialize(
        reviews.filter(isnotnull("overall"))
        .groupBy(*REVIEW_KEY)
        .agg(count("*").alias("n"), F.sum("overall").alias("stars"))
    )
    global_mean = lit(ratings.agg(F.sum("stars") / F.sum("n")).first()[0]).cast(
        "double"
    )
    residual = col("stars") - col("n") * (global_mean + col("bias"))
    bias = (F.sum(residual) / (F.sum("n") + damping)).alias("bias")
    totals = [
        F.sum("n").alias("rating_count"),
        (F.sum("stars") / F.sum("n")).alias("avg_overall"),
    ]
    initial_fit = (
        ratings.withColumn("bias", lit(0.0)).groupBy("asin").agg(*totals, bias)
    )

    with (
        repeated_join(ratings, ["asin"]) as join_product_bias,
        repeated_join(ratings, ["reviewer_id"]) as join_reviewer_bias,
    ):

        def refit(products: DataFrame) -> DataFrame:
            by_reviewer = join_product_bias(products.select("asin", "bias")).groupBy(
                "reviewer_id"
            )
            return (
                join_reviewer_bias(by_reviewer.agg(bias))
                .groupBy("asin")
                .agg(*totals, bias)
            )

        fitted = iterate_with_checkpoints(initial_fit, refit, iterations - 1)
    return fitted.withColumn("adjusted_rating", global_mean + col("bias")).drop("bias")
