"""Approximate aggregations that trade a small, known error for much lower compute cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
    year,
)

from starsift.common.scratch import materialize
from starsift.common.settings import create_local_table
from starsift.common.skew import skew_join
from starsift.functions.keywords import Rules, match_topics
from starsift.operators.products import product_categories
from starsift.operators.reviews import drop_undated

# HyperLogLog sketches have 2^14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
_SAMPLE_BUCKETS = 1_000_000


def distinct_sketch(name: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in a column of any type."""
    return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)


def approx_category_reviewers(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct reviewer counts for each root category.

    One sketch is built per category and year; the cumulative count merges those sketches.
    """
    categories = materialize(product_categories(products).distinct())
    yearly = (
        skew_join(drop_undated(reviews), categories, ["asin"])
        .groupBy("category", year("review_date").alias("review_year"))
        .agg(
            count("*").alias("reviews"), distinct_sketch("reviewer_id").alias("authors")
        )
    )
    cumulative_sketch = hll_union_agg("authors").over(
        Window.partitionBy("category").orderBy("review_year")
    )
    estimates = {
        "reviewers": hll_sketch_estimate("authors"),
        "reviewers_to_date": hll_sketch_estimate(cumulative_sketch),
    }
    return yearly.withColumns(estimates).drop("authors")


def approx_price_quantiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate product price quantiles per root category and review sentiment.

    Each review contributes its product's lowest positive listed price.
    """
    prices = (
        products.filter("price > 0").groupBy("asin").agg(F.min("price").alias("price"))
    )
    priced_products = materialize(
        product_categories(products).distinct().join(prices, "asin")
    )
    quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    stats = (
        skew_join(reviews.select("asin", "sentiment"), priced_products, ["asin"])
        .groupBy("category", "sentiment")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
    )
    quantile_columns = {
        name: get("quantiles", index) for index, name in enumerate(_QUANTILES)
    }
    return stats.withColumns(quantile_columns).drop("quantiles")


def sample_stored_rows(df: DataFrame, fraction: float) -> DataFrame:
    """Sample each row of a Parquet scan with probability ``fraction``.

    Rows are selected by hashing their file name and row index, so the sample is deterministic
    across runs and cluster sizes, and duplicate rows are sampled independently.
    """
    bucket = pmod(
        xxhash64("_metadata.file_name", "_metadata.row_index"), lit(_SAMPLE_BUCKETS)
    )
    return df.filter(bucket < fraction * _SAMPLE_BUCKETS)


def preview_rules(sample: DataFrame, rules: Rules) -> DataFrame:
    """Return the fraction of sampled reviews that match each topic in ``rules``."""
    # Append a null topic to every review so that its count gives the sample size.
    topics = array_append(match_topics(col("review_text"), rules), None)
    mentions = sample.withColumn("topics", topics).select(
        explode_outer("topics").alias("topic")
    )
    counts = dict(mentions.groupBy("topic").count().collect())
    sample_size = counts.get(None, 0)
    rows = [
        (
            topic,
            sample_size,
            counts.get(topic, 0) / sample_size if sample_size else None,
        )
        for topic in rules
    ]
    schema = "topic string, sample_size bigint, share_estimate double"
    return create_local_table(sample.sparkSession, rows, schema)
