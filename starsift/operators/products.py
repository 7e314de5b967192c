"""Clean the product catalogue and enrich it with review statistics.

Product rows are not deduplicated here; ``audits.find_duplicate_keys`` reports duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from starsift.common.ranking import SortOrder, add_row_numbers
from starsift.common.skew import many_to_many_join, skew_join
from starsift.functions.cleaning import root_categories, strip_nul, trim_key
from starsift.functions.display import price_label


def clean_product_values(raw: DataFrame) -> DataFrame:
    """Strip U+0000 from the text columns without dropping any rows."""
    text_columns = ("brand", "description", "img_url", "title")
    return raw.withColumns({name: strip_nul(name) for name in text_columns})


def clean_products(raw: DataFrame) -> DataFrame:
    """Drop rows with a null product id and clean the remaining values."""
    return clean_product_values(raw.filter(isnotnull("asin")))


def only_product(df: DataFrame, asin: str | None) -> DataFrame:
    """Filter to one product, or keep all rows if ``asin`` is None. Supports predicate pushdown."""
    return df if asin is None else df.filter(col("asin") == trim_key(lit(asin)))


def product_stats(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews and ratings per product. Unrated reviews only affect ``review_count``."""
    return reviews.groupBy("asin").agg(
        count("*").alias("review_count"),
        count("overall").alias("rating_count"),
        F.sum("overall").alias("sum_overall"),
        avg("overall").alias("avg_overall"),
    )


def enrich_products(products: DataFrame, stats: DataFrame) -> DataFrame:
    """Join the ``product_stats`` totals to each product row, dropping unreviewed products."""
    totals = stats.select("asin", "review_count", "sum_overall", "avg_overall")
    return skew_join(products, totals, ["asin"])


def product_categories(products: DataFrame) -> DataFrame:
    """Explode each product row into one (``asin``, ``category``) row per root category."""
    return products.select(
        "asin", explode(root_categories("categories")).alias("category")
    )


def popularity_order() -> SortOrder:
    """Return the popularity sort order: review count descending, then id and title."""
    return [desc("review_count"), "asin", asc_nulls_last("title")]


def products_by_popularity(products: DataFrame) -> DataFrame:
    """Add each enriched product's global popularity rank as ``place``."""
    return add_row_numbers(products, popularity_order(), "place")


def product_headers(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Look up each page request's enriched product header, flagging matches with ``is_found``."""
    request_keys = requests.select("request_id", trim_key("asin").alias("asin"))
    headers = products.select(
        "asin",
        lit(True).alias("is_found"),
        "title",
        "img_url",
        price_label(col("price")).alias("price_label"),
        "sum_overall",
    )
    matched = many_to_many_join(request_keys, headers, ["asin"])
    unmatched = skew_join(
        request_keys, products.select("asin").distinct(), ["asin"], "left_anti"
    )
    unmatched = unmatched.withColumn("is_found", lit(False))
    results = matched.unionByName(unmatched, allowMissingColumns=True)
    return results.select("request_id", *headers.columns)


def unmatched_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return product ids found only in the reviews or only in the catalogue, with row counts."""
    reviewed = reviews.groupBy("asin").agg(count("*").alias("reviews"))
    listed = products.groupBy("asin").agg(count("*").alias("listings"))
    unmatched = reviewed.join(listed, "asin", "full").filter(
        "reviews is null or listings is null"
    )
    problem = when(isnull("listings"), "unknown_product").otherwise("unreviewed")
    return unmatched.select(
        "asin", problem.alias("problem"), coalesce("reviews", "listings").alias("n")
    )
