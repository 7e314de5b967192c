"""Queries that store historical reviews, then upsert new and edited reviews from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from starsift.operators.index import build_review_index
from starsift.operators.products import product_stats
from starsift.operators.topics import tag_topics
from starsift.plans import merge
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs, new_warehouse
from starsift.schemas import PRODUCT_TOTALS, REVIEW_KEY, REVIEW_TOPICS, REVIEWS
from starsift.sources.replay import split_feed

MERGED_SQL = f"""{sql.REVIEWS}, {sql.MESSAGES},
    merged AS (
        FROM winners UNION ALL BY NAME FROM reviews ANTI JOIN winners USING (asin, reviewer_id))"""


def upsert_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each feed batch into the stored reviews and return the final table."""
    inputs = Inputs(spark, folder)
    value_columns = ["overall", "sentiment", "review_date", "review_text"]
    warehouse = new_warehouse(
        spark, reviews=inputs.reviews.select(*REVIEW_KEY, *value_columns)
    )
    for batch in split_feed(inputs.table("review_feed")):
        merge.merge_feed(warehouse, batch)
    return warehouse.read(REVIEWS.name).select(*REVIEW_KEY, "feed_id", *value_columns)


UPSERT_REVIEWS_SQL = f"""
    WITH {MERGED_SQL}
    SELECT asin, reviewer_id, feed_id, overall, sentiment, review_date, review_text FROM merged"""


def merge_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the stored product totals and return them with review count deltas."""
    inputs = Inputs(spark, folder)
    ratings = inputs.reviews.select(*REVIEW_KEY, "overall")
    warehouse = new_warehouse(
        spark, reviews=ratings, product_totals=product_stats(ratings)
    )
    old_counts = warehouse.read(PRODUCT_TOTALS.name).selectExpr(
        "asin", "review_count as old_count"
    )
    for batch in split_feed(inputs.table("review_feed")):
        merge.merge_feed(warehouse, batch)
    count_change = (col("review_count") - zeroifnull("old_count")).alias("count_change")
    updated_totals = warehouse.read(PRODUCT_TOTALS.name).join(
        old_counts, "asin", "left"
    )
    return updated_totals.select("asin", "review_count", "sum_overall", count_change)


MERGE_PRODUCT_TOTALS_SQL = f"""
    WITH {MERGED_SQL}
    SELECT asin, count(*) AS review_count, sum(overall) AS sum_overall,
           count(*) - (SELECT count(*) FROM reviews WHERE asin = merged.asin) AS count_change
    FROM merged GROUP BY asin"""


def merge_review_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored topic tags for each feed batch and return the final tags."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(
        spark,
        reviews=inputs.reviews.select(*REVIEW_KEY, "review_text"),
        topic_rules=inputs.table("topic_rules"),
        review_topics=tag_topics(inputs.reviews, inputs.rules),
    )
    for batch in split_feed(inputs.table("review_feed")):
        merge.merge_feed(warehouse, batch)
    return warehouse.read(REVIEW_TOPICS.name)


MERGE_REVIEW_TOPICS_SQL = f"WITH {MERGED_SQL}, {sql.RULES} {sql.tags_sql('merged')}"


def update_review_index(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the stored review index and return the changed postings."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(
        spark,
        reviews=inputs.reviews.select(*REVIEW_KEY, "summary", "review_text"),
        review_index=build_review_index(inputs.reviews, inputs.analyzer),
    )
    return merge.update_review_index(
        warehouse, inputs.table("review_feed"), inputs.analyzer
    )


UPDATE_REVIEW_INDEX_SQL = f"""
    WITH {MERGED_SQL},
    earlier AS ({sql.postings_sql('reviews', 'asin, reviewer_id', sql.SEARCH_TEXT)}),
    later AS ({sql.postings_sql('merged', 'asin, reviewer_id', sql.SEARCH_TEXT)})
    SELECT lexeme, asin, reviewer_id,
           CASE WHEN earlier.positions IS NULL THEN 'added'
                WHEN later.positions IS NULL THEN 'removed' ELSE 'moved' END AS change,
           later.positions
    FROM earlier FULL JOIN later USING (lexeme, asin, reviewer_id)
    WHERE earlier.positions IS DISTINCT FROM later.positions"""
