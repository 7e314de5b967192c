"""Queries that load the raw JSON dumps, stored in the input folder as one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from starsift.operators.audits import by_table
from starsift.plans import load
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs, new_warehouse
from starsift.schemas import PRODUCT_CATEGORIES, PRODUCTS, REVIEWS
from starsift.sources.dumps import parse_product_lines, parse_review_lines
from starsift.sources.replay import write_line_files
from starsift.sources.warehouse import Warehouse


def _records_sql(lines_table: str) -> str:
    """Build SQL to normalize quotes and parse lines into a JSON ``record`` (null if malformed)."""
    return rf"""
    SELECT line_id, file_name, if(json_valid(line), line, 'null')::JSON AS record
    FROM (
        SELECT *, array_to_string([
            if(piece LIKE '''%''', '"' || array_to_string([
                CASE c WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE c END
                FOR c IN regexp_extract_all(piece[2:-2], '\\.|.')], '') || '"', piece)
            FOR piece IN regexp_extract_all(
                raw_line, '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.')], '') AS line
        FROM {lines_table})"""


_NO_NUMBER = "IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')"

LOADED_REVIEWS_SQL = f"""
    parsed_reviews AS MATERIALIZED (
        SELECT line_id, file_name,
               rtrim(record ->> 'asin', ' ') AS asin,
               rtrim(record ->> 'reviewerID', ' ') AS reviewer_id,
               try_cast(record ->> 'overall' AS DOUBLE) AS overall,
               record ->> 'reviewText' AS review_text, record ->> 'reviewTime' AS review_time,
               record ->> 'reviewerName' AS reviewer_name, record ->> 'summary' AS summary,
               CASE WHEN json_type(record) <> 'OBJECT' THEN 'syntax'
                    WHEN json_type(record, '$.overall') {_NO_NUMBER} THEN 'type'
                    WHEN asin IS NULL OR reviewer_id IS NULL THEN 'missing_key'
                    WHEN length(asin) > 15 OR length(reviewer_id) > 50 THEN 'too_large'
               END AS reason
        FROM ({_records_sql('review_lines')})),
    reviews AS ({sql.clean_reviews_sql('(FROM parsed_reviews WHERE reason IS NULL)')})"""

_LOADED_SQL = f"""{LOADED_REVIEWS_SQL},
    parsed_products AS MATERIALIZED (
        SELECT line_id, file_name, rtrim(record ->> 'asin', ' ') AS asin,
               replace(record ->> 'brand', chr(0), '') AS brand,
               replace(record ->> 'description', chr(0), '') AS description,
               replace(record ->> 'imgUrl', chr(0), '') AS img_url,
               replace(record ->> 'title', chr(0), '') AS title,
               try_cast(record ->> 'price' AS DECIMAL(12, 2)) AS price,
               try_cast(record -> 'categories' AS VARCHAR[][]) AS categories,
               CASE WHEN json_type(record) <> 'OBJECT' THEN 'syntax'
                    WHEN json_type(record, '$.price') {_NO_NUMBER}
                      OR json_structure(json_extract(record, '$.categories'))::VARCHAR
                         NOT IN ('"NULL"', '["NULL"]', '[["NULL"]]', '[["VARCHAR"]]') THEN 'type'
                    WHEN asin IS NULL THEN 'missing_key'
                    WHEN length(asin) > 15
                      OR (price IS NULL AND (record ->> 'price') IS NOT NULL) THEN 'too_large'
               END AS reason
        FROM ({_records_sql('product_lines')})),
    products AS (
        SELECT * FROM parsed_products
        JOIN (SELECT asin, count(*) AS review_count, avg(overall) AS avg_overall,
                     round(sum(overall::DECIMAL(38, 9)), 2)::DECIMAL(10, 2) AS sum_overall
              FROM reviews GROUP BY asin) USING (asin)
        WHERE reason IS NULL),
    product_categories AS (SELECT asin, {sql.ROOT_CATEGORIES} FROM products)"""


def run_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full reload and return per-product row counts for the four stored tables."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(spark)
    reviews_path = write_line_files(inputs.table("review_lines"))
    products_path = write_line_files(inputs.table("product_lines"))
    load.run_batch(warehouse, reviews_path, products_path, inputs.rules)
    return load.reconcile(warehouse)


RUN_BATCH_SQL = f"""
    WITH {_LOADED_SQL}, {sql.RULES}, tags AS ({sql.tags_sql('reviews')})
    SELECT asin, count(*) AS review_rows, count(*) FILTER (sentiment = 1) AS positive_rows,
           (SELECT count(*) FROM products WHERE asin = r.asin) AS product_rows,
           (SELECT count(*) FROM product_categories WHERE asin = r.asin) AS category_rows,
           (SELECT count(*) FROM tags WHERE asin = r.asin) AS tag_rows
    FROM reviews AS r GROUP BY asin"""


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load the review dump and return the stored reviews table."""
    return _warehouse_with_reviews(Inputs(spark, folder)).read(REVIEWS.name)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load both dumps and return the stored table of reviewed products with their totals."""
    return _warehouse_with_products(Inputs(spark, folder)).read(PRODUCTS.name)


LOAD_PRODUCTS_SQL = (
    f"WITH {_LOADED_SQL} SELECT {', '.join(PRODUCTS.columns)} FROM products"
)


def load_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Load both dumps and return the stored root categories of the reviewed products."""
    return _warehouse_with_products(Inputs(spark, folder)).read(PRODUCT_CATEGORIES.name)


LOAD_PRODUCT_CATEGORIES_SQL = f"WITH {_LOADED_SQL} SELECT * FROM product_categories"


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines from both dumps and list them with their rejection reasons."""
    inputs = Inputs(spark, folder)
    dumps = {
        "reviews": parse_review_lines(inputs.table("review_lines")),
        "products": parse_product_lines(inputs.table("product_lines")),
    }
    rejected = (
        by_table(dumps)
        .filter(isnotnull("reason"))
        .withColumnRenamed("table_name", "dump")
    )
    quarantine = rejected.select("dump", "line_id", "file_name", "reason", "raw_line")
    return (
        new_warehouse(spark, quarantine=quarantine).read("quarantine").drop("raw_line")
    )


REJECTED_LINES_SQL = f"""
    WITH {_LOADED_SQL}
    SELECT * FROM (
        SELECT 'reviews' AS dump, line_id, file_name, reason FROM parsed_reviews
        UNION ALL SELECT 'products', line_id, file_name, reason FROM parsed_products)
    WHERE reason IS NOT NULL"""


def _warehouse_with_reviews(inputs: Inputs) -> Warehouse:
    warehouse = new_warehouse(inputs.spark)
    load.load_reviews(warehouse, write_line_files(inputs.table("review_lines")))
    return warehouse


def _warehouse_with_products(inputs: Inputs) -> Warehouse:
    warehouse = _warehouse_with_reviews(inputs)
    load.load_products(warehouse, write_line_files(inputs.table("product_lines")))
    return warehouse
