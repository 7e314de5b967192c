"""Queries that index and search product titles and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starsift.functions.text import review_search_text
from starsift.operators import index, search
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs, new_warehouse
from starsift.schemas import REVIEW_INDEX, REVIEW_KEY, TITLE_INDEX

DEFAULT_SEARCH = "the Batteries stopped working"

_REVIEW_LEXEMES_SQL = f"""{sql.REVIEWS},
    found AS MATERIALIZED (
        {sql.lexemes_sql('reviews', 'row_id, asin, reviewer_id', sql.SEARCH_TEXT)})"""

_SAVED_TERMS_SQL = f"terms AS ({sql.lexemes_sql('review_searches', 'search_id', 'q')})"
_TITLE_TERMS_SQL = f"terms AS ({sql.lexemes_sql('title_searches', 'search_id', 'q')})"


def analyze_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each review's summary and body to English search lexemes."""
    inputs = Inputs(spark, folder)
    analyzed = search.analyze_text(
        inputs.reviews, review_search_text(), inputs.analyzer
    )
    return analyzed.select(*REVIEW_KEY, "lexemes")


ANALYZE_TEXT_SQL = f"""
    WITH {_REVIEW_LEXEMES_SQL}
    SELECT asin, reviewer_id, if(({sql.SEARCH_TEXT}) IS NULL, NULL, coalesce(listed, [])) AS lexemes
    FROM reviews
    LEFT JOIN (SELECT row_id, list(lexeme ORDER BY pos) AS listed FROM found GROUP BY row_id)
        USING (row_id)"""


def build_title_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the inverted index of all product titles, and read it back."""
    return _stored_title_index(Inputs(spark, folder))


BUILD_TITLE_INDEX_SQL = sql.postings_sql(
    "raw_products WHERE asin IS NOT NULL", "asin", "title"
)


def build_review_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the inverted index of all reviews, and read it back."""
    return _stored_review_index(Inputs(spark, folder))


BUILD_REVIEW_INDEX_SQL = f"""
    WITH {sql.REVIEWS} {sql.postings_sql('reviews', 'asin, reviewer_id', sql.SEARCH_TEXT)}"""


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return all products matching each saved search, using the stored title index."""
    inputs = Inputs(spark, folder)
    searches = inputs.table("title_searches")
    return search.search_index(
        _stored_title_index(inputs), ["asin"], searches, inputs.analyzer
    )


SEARCH_PRODUCTS_SQL = f"""
    WITH postings AS ({BUILD_TITLE_INDEX_SQL}), {_TITLE_TERMS_SQL}
    {sql.match_all_terms_sql('postings', 'asin')}"""


def top_product_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most reviewed products whose titles match each saved search."""
    inputs = Inputs(spark, folder)
    searches = inputs.table("title_searches")
    return search.top_product_matches(
        inputs.reviewed_products, searches, inputs.analyzer
    )


TOP_PRODUCT_MATCHES_SQL = f"""
    WITH {sql.REVIEWS}, {sql.PRODUCTS}, {_TITLE_TERMS_SQL},
    found AS ({sql.lexemes_sql('products', 'row_id', 'title')})
    SELECT search_id,
           row_number() OVER (PARTITION BY search_id ORDER BY review_count DESC, asin, title,
                              price NULLS LAST)::INT AS place,
           asin, title, sum_overall, review_count, {sql.PRICE_LABEL} AS price_label
    FROM ({sql.match_all_terms_sql('found', 'row_id')}) JOIN products USING (row_id)
    QUALIFY place <= 15"""


def search_reviews(
    spark: SparkSession, folder: str, q: str = DEFAULT_SEARCH
) -> DataFrame:
    """Return the reviews containing every term in ``q``, without using an index."""
    inputs = Inputs(spark, folder)
    matches = search.search_reviews(inputs.reviews, q, inputs.analyzer)
    return matches.select(*REVIEW_KEY, "overall", "summary", "review_text")


SEARCH_REVIEWS_SQL = f"""
    WITH {_REVIEW_LEXEMES_SQL}, asked AS (SELECT 1 AS search_id, '{DEFAULT_SEARCH}' AS q),
    terms AS ({sql.lexemes_sql('asked', 'search_id', 'q')})
    SELECT asin, reviewer_id, overall, summary, review_text
    FROM ({sql.match_all_terms_sql('found', 'row_id')}) JOIN reviews USING (row_id)"""


def search_reviews_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Count matching reviews per saved search and product, using the stored review index."""
    inputs = Inputs(spark, folder)
    searches = inputs.table("review_searches")
    hits = search.search_index(
        _stored_review_index(inputs), REVIEW_KEY, searches, inputs.analyzer
    )
    return hits.groupBy("search_id", "asin").agg(count("*").alias("hits"))


SEARCH_REVIEWS_INDEXED_SQL = f"""
    WITH {_REVIEW_LEXEMES_SQL}, {_SAVED_TERMS_SQL}
    SELECT search_id, asin, count(*) AS hits
    FROM ({sql.match_all_terms_sql('found', 'asin, reviewer_id')}) GROUP BY ALL"""


def search_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Run the saved review searches with their AND, OR, NOT, prefix and phrase conditions."""
    inputs = Inputs(spark, folder)
    searches = inputs.table("review_searches")
    return search.search_boolean(
        inputs.reviews, REVIEW_KEY, review_search_text(), searches, inputs.analyzer
    )


SEARCH_BOOLEAN_SQL = f"""
    WITH {_REVIEW_LEXEMES_SQL},
    strings AS (
        UNPIVOT review_searches ON q, any_of, none_of, prefix, phrase INTO NAME kind VALUE string),
    terms AS MATERIALIZED ({sql.lexemes_sql('strings', 'search_id, kind', 'string')}),
    conditions AS (SELECT search_id, kind, count(*) AS size FROM terms GROUP BY ALL),
    touched AS (
        SELECT search_id, kind, row_id, count(DISTINCT t.pos) AS hits
        FROM terms AS t JOIN found AS f ON t.lexeme[1] = f.lexeme[1]
        WHERE if(kind = 'prefix', starts_with(f.lexeme, t.lexeme), f.lexeme = t.lexeme)
        GROUP BY search_id, kind, row_id, if(kind = 'phrase', f.pos - t.pos, 0)),
    checked AS (
        SELECT search_id, row_id, asin, reviewer_id, bool_or(CASE kind
                   WHEN 'none_of' THEN hits IS NULL WHEN 'any_of' THEN hits IS NOT NULL
                   ELSE hits IS NOT DISTINCT FROM size END) AS is_met
        FROM (FROM conditions, reviews WHERE ({sql.SEARCH_TEXT}) IS NOT NULL)
        LEFT JOIN touched USING (search_id, kind, row_id)
        GROUP BY search_id, kind, row_id, asin, reviewer_id)
    SELECT DISTINCT search_id, asin, reviewer_id
    FROM checked GROUP BY search_id, row_id, asin, reviewer_id HAVING bool_and(is_met)"""


def ranked_review_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most relevant reviews for each saved search, ranked by BM25."""
    inputs = Inputs(spark, folder)
    searches = inputs.table("review_searches")
    return search.ranked_review_search(inputs.reviews, searches, inputs.analyzer)


RANKED_REVIEW_SEARCH_SQL = f"""
    WITH {_REVIEW_LEXEMES_SQL}, {_SAVED_TERMS_SQL},
    corpus AS (
        SELECT count(*) AS n, (SELECT count(*) FROM found) / n AS mean_length
        FROM reviews WHERE ({sql.SEARCH_TEXT}) IS NOT NULL),
    counts AS (
        SELECT row_id, asin, reviewer_id, lexeme, count(*) AS f,
               sum(f) OVER (PARTITION BY row_id) AS size, count(*) OVER (PARTITION BY lexeme) AS d
        FROM found GROUP BY row_id, asin, reviewer_id, lexeme),
    scored AS (
        SELECT search_id, asin, reviewer_id,
               sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f
                   / (f + 1.2 * (0.25 + 0.75 * size / mean_length))) AS score
        FROM ({sql.match_all_terms_sql('found', 'row_id')})
        JOIN (SELECT DISTINCT search_id, lexeme FROM terms) USING (search_id)
        JOIN counts USING (row_id, lexeme), corpus
        GROUP BY search_id, row_id, asin, reviewer_id)
    SELECT search_id,
           row_number() OVER (PARTITION BY search_id
                              ORDER BY round(score, 6) DESC, asin, reviewer_id)::INT AS place,
           asin, reviewer_id, score
    FROM scored QUALIFY place <= 10"""


def _stored_title_index(inputs: Inputs) -> DataFrame:
    postings = index.build_title_index(inputs.products, inputs.analyzer)
    return new_warehouse(inputs.spark, title_index=postings).read(TITLE_INDEX.name)


def _stored_review_index(inputs: Inputs) -> DataFrame:
    postings = index.build_review_index(inputs.reviews, inputs.analyzer)
    return new_warehouse(inputs.spark, review_index=postings).read(REVIEW_INDEX.name)
