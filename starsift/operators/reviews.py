"""Clean reviews, assign ids, and rank and format them for display."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    isnotnull,
    when,
    xxhash64,
)

from starsift.common.costly import compute_once
from starsift.common.ranking import (
    add_row_numbers,
    range_partition_and_sort,
    top_per_group,
    get_top_rows,
)
from starsift.functions.cleaning import label_sentiment, parse_review_date, strip_nul
from starsift.functions.display import star_counts, text_preview
from starsift.schemas import NEGATIVE, POSITIVE, REVIEW_KEY

# Number of reviews per sentiment shown on a product page.
SAMPLE_SIZE = 10


def clean_review_values(raw: DataFrame) -> DataFrame:
    """Strip U+0000 from text columns and add ``review_date`` and ``sentiment``. Keeps all rows."""
    columns = {
        name: strip_nul(name) for name in ("review_text", "summary", "reviewer_name")
    }
    columns["review_date"] = parse_review_date("review_time")
    columns["sentiment"] = label_sentiment(col("overall"))
    return raw.withColumns(columns).drop("review_time")


def drop_null_keys(reviews: DataFrame) -> DataFrame:
    """Drop rows with a null product or reviewer id. Empty ids and duplicate keys are kept."""
    return reviews.filter(isnotnull("asin") & isnotnull("reviewer_id"))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Drop rows with a null product or reviewer id and clean the remaining values."""
    return clean_review_values(drop_null_keys(raw))


def drop_undated(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null date, without re-parsing the date in the filter."""
    parsed = compute_once(reviews, col("review_date"), "review_date")
    return parsed.filter(isnotnull("review_date"))


def filter_sentiment(reviews: DataFrame, sentiment: int) -> DataFrame:
    """Return the reviews with the given ``sentiment``."""
    return reviews.filter(col("sentiment") == sentiment)


def sentiment_counts() -> list[Column]:
    """Return aggregate expressions that count ``positive`` and ``negative`` reviews."""
    return [
        count_if(col("sentiment") == POSITIVE).alias("positive"),
        count_if(col("sentiment") == NEGATIVE).alias("negative"),
    ]


def sentiment_sums() -> list[Column]:
    """Return aggregate expressions that sum the results of ``sentiment_counts``."""
    return [F.sum("positive").alias("positive"), F.sum("negative").alias("negative")]


def assign_review_ids(reviews: DataFrame) -> DataFrame:
    """Add a consecutive ``id`` from 1 in key order, independent of input order and partitioning."""
    return add_row_numbers(reviews, [*REVIEW_KEY, xxhash64(*reviews.columns)], "id")


def cluster_reviews(reviews: DataFrame) -> DataFrame:
    """Cluster by product, sentiment and date, so that each product is written to few files."""
    order = ["asin", "sentiment", asc_nulls_last("review_date"), "reviewer_id"]
    return range_partition_and_sort(reviews, order)


def best_and_worst(
    reviews: DataFrame, group: Sequence[str] = ("asin",), limit: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each group's best positive and worst negative reviews, ranked separately in ``place``.

    Ties are broken by latest review date, then by smallest reviewer id. Nulls sort last.
    """
    rating = col("overall")
    signed_rating = when(col("sentiment") == POSITIVE, rating).otherwise(-rating)
    order = [
        signed_rating.desc_nulls_last(),
        desc_nulls_last("review_date"),
        "reviewer_id",
    ]
    return top_per_group(reviews, [*group, "sentiment"], order, limit)


def reviews_by_rating(reviews: DataFrame, *, descending: bool, limit: int) -> DataFrame:
    """Return the highest or lowest rated reviews overall, ranked in ``place``. Nulls sort last."""
    by_rating = desc_nulls_last("overall") if descending else asc_nulls_last("overall")
    return get_top_rows(reviews, [by_rating, *REVIEW_KEY], limit)


def review_cards(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each review's display fields: stars, summary, date and text preview."""
    return reviews.select(
        *REVIEW_KEY,
        *extra_columns,
        *star_counts(col("overall")),
        "summary",
        "review_date",
        *text_preview("review_text"),
    )
