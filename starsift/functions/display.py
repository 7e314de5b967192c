"""Format stored values for display on a product page."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    floor,
    format_string,
    lit,
    month,
    substr,
    substring,
    to_json,
    transform,
    when,
    year,
)

PREVIEW_LENGTH = 250
MAX_STARS = 5


def format_month(date: Column | str) -> Column:
    """Format a date as an unpadded year and month, such as "2009-9". Null dates return null."""
    return concat(year(date).cast("string"), lit("-"), month(date).cast("string"))


def price_label(price: Column) -> Column:
    """Format a price with two decimal places, or as "N/A" if it is null or rounds to zero."""
    # Java rounds the decimal representation, so 19.995 becomes 20.00.
    formatted = format_string("%.2f", price.cast("double"))
    return when(F.abs(price) >= 0.005, formatted).otherwise("N/A")


def star_counts(rating: Column) -> list[Column]:
    """Return ``filled_stars`` and ``empty_stars`` columns. Both exclude fractional stars."""

    def count_whole_stars(stars: Column) -> Column:
        return when(stars < 0, 0).otherwise(floor(stars).try_cast("int"))

    return [
        count_whole_stars(rating).alias("filled_stars"),
        count_whole_stars(MAX_STARS - rating).alias("empty_stars"),
    ]


def text_preview(text: Column | str, length: int = PREVIEW_LENGTH) -> list[Column]:
    """Return ``head``, ``rest`` and ``truncated`` columns for a "read more" preview of ``text``."""
    return [
        substring(text, 1, length).alias("head"),
        substr(text, lit(length + 1)).alias("rest"),
        (F.length(text) >= length).alias("truncated"),
    ]


def to_json_rows(rows: Column | str, *fields: str) -> Column:
    """Serialize an array of structs to compact JSON, encoding each as an array of its ``fields``."""
    row_arrays = transform(
        rows, lambda row: array(*[row[f].cast("variant") for f in fields])
    )
    return coalesce(to_json(row_arrays), lit("[]"))
