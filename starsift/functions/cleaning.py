"""Clean and validate raw field values before they are stored."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    transform,
    when,
)

from starsift.schemas import KEY_LENGTHS, NEGATIVE, POSITIVE, PRICE_TYPE

# Matches "09 13, 2009" or "6 1,2013". The second alternative is a catch-all for any other text.
_MONTH_DAY_YEAR = r"(?s)^ *(\d{1,2}) (\d{1,2}), *(?!0000)(\d{4}) *\z|^.+"

# Ratings above this are positive. There is no neutral class.
_MAX_NEGATIVE_RATING = 3


def strip_nul(text: Column | str) -> Column:
    """Remove NUL characters (U+0000), which most databases reject in text columns."""
    return replace(text, lit("\0"), lit(""))


def trim_key(key: Column | str) -> Column:
    """Remove the trailing spaces that fixed-width columns add to an id."""
    return rtrim(key)


def key_too_long(key_col: str) -> Column:
    """Check whether the trimmed id in ``key_col`` exceeds the serving schema's length limit."""
    return length(trim_key(key_col)) > KEY_LENGTHS[key_col]


def price_out_of_range(price: Column) -> Column:
    """Check whether a price, rounded to cents, overflows ``PRICE_TYPE``."""
    return price.isNotNull() & price.try_cast(PRICE_TYPE).isNull()


def parse_review_date(text: Column | str) -> Column:
    """Parse a "month day, year" string, returning null for other formats and invalid dates."""
    return regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2").try_cast("date")


def label_sentiment(rating: Column) -> Column:
    """Return 1 for ratings above three stars, otherwise 0. A null rating counts as negative."""
    return when(rating > _MAX_NEGATIVE_RATING, POSITIVE).otherwise(NEGATIVE)


def root_categories(paths: Column | str) -> Column:
    """Return the distinct roots of the category paths, or an empty array if there are none."""
    roots = array_compact(transform(paths, lambda path: get(path, 0)))
    return coalesce(array_distinct(roots), array())
