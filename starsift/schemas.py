"""Schemas, keys and column limits for the serving tables."""

from dataclasses import dataclass

REVIEW_KEY = ("asin", "reviewer_id")

# Columns of a cleaned review, excluding the surrogate ID assigned at load time.
REVIEW_VALUES = (
    *REVIEW_KEY,
    "reviewer_name",
    "overall",
    "review_text",
    "summary",
    "review_date",
    "sentiment",
)

# Maximum product and reviewer ID lengths, in characters, that the serving tables accept.
KEY_LENGTHS = {"asin": 15, "reviewer_id": 50}

PRICE_TYPE = "decimal(12,2)"

NEGATIVE = 0
POSITIVE = 1


@dataclass(frozen=True)
class Table:
    """A table definition: name, expected unique key, and ordered column names and types."""

    name: str
    key: tuple[str, ...]
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


REVIEWS = Table(
    "reviews",
    REVIEW_KEY,
    {
        "id": "bigint",
        "reviewer_name": "string",
        "overall": "double",
        "review_text": "string",
        "summary": "string",
        "review_date": "date",
        "asin": "string",
        "reviewer_id": "string",
        "sentiment": "int",
    },
)

PRODUCTS = Table(
    "products",
    ("asin",),
    {
        "asin": "string",
        "brand": "string",
        "description": "string",
        "img_url": "string",
        "price": PRICE_TYPE,
        "title": "string",
        "review_count": "bigint",
        "sum_overall": "decimal(10,2)",
        "avg_overall": "double",
    },
)

PRODUCT_CATEGORIES = Table(
    "product_categories", ("asin", "category"), {"asin": "string", "category": "string"}
)

REVIEW_TOPICS = Table(
    "review_topics",
    (*REVIEW_KEY, "topic"),
    {"asin": "string", "reviewer_id": "string", "topic": "string"},
)

SERVING_TABLES = (REVIEWS, PRODUCTS, PRODUCT_CATEGORIES, REVIEW_TOPICS)

PRODUCT_TOTALS = Table(
    "product_totals",
    ("asin",),
    {
        "asin": "string",
        "review_count": "bigint",
        "rating_count": "bigint",
        "sum_overall": "double",
        "avg_overall": "double",
    },
)

TOPIC_CACHE = Table(
    "topic_cache",
    REVIEW_KEY,
    {"asin": "string", "review_text": "string", "reviewer_id": "string"},
)

TOPIC_RULES = Table(
    "topic_rules", ("topic",), {"topic": "string", "keywords": "array<string>"}
)

TITLE_INDEX = Table(
    "title_index",
    ("lexeme", "asin"),
    {"lexeme": "string", "asin": "string", "positions": "array<int>"},
)

REVIEW_INDEX = Table(
    "review_index",
    ("lexeme", *REVIEW_KEY),
    {
        "lexeme": "string",
        "asin": "string",
        "reviewer_id": "string",
        "positions": "array<int>",
    },
)
