"""Synthetic review and product dumps for a small shop. Each ends with intentionally invalid lines."""

import json
from pathlib import Path

from starsift.functions.text import Analyzer
from starsift.operators.index import build_review_index, build_title_index
from starsift.operators.products import product_stats
from starsift.operators.topics import tag_topics
from starsift.plans.load import CATALOGUE, build_product_tables
from starsift.sources.warehouse import Warehouse
from tests.support import rows

_FIELDS = ("asin", "reviewerID", "overall", "reviewText", "summary", "reviewTime")
_REVIEWS = [
    ("A1", "U1", 5.0, "Great price and fast shipping", "Works well", "09 13, 2009"),
    ("A1", "U2", 3.0, "Price is high, the batteries died", "Meh", "10 1, 2009"),
    ("A1", "U3", 4.0, "A priceless battery", None, "02 5, 2010"),
    ("A1  ", "U4", None, "che\0ap color", "o\0k", "09 30,2009"),
    ("A2", "U1", 3.5, None, "No text", "02 30, 2014"),
    ("A9", "U5", 1.0, "cheap price, no refund", "Bad", "12 31, 2013"),
    (None, "U6", 5.0, "price", None, None),
    ("A1", "U7", "five", "price", None, None),
]
REVIEW_LINES = [json.dumps(dict(zip(_FIELDS, row, strict=True))) for row in _REVIEWS]
REVIEW_LINES.append('{"asin": "A1", "reviewerID":')

PRODUCT_LINES = [
    '{"asin": "A1", "title": "Red Running Shoes", "price": 19.995,'
    ' "categories": [["Sports", "Shoes"], ["Sports", "Running"], ["Clothing"], []]}',
    "{'asin': 'A2', 'title': 'Shoe rack', 'price': 0.0}",
    '{"asin": "A3", "title": "Blue shoes", "price": 5.0, "categories": [["Sports"]]}',
    '{"title": "No key"}',
]

RULES = {
    "price": ["price", "cheap"],
    "delivery": ["shipping"],
    "function": ["batter", "Works"],
    "appearance": ["color"],
    "service": ["refund"],
}

TAGS = [
    ("A1", "U1", "delivery"),
    ("A1", "U1", "price"),
    ("A1", "U2", "function"),
    ("A1", "U3", "function"),
    ("A1", "U3", "price"),
    ("A1", "U4", "appearance"),
    ("A1", "U4", "price"),
    ("A9", "U5", "price"),
    ("A9", "U5", "service"),
]


def write_dumps(output_dir: Path, copies: int = 1) -> tuple[str, str]:
    """Write the review and product dumps with each line ``copies`` times and return their paths."""
    reviews_path = output_dir / "reviews.json"
    products_path = output_dir / "products.json"
    reviews_path.write_text("\n".join(REVIEW_LINES * copies))
    products_path.write_text("\n".join(PRODUCT_LINES * copies))
    return str(reviews_path), str(products_path)


def assert_derived_tables_consistent(warehouse: Warehouse, analyzer: Analyzer) -> None:
    """Assert that derived tables match a rebuild from the stored reviews. Indexes are optional."""
    reviews_df = warehouse.read("reviews")
    expected_tables = {
        "topic_cache": reviews_df.select("asin", "review_text", "reviewer_id"),
        "review_topics": tag_topics(reviews_df, RULES),
        "product_totals": product_stats(reviews_df),
        **build_product_tables(warehouse.read(CATALOGUE), product_stats(reviews_df)),
    }
    if "title_index" in warehouse:
        expected_tables["review_index"] = build_review_index(reviews_df, analyzer)
        expected_tables["title_index"] = build_title_index(
            warehouse.read("products"), analyzer
        )
    for table_name, expected_df in expected_tables.items():
        assert rows(warehouse.read(table_name)) == rows(expected_df), table_name
