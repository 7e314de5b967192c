"""Input tables for the built-in queries, each stored as ``<table>.parquet``."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starsift.common.scratch import is_local_mode, new_scratch_path
from starsift.common.settings import collect_small_table
from starsift.functions.keywords import Rules
from starsift.functions.text import Analyzer
from starsift.operators.products import clean_products, enrich_products, product_stats
from starsift.operators.reviews import clean_reviews
from starsift.sources.jdbc import Database
from starsift.sources.rules import latest_valid_rules, rules_from_table
from starsift.sources.warehouse import Warehouse

_RAW_REVIEW = (
    "asin string, overall double, review_text string, review_time string, reviewer_id string, "
    "reviewer_name string, summary string"
)
_DUMP_LINE = "line_id bigint, file_name string, raw_line string"

# Only these columns are read; the stored tables may contain others.
INPUT_SCHEMAS = {
    "raw_reviews": _RAW_REVIEW,
    "review_feed": f"feed_id bigint, received_at timestamp_ntz, {_RAW_REVIEW}",
    "raw_products": (
        "asin string, brand string, categories array<array<string>>, description string, "
        "img_url string, price double, title string, "
        "related struct<also_bought: array<string>, bought_together: array<string>>"
    ),
    "review_lines": _DUMP_LINE,
    "product_lines": _DUMP_LINE,
    "page_requests": "request_id bigint, asin string, q string, topic string",
    "topic_rules": "topic string, keywords array<string>",
    "rule_edits": "edit_id bigint, saved_at timestamp_ntz, rules_json string",
    "title_searches": "search_id bigint, q string",
    "review_searches": (
        "search_id bigint, q string, any_of string, none_of string, prefix string, phrase string"
    ),
    "stop_words": "word string",
}


class Inputs:
    """Provides the input tables in ``folder`` and commonly used data derived from them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """The cleaned reviews."""
        return clean_reviews(self.table("raw_reviews"))

    @cached_property
    def products(self) -> DataFrame:
        """The cleaned products, including those without reviews."""
        return clean_products(self.table("raw_products"))

    @cached_property
    def reviewed_products(self) -> DataFrame:
        """The products that have reviews, enriched with review statistics."""
        return enrich_products(self.products, product_stats(self.reviews))

    @cached_property
    def rules(self) -> Rules:
        """The active topic rules."""
        return rules_from_table(self.table("topic_rules"))

    @cached_property
    def edited_rules(self) -> Rules:
        """The rules from the latest valid edit, falling back to the active rules."""
        latest_rules = latest_valid_rules(self.table("rule_edits"))
        return self.rules if latest_rules is None else latest_rules

    @cached_property
    def analyzer(self) -> Analyzer:
        """The text analyzer configured with the ``stop_words`` table."""
        rows = collect_small_table(self.table("stop_words"), "stop words")
        return Analyzer(frozenset(row.word for row in rows))


def new_warehouse(spark: SparkSession, **tables: DataFrame) -> Warehouse:
    """Create an isolated warehouse in shared scratch storage and populate it with ``tables``."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if tables:
        warehouse.commit(replace=warehouse.stage_all(tables).values())
    return warehouse


def query_database(spark: SparkSession) -> Database:
    """Return the database configured in the environment (see ``Database.from_environment``).

    In local mode, fall back to an embedded Derby database visible only to the session's process.
    """
    if database := Database.from_environment():
        return database
    if not is_local_mode(spark):
        raise RuntimeError(
            "set STARSIFT_JDBC_URL to a database that all executors can reach"
        )
    return Database(f"jdbc:derby:memory:{uuid4().hex};create=true")
