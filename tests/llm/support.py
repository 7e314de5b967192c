"""Test helpers for building small synthetic corpora and checking results."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.common.settings import create_local_table
from tests.support import get_executed_plan

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_salt",
    "row",
    "words",
    "count",
    "node",
    "Start",
    "a.`b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed: int, num_words: int, vocab_size: int = 5000, stem: str = "w"
) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = Random(seed)
    return " ".join(
        f"{stem}{int(vocab_size ** rng.random())}" for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the zero-based ``positions`` replaced."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents with ids starting at 0 and extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_local_table(spark, enumerate(texts), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_and_check_passthrough(df: DataFrame, order_by: str = "doc_id") -> list:
    """Collect rows sorted by ``order_by`` and assert that the extra columns are unchanged."""
    rows = sorted(df.collect(), key=lambda row: (row[order_by] is None, row[order_by]))
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def assert_native(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_executed_plan(df))
