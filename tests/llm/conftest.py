from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from starsift.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus_folder(data_folder: Path) -> str:
    """Path to a 1,000-document corpus with labels, a benchmark, pages and conversations."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, corpus_folder: str) -> Callable[[str], DataFrame]:
    return partial(read_table, spark, corpus_folder)
