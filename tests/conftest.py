import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift.functions.text import Analyzer
from starsift.plans.load import run_batch
from starsift.queries.inputs import Inputs
from starsift.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.shop import RULES, write_dumps
from tests.support import as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions", f"-Dderby.stream.error.file={derby_log}"
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Reduce planning and codegen overhead, which dominates the suite's thousands of tiny jobs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a zone with daylight saving time to catch any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_folder: Path) -> Inputs:
    """Sample dataset of about 12,000 reviews and their product catalogue."""
    return Inputs(spark, str(data_folder / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Inputs:
    """Edge-case dataset: a few hundred rows with nulls, duplicates, hot keys and boundary values."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return Inputs(spark, str(folder))


@pytest.fixture(scope="session")
def analyzer(spark: SparkSession) -> Analyzer:
    return Analyzer.english()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def loaded_shop(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    folder = tmp_path_factory.mktemp("shop")
    run_batch(Warehouse(spark, str(folder / "warehouse")), *write_dumps(folder), RULES)
    return folder / "warehouse"


@pytest.fixture
def shop(loaded_shop: Path, warehouse: Warehouse) -> Warehouse:
    """Per-test copy of the preloaded shop warehouse, safe to modify."""
    shutil.copytree(loaded_shop, warehouse.location)
    return warehouse


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    with as_if_large(spark):
        yield
