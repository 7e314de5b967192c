"""Publish a rebuilt table only if it passes validation (write-audit-publish)."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starsift.operators.audits import describe_key_violations
from starsift.schemas import Table
from starsift.sources.warehouse import Staged, Warehouse

logger = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Raised when a staged table has null or duplicate keys."""

    def __init__(self, table: str, violations: list[str]) -> None:
        super().__init__(f"{table} was not published: {'; '.join(violations)}")
        self.problems = violations


@dataclass(frozen=True)
class PublishResult:
    """The result of a publish attempt, including any validation errors."""

    problems: list[str]

    @property
    def accepted(self) -> bool:
        """Whether the new version was published."""
        return not self.problems


def stage_checked(warehouse: Warehouse, table: Table, df: DataFrame) -> Staged:
    """Stage ``df`` and validate the written keys, raising ``ChecksFailed`` on violations."""
    staged = warehouse.stage(table.name, df)
    if violations := describe_key_violations(warehouse.read_staged(staged), table.key):
        raise ChecksFailed(table.name, violations)
    return staged


def publish_table(warehouse: Warehouse, table: Table, df: DataFrame) -> PublishResult:
    """Overwrite ``table`` with ``df``, keeping the current version if validation fails."""
    try:
        warehouse.commit(replace=[stage_checked(warehouse, table, df)])
    except ChecksFailed as error:
        logger.warning("%s", error)
        return PublishResult(error.problems)
    return PublishResult([])
