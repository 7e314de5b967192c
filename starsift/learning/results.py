"""Result type shared by all machine learning jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

# Default train/test split date: models train on earlier reviews and are evaluated on the rest.
TRAINING_CUTOFF = date(2023, 1, 1)


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    quality: dict[str, float | None]
