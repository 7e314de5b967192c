"""Prevent the optimizer from evaluating expensive expressions more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, explode_outer, isnotnull


def compute_once(df: DataFrame, expr: Column, output_col: str) -> DataFrame:
    """Add an expensive column and prevent Spark from inlining it into downstream expressions.

    If inlined, it would be re-evaluated by every filter on it, and run without codegen inside
    higher-order functions. The ``explode`` acts as a barrier: nothing is inlined across a generator.
    """
    return df.withColumn(output_col, expr).withColumn(
        output_col, explode(F.array(output_col))
    )


def explode_once(df: DataFrame, array: Column, output_col: str) -> DataFrame:
    """Explode an expensive ``array`` into one row per non-null element, evaluating it only once.

    For a plain ``explode``, Spark infers a filter for empty arrays that re-evaluates the array.
    """
    exploded = df.withColumn(output_col, array).withColumn(
        output_col, explode_outer(output_col)
    )
    return exploded.filter(isnotnull(output_col))
