import pytest
from pyspark.sql.functions import col, lit

from starsift.llm import passes
from tests.support import rows


def test_passes_process_each_row_exactly_once(spark, nothing_is_small):
    df = spark.range(20)

    def select_pass_rows(pass_index, n_passes):
        return df.filter(col("id") % n_passes == pass_index).withColumn(
            "part", lit(pass_index)
        )

    assert rows(passes.run_in_passes(df, select_pass_rows)) == [
        (n, n % passes.PASSES) for n in range(20)
    ]


def test_restores_session_config_after_failed_pass(spark):
    original_value = spark.conf.get(passes._CLEANUP_SETTING)
    with pytest.raises(ZeroDivisionError):
        passes.run_in_passes(
            spark.range(1), lambda pass_index, n_passes: n_passes / pass_index
        )
    assert spark.conf.get(passes._CLEANUP_SETTING) == original_value
