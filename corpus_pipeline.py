"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from starsift.common.scratch import materialize_result
from starsift.llm.curriculum import order_curriculum, plan_curriculum
from starsift.llm.decontamination import flag_contaminated
from starsift.llm.near_duplicates import drop_near_duplicates
from starsift.llm.perplexity_filter import classify_by_perplexity
from starsift.llm.pii import detect_pii, fit_span_model, redact
from starsift.llm.pii_examples import generate_synthetic_annotations
from starsift.llm.queries import ramped_schedules, read_table, get_trusted_ids


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with higher perplexity than almost all trusted text."""
    classified = classify_by_perplexity(
        _select_with_row_struct(docs, "lang"), get_trusted_ids(spark, sf_dir)
    )
    return classified.filter("kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    flagged = flag_contaminated(
        _select_with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for redacted documents."""
    detected = detect_pii(
        _select_with_row_struct(docs),
        fit_span_model(generate_synthetic_annotations(spark)),
    )
    redacted = detected.withColumn("text", redact(col("text"), col("spans")))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row per curriculum ``position``."""
    ordered = order_curriculum(
        plan_curriculum(_select_with_row_struct(docs, "source"), ramped_schedules)
    )
    row = col("row").withField("position", col("position"))
    return ordered.select(row.alias("row")).select("row.*")


STAGES = [
    ("quality_classifier", keep_fluent),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the results between stages."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run ``stages`` in order, deleting each intermediate result once the next is materialized."""
    *upstream_stages, (_, last_stage) = stages
    if not upstream_stages:
        return last_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return last_stage(
        spark,
        materialize_result(spark, partial(_run_stages, upstream_stages, spark, sf_dir)),
        sf_dir,
    )


def _select_with_row_struct(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct of all original columns.

    The struct avoids name collisions with columns that the operator adds.
    """
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for Parquet files in training order"
    )
    args = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, args.tables).write.parquet(args.output)
