"""Read and validate topic rules.

A rule document is one JSON object that maps topic names to lists of keywords. For duplicate keys,
the last value is used. Any other structure invalidates the whole document, because treating a
malformed document as an empty rule set would delete every tag.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    forall,
    inline_outer,
    isnotnull,
    lead,
    lit,
    map_entries,
    reverse,
    struct,
    transform,
    when,
)

from starsift.common.costly import compute_once
from starsift.common.scratch import materialize
from starsift.common.settings import collect_small_table, create_local_table
from starsift.functions.json_text import as_string_list, parse_object
from starsift.functions.keywords import Rules
from starsift.schemas import TOPIC_RULES


class InvalidRules(ValueError):
    """A rule document is not one JSON object of string lists."""


def read_topic_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read and flatten one rule document per file under ``path``, recording its ``file_path``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return flatten_documents(
        files.selectExpr("_metadata.file_path", "value as rules_json")
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Explode each ``rules_json`` into distinct ``topic``, ``keyword`` and ``is_valid`` rows.

    Every document and topic produces at least one row, with nulls for missing values.
    """
    return _flatten(_validate(documents))


def parse_rules(spark: SparkSession, document: str) -> Rules:
    """Parse a single rule document, raising ``InvalidRules`` if it is invalid."""
    flattened = flatten_documents(
        create_local_table(spark, [[document]], "rules_json string")
    )
    rows = collect_small_table(flattened, "keywords")
    if not rows[0].is_valid:
        raise InvalidRules("a rule document must be one JSON object of string lists")
    return _rules_from_rows(rows)


def rule_history(initial_rules: Rules, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rule versions as two materialized tables: validity intervals and topic keywords.

    Each version has the ``edit_id`` of a valid edit, or null for ``initial_rules``. It is effective
    from ``since`` to ``until``, when the next version starts; a null bound is open-ended.
    """
    initial_df = rules_to_table(edits.sparkSession, initial_rules)
    initial_df = initial_df.select("topic", explode("keywords").alias("keyword"))
    valid_edits = flatten_documents(
        edits.select("edit_id", "saved_at", "rules_json")
    ).filter("is_valid")
    keywords = materialize(
        valid_edits.unionByName(initial_df, allowMissingColumns=True)
    )
    versions = keywords.select("edit_id", col("saved_at").alias("since")).distinct()
    valid_to = lead("since").over(Window.orderBy("since", "edit_id"))
    return materialize(versions.withColumn("until", valid_to)), keywords.drop(
        "saved_at", "is_valid"
    )


def latest_valid_rules(edits: DataFrame) -> Rules | None:
    """Return the rules from the latest valid edit, or None if there are no valid edits."""
    valid_edits = _validate(edits).filter("is_valid")
    latest_edit = valid_edits.orderBy(desc("saved_at"), desc("edit_id")).limit(1)
    rows = collect_small_table(_flatten(latest_edit), "keywords")
    return _rules_from_rows(rows) if rows else None


def rules_from_table(rules_df: DataFrame) -> Rules:
    """Collect rules from ``topic`` and ``keywords`` columns, skipping null lists and keywords."""
    flattened = rules_df.select("topic", explode_outer("keywords").alias("keyword"))
    return _rules_from_rows(collect_small_table(flattened, "keywords"))


def rules_to_table(spark: SparkSession, rules: Rules) -> DataFrame:
    """Convert rules to a DataFrame; the inverse of ``rules_from_table``."""
    rows = [(topic, list(keywords)) for topic, keywords in rules.items()]
    return create_local_table(spark, rows, TOPIC_RULES.ddl).coalesce(1)


def _validate(documents: DataFrame) -> DataFrame:
    """Replace ``rules_json`` with ``is_valid`` and a ``rules`` array of topic/keywords structs."""
    parsed = parse_object(
        col("rules_json"), "map<string, variant>", single_quotes=False
    )
    reversed_entries = reverse(map_entries(parsed))
    deduplicated_entries = F.filter(
        "entries",
        lambda entry, index: array_position("entries.key", entry["key"]) == index + 1,
    )
    rules = transform(
        deduplicated_entries,
        lambda entry: struct(
            entry["key"].alias("topic"),
            as_string_list(entry["value"]).alias("keywords"),
        ),
    )
    is_valid = coalesce(forall("rules.keywords", isnotnull), lit(False))
    return (
        compute_once(documents, reversed_entries, "entries")
        .withColumn("rules", rules)
        .withColumn("is_valid", is_valid)
        .drop("rules_json", "entries")
    )


def _flatten(validated: DataFrame) -> DataFrame:
    passthrough_cols = validated.drop("rules", "is_valid").columns
    topics = validated.select("*", inline_outer(when(col("is_valid"), col("rules"))))
    keyword = explode_outer(array_distinct("keywords")).alias("keyword")
    return topics.select(*passthrough_cols, "topic", keyword, "is_valid")


def _rules_from_rows(rows: Iterable[Row]) -> Rules:
    rules: dict[str, list[str]] = {}
    for row in rows:
        if row.topic is not None:
            keywords = rules.setdefault(row.topic, [])
            if row.keyword is not None:
                keywords.append(row.keyword)
    return rules
