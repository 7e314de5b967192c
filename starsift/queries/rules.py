"""Queries for reading, applying and tuning topic rules."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from starsift.common.sizing import repartition_if_small
from starsift.operators import topics, vocabulary
from starsift.plans import retag
from starsift.queries import shared_sql as sql
from starsift.queries.inputs import Inputs, new_warehouse
from starsift.schemas import REVIEW_TOPICS
from starsift.sources import rules
from starsift.sources.replay import write_rule_documents
from starsift.sources.topic_cache import read_topic_cache, stage_topic_cache
from starsift.sources.warehouse import Warehouse


def read_topic_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Read, validate and flatten the submitted rule documents, one per file."""
    path = write_rule_documents(Inputs(spark, folder).table("rule_edits"))
    edit_id = regexp_extract("file_path", r"edit_id=(-?\d+)/[^/]*$", 1).cast("bigint")
    flattened_rules = rules.read_topic_rules(spark, path)
    return flattened_rules.select(
        edit_id.alias("edit_id"), "topic", "keyword", "is_valid"
    )


READ_TOPIC_RULES_SQL = f"""
    WITH {sql.EDITS}
    SELECT DISTINCT edit_id, topic, keyword, is_valid
    FROM edits LEFT JOIN edited_rules USING (edit_id)"""


def refresh_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Retag all cached reviews using the latest valid edit and return the published tags."""
    inputs = Inputs(spark, folder)
    return retag.refresh_topics(
        _warehouse_with_topic_cache(inputs), json.dumps(inputs.edited_rules)
    )


REFRESH_TOPICS_SQL = (
    f"WITH {sql.REVIEWS}, {sql.EDITS} {sql.tags_sql('reviews', 'latest_rules')}"
)


def replay_rule_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Publish tags for each rule edit in order and return the outcome of each edit."""
    inputs = Inputs(spark, folder)
    return retag.replay_rule_edits(
        _warehouse_with_topic_cache(inputs), inputs.table("rule_edits")
    )


REPLAY_RULE_EDITS_SQL = f"""
    WITH {sql.REVIEWS}, {sql.EDITS},
    published AS (
        SELECT edit_id AS live_edit_id, count(DISTINCT (asin, reviewer_id, topic)) AS tags,
               count(DISTINCT topic) AS topics
        FROM reviews JOIN edited_rules ON contains(review_text, keyword) GROUP BY ALL),
    queue AS (
        SELECT edit_id, is_valid AS accepted,
               last_value(if(is_valid, edit_id, NULL) IGNORE NULLS)
                   OVER (ORDER BY saved_at, edit_id) AS live_edit_id
        FROM edits)
    SELECT queue.*, coalesce(tags, 0) AS tag_count, coalesce(topics, 0) AS topic_count
    FROM queue LEFT JOIN published USING (live_edit_id)"""


def merge_rule_change(spark: SparkSession, folder: str) -> DataFrame:
    """Store tags for the active rules, merge the latest valid edit and return the tag changes."""
    inputs = Inputs(spark, folder)
    warehouse = _warehouse_with_topic_cache(inputs)
    tags = topics.tag_topics(read_topic_cache(warehouse), inputs.rules)
    staged_rules = retag.stage_rules(warehouse, inputs.rules)
    warehouse.commit(replace=[warehouse.stage(REVIEW_TOPICS.name, tags), staged_rules])
    return retag.merge_rule_change(warehouse, inputs.edited_rules)


MERGE_RULE_CHANGE_SQL = f"""
    WITH {sql.MENTIONS}, {sql.EDITS}, new_tags AS ({sql.tags_sql('reviews', 'latest_rules')})
    SELECT *, 'added' AS change FROM (FROM new_tags EXCEPT FROM tags)
    UNION ALL SELECT *, 'removed' FROM (FROM tags EXCEPT FROM new_tags)"""


def keyword_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total and negative reviews matching each keyword in any valid edit."""
    inputs = Inputs(spark, folder)
    keywords = rules.flatten_documents(inputs.table("rule_edits"))
    return topics.keyword_hit_counts(inputs.reviews, keywords)


KEYWORD_HIT_COUNTS_SQL = f"""
    WITH {sql.REVIEWS}, {sql.EDITS}
    SELECT keyword, count(row_id) AS hits, count(*) FILTER (sentiment = 0) AS negative_hits
    FROM (SELECT DISTINCT keyword FROM edited_rules WHERE keyword IS NOT NULL)
    LEFT JOIN reviews ON contains(review_text, keyword)
    GROUP BY keyword"""


def untagged_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent lexemes in negative reviews that match no rule."""
    inputs = Inputs(spark, folder)
    return vocabulary.untagged_complaint_terms(
        inputs.reviews, inputs.rules, inputs.analyzer
    )


UNTAGGED_COMPLAINT_TERMS_SQL = f"""
    WITH {sql.MENTIONS},
    untagged AS (FROM reviews ANTI JOIN tags USING (asin, reviewer_id)),
    found AS ({sql.lexemes_sql('untagged', 'row_id, sentiment', 'review_text')}),
    counts AS (
        SELECT lexeme, {sql.NEGATIVE}, {sql.POSITIVE}
        FROM (SELECT DISTINCT row_id, sentiment, lexeme FROM found) GROUP BY lexeme)
    SELECT row_number() OVER (ORDER BY negative DESC, lexeme)::INT AS place, *
    FROM counts WHERE negative > 0 QUALIFY place <= 100"""


def suggest_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest 20 keywords associated with each topic that would increase its review coverage."""
    inputs = Inputs(spark, folder)
    return vocabulary.suggest_keywords(inputs.reviews, inputs.rules, inputs.analyzer)


SUGGEST_KEYWORDS_SQL = f"""
    WITH {sql.MENTIONS},
    held AS (
        SELECT DISTINCT row_id, word FROM ({sql.tokenize_sql('reviews', 'row_id', 'review_text')})),
    candidates AS (
        SELECT topic, word, count(*) AS tagged, total - tagged AS missed,
               tagged / (total + 20) AS score
        FROM held JOIN mentions USING (row_id)
        JOIN (SELECT word, count(*) AS total FROM held GROUP BY word) USING (word)
        GROUP BY topic, word, total HAVING tagged >= 5 AND missed >= 1)
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY score DESC, word)::INT AS place,
           word, tagged, missed, score
    FROM candidates QUALIFY place <= 20"""


def _warehouse_with_topic_cache(inputs: Inputs) -> Warehouse:
    warehouse = new_warehouse(inputs.spark)
    warehouse.commit(
        replace=[stage_topic_cache(warehouse, repartition_if_small(inputs.reviews))]
    )
    return warehouse
