"""Document frequencies for writing topic rules. Each term is counted at most once per review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    nvl,
    size,
)

from starsift.common.costly import explode_once
from starsift.common.ranking import top_per_group, get_top_rows
from starsift.common.scratch import materialize
from starsift.common.skew import skew_join
from starsift.functions.text import Analyzer
from starsift.operators.reviews import sentiment_counts
from starsift.operators.topics import Tagging, with_topics


def untagged_complaint_terms(
    reviews: DataFrame, tagging: Tagging, analyzer: Analyzer, limit: int = 100
) -> DataFrame:
    """Return the most frequent lexemes in untagged negative reviews, to help find new topics."""
    untagged = with_topics(reviews, tagging).filter(size("topics") == 0)
    lexemes = explode_once(
        untagged, array_distinct(analyzer.lexemes("review_text")), "lexeme"
    )
    counts = lexemes.groupBy("lexeme").agg(*sentiment_counts()).filter("negative > 0")
    ranked = get_top_rows(counts, [desc("negative"), "lexeme"], limit)
    return ranked.select("place", "lexeme", "negative", "positive")


def suggest_keywords(
    reviews: DataFrame,
    tagging: Tagging,
    analyzer: Analyzer,
    limit: int = 20,
    min_tagged: int = 5,
    smoothing: int = 20,
) -> DataFrame:
    """Suggest keywords that are associated with each topic and would match additional reviews.

    ``score`` is the fraction of reviews containing the word that are tagged with the topic,
    smoothed to penalize rare words.
    """
    words = array_distinct(analyzer.words("review_text"))
    # Also count every review under a null sentinel topic to get each word's total.
    counts = (
        explode_once(with_topics(reviews, tagging), words, "word")
        .withColumn("topic", explode(array_append("topics", None)))
        .groupBy("word", "topic")
        .agg(count("*").alias("tagged"))
        .filter(col("tagged") >= min_tagged)
        .withColumn("total", F.max("tagged").over(Window.partitionBy("word")))
    )
    candidates = counts.filter("total > tagged").withColumns(
        {
            "missed": col("total") - col("tagged"),
            "score": col("tagged") / (col("total") + smoothing),
        }
    )
    ranked = top_per_group(candidates, ["topic"], [desc("score"), "word"], limit)
    return ranked.select("topic", "place", "word", "tagged", "missed", "score")


def frequent_terms(
    reviews: DataFrame, tagging: Tagging, analyzer: Analyzer, min_percent: int = 2
) -> DataFrame:
    """Return the lexemes found in at least ``min_percent`` of reviews per topic and sentiment.

    Counts are exact. Each task shuffles one partial count per distinct lexeme and group, which is
    small relative to the input text, so an approximate sketch would save very little.
    """
    group_cols = ["topic", "sentiment"]
    tagged = with_topics(reviews, tagging).filter(size("topics") > 0)
    lexemes = array_distinct(analyzer.lexemes(nvl("review_text", lit(""))))
    # Append an empty sentinel lexeme to every review; its count is the group size.
    counts = materialize(
        explode_once(
            explode_once(tagged, array_append(lexemes, ""), "lexeme"),
            col("topics"),
            "topic",
        )
        .groupBy(*group_cols, "lexeme")
        .agg(count("*").alias("reviews"))
    )
    sizes = counts.filter("lexeme = ''").select(
        *group_cols, col("reviews").alias("group_size")
    )
    joined = skew_join(counts.filter("lexeme != ''"), sizes, group_cols)
    frequent = joined.filter(col("reviews") * 100 >= col("group_size") * min_percent)
    return frequent.select(*group_cols, "lexeme", "group_size", "reviews")
