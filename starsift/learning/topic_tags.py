"""Extend keyword rules to reviews that discuss a topic without using its keywords.

The model trains on sentences. A review often covers several subjects, but a sentence rarely does,
so the other words of a sentence with a keyword are good evidence of that keyword's topic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    format_string,
    isnotnull,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from starsift.common.scratch import materialize
from starsift.common.sizing import repartition_if_small
from starsift.common.skew import skew_join
from starsift.functions.keywords import Rules, match_topics
from starsift.functions.text import Analyzer, split_sentences, split_words
from starsift.learning.results import ModelResult
from starsift.operators.topics import tag_topics
from starsift.schemas import REVIEW_KEY, REVIEW_TOPICS

# Additive smoothing: the pseudo-count of untagged sentences added to each word's total.
_SMOOTHING = 10


def predict_topic_tags(
    reviews: DataFrame,
    rules: Rules,
    analyzer: Analyzer,
    min_score: float = 0.45,
    hold_out_one_in: int = 5,
) -> ModelResult:
    """Predict tags that the rules miss, each with its ``score`` and supporting ``cue`` word.

    A word's score for a topic is the fraction of its sentences that the rules tag with that topic,
    smoothed for rare words. Keywords themselves are never cues, so the model can be evaluated by
    how many keyword tags of held-out reviews it recovers from the other words alone. After
    evaluation, it is refitted on all reviews.
    """
    sentences = materialize(
        repartition_if_small(reviews)
        .withColumn("sentence", explode(split_sentences("review_text")))
        .select(
            *REVIEW_KEY,
            match_topics(col("sentence"), rules).alias("topics"),
            array_distinct(analyzer.words("sentence")).alias("words"),
        )
    )
    words = sentences.withColumn("cue", explode("words"))
    is_held_out = pmod(xxhash64(*REVIEW_KEY), lit(hold_out_one_in)) == 0
    keyword_tags = materialize(
        tag_topics(reviews, rules).withColumn("by_keyword", lit(True))
    )

    def fit_predict(train_words: DataFrame, target_words: DataFrame) -> DataFrame:
        cues = materialize(
            _score_cues(train_words, rules).filter(col("score") >= min_score)
        )
        matches = skew_join(target_words.select(*REVIEW_KEY, "cue"), cues, ["cue"])
        best_cue = F.max(struct("score", "cue")).alias("evidence")
        return matches.groupBy(*REVIEW_TOPICS.key).agg(best_cue)

    predictions = fit_predict(words.filter(~is_held_out), words.filter(is_held_out))
    true_positives = count_if(isnotnull("evidence") & col("by_keyword"))
    metrics = predictions.join(
        keyword_tags.filter(is_held_out), list(REVIEW_TOPICS.key), "full"
    ).agg(
        count("by_keyword").alias("held_out_tags"),
        try_divide(true_positives, count("by_keyword")).alias("recall"),
        try_divide(true_positives, count("evidence")).alias("agreement"),
    )
    new_tags = fit_predict(words, words).join(
        keyword_tags, list(REVIEW_TOPICS.key), "left_anti"
    )
    return ModelResult(
        new_tags.select(*REVIEW_TOPICS.key, "evidence.*"), metrics.first().asDict()
    )


def _score_cues(words: DataFrame, rules: Rules) -> DataFrame:
    """Compute a ``score`` per ``cue`` and ``topic``, excluding the topic's own keywords."""
    # Every sentence is also counted under a null topic, which gives the word's total.
    mentions = words.withColumn("topic", explode(array_append("topics", None)))
    total = F.max("count").over(Window.partitionBy("cue"))
    counts = mentions.groupBy("cue", "topic").count()
    scores = counts.select(
        "cue", "topic", (col("count") / (total + _SMOOTHING)).alias("score")
    )
    keyword_topics = match_topics(
        format_string(" %s ", "cue"), _build_word_level_rules(rules)
    )
    return scores.filter(~array_contains(keyword_topics, col("topic")))


def _build_word_level_rules(rules: Rules) -> Rules:
    """Split keywords into words for matching space-padded cues. Short words must match exactly."""
    return {
        topic: {
            word if len(word) > 2 else f" {word} "
            for word in split_words(" ".join(keywords))
        }
        for topic, keywords in rules.items()
    }
