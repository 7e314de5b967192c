"""Score document quality with weak supervision: rules vote or abstain, and none is a hard filter.

Rule accuracies are estimated without labels from the votes across the whole corpus. A document's
quality is the posterior probability that it is good, given all its votes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, log, try_divide, when

from starsift.common.scratch import materialize
from starsift.llm.blocks import map_text_blocks
from starsift.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from starsift.llm.rows import join_by_row_key, row_key
from starsift.llm.text_statistics import STATISTICS, compute_text_statistics


def vote(*, good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Build a rule that abstains unless ``good`` or ``bad`` is true. ``bad`` takes precedence."""
    return when(lit(bad), BAD).when(lit(good), GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return rules over the ``STATISTICS`` columns for prose in space-delimited languages."""

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(numerator, denominator)

    mean_word_length = ratio("word_chars", "n_words")
    symbol_ratio = ratio("n_symbols", "n_words")
    letter_ratio = ratio("n_letters", "word_chars")
    plain_ratio = ratio("n_plain_words", "n_words")
    short_ratio = ratio("n_short_words", "n_words")
    # Vocabulary grows roughly as a power of text length, so a raw type-token ratio would be biased.
    lexical_diversity = try_divide(log("n_distinct_words"), log("n_words"))
    # These prose signals are correlated, so separate rules would double-count the same evidence.
    is_prose = (
        plain_ratio.between(0.7, 0.97)
        & short_ratio.between(0.2, 0.55)
        & (lexical_diversity > 0.85)
    )
    return {
        "prose": vote(good=is_prose),
        "word_length": vote(bad=~mean_word_length.between(3, 10)),
        "symbols": vote(bad=symbol_ratio > 0.1),
        "letters": vote(bad=letter_ratio < 0.8),
        "capitals": vote(bad=ratio("n_capitals", "n_letters") > 0.2),
        "plain_words": vote(bad=~plain_ratio.between(0.6, 0.99)),
        "short_words": vote(bad=~short_ratio.between(0.1, 0.7)),
        "variety": vote(bad=lexical_diversity < 0.7),
        "repeated_lines": vote(bad=ratio("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(bad=ratio("n_repeat_words", "n_words") > 0.3),
    }


def score_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None
) -> tuple[DataFrame, dict[str, float]]:
    """Return ``docs`` with ``STATISTICS``, ``votes`` and ``quality`` added, plus rule accuracies.

    Build ``rules`` with ``vote``. A rule abstains when its condition is null, so a null or empty
    text, whose statistics are all 0, gets no votes from the default rules. Its quality is 0.
    Rows are deduplicated before accuracies are estimated.
    """
    rules = default_rules() if rules is None else rules
    key = row_key("text")
    stats_df = map_text_blocks(
        docs.select(key.alias("key"), "text"),
        lambda block: compute_text_statistics(block["text"]),
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    votes_df = materialize(
        stats_df.distinct().withColumn("votes", array(*rules.values()))
    )
    model = LabelModel.fit(votes_df, len(rules))
    quality = when(col("n_words") > 0, model.probability(col("votes"))).otherwise(0.0)
    scored = join_by_row_key(docs, key, votes_df).withColumn("quality", quality)
    return scored, dict(zip(rules, model.accuracies.tolist(), strict=True))
