"""Find keywords in text.

A keyword matches as a literal, case-sensitive substring: "price" is found in "priceless" but not
in "Price". The empty keyword matches any non-null text, and null text never matches.
"""

import operator
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, concat, contains, lit, when

# Pickle this module by value so executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each topic name to its keywords.
Rules = Mapping[str, Collection[str]]

# Native expressions scan the text once per keyword. Above this threshold, Aho-Corasick is faster.
MAX_INLINE_KEYWORDS = 64


def match_topics(text: Column, rules: Rules) -> Column:
    """Return the sorted topics with a keyword in ``text``, or an empty array (never null)."""
    rules = {
        topic: sorted(set(rules[topic])) for topic in sorted(rules) if rules[topic]
    }
    if sum(map(len, rules.values())) > MAX_INLINE_KEYWORDS:
        return _build_aho_corasick_udf(rules)(text)

    # Spark searches bytes faster than strings, and in UTF-8 both find the same matches.
    text_bytes = text.cast("binary")
    empty_array = array().cast("array<string>")
    matches = []
    for topic, keywords in rules.items():
        has_match = reduce(
            operator.or_, [contains(text_bytes, lit(k.encode())) for k in keywords]
        )
        matches.append(when(has_match, array(lit(topic))).otherwise(empty_array))
    return concat(empty_array, *matches)


def match_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Return the sorted keywords found in ``text``, including overlapping matches."""
    return match_topics(text, {keyword: [keyword] for keyword in keywords})


def all_keywords(rules: Rules) -> set[str]:
    """Return the distinct keywords across all topics."""
    return {keyword for keywords in rules.values() for keyword in keywords}


def _build_aho_corasick_udf(rules: Rules) -> Callable[[Column], Column]:
    """Build a UDF whose cost does not grow with the number of keywords (Aho and Corasick, 1975)."""
    topics_by_keyword = defaultdict(set)
    for topic, keywords in rules.items():
        for keyword in keywords:
            topics_by_keyword[keyword].add(topic)
    match_all_topics = topics_by_keyword.pop("", set())

    @arrow_udf("array<string>")
    def find_keywords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for keyword, topics in topics_by_keyword.items():
            automaton.add_word(keyword, topics)
        automaton.make_automaton()

        def find_topics(text: str | None) -> list[str]:
            if text is None:
                return []
            matches = (
                [topics for _, topics in automaton.iter(text)]
                if topics_by_keyword
                else []
            )
            return sorted(match_all_topics.union(*matches))

        for texts in batches:
            yield pa.array(
                [find_topics(text) for text in texts.to_pylist()], pa.list_(pa.string())
            )

    return find_keywords
