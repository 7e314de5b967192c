"""English text analysis for search.

A *word* is a lowercased sequence of Unicode letters and numbers. A *lexeme* is the stem of a word
that is not a stop word.

Stemming requires Python, so analysis runs in Arrow UDFs. Arrow splits each batch of texts on
whitespace and dictionary-encodes the raw tokens. Python then processes each distinct token once per
task instead of once per occurrence, and no shuffle is needed to join against a stem lookup table.
"""

import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrow_udf,
    concat,
    lit,
    split,
)

from starsift.functions import stemmer

# Pickle these modules by value so executors can run the UDFs without this package installed.
cloudpickle.register_pickle_by_value(stemmer)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_PATTERN = re.compile(r"[^\W_]+")
_TOKEN_CACHE_SIZE = 200_000

# Spark's English list starts with the classic stop words; contractions and modals follow.
_CLASSIC_STOP_WORD_COUNT = 127


def review_search_text() -> Column:
    """Return a review's searchable text: summary and body, space-separated; null if either is null."""
    return concat("summary", lit(" "), "review_text")


def split_sentences(text: Column | str) -> Column:
    """Split text on newlines and on sentence-ending punctuation followed by whitespace."""
    return split(text, r"[.!?]\s|\n")


def contains_all(lexemes: Column | str, terms: Column | str) -> Column:
    """Check whether the array ``lexemes`` contains every element of the array ``terms``."""
    return array_size(array_except(terms, lexemes)) == 0


@dataclass(frozen=True)
class Analyzer:
    """Text analyzer for both document columns and query strings. Null text yields null."""

    stop_words: frozenset[str]

    @classmethod
    def english(cls) -> "Analyzer":
        """Create an analyzer with standard English stop words. Requires an active Spark session."""
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
        return cls(frozenset(stop_words[:_CLASSIC_STOP_WORD_COUNT]))

    def terms(self, text: str) -> list[str]:
        """Return the lexemes of a string, preserving order and duplicates."""
        return _extract_lexemes(self.stop_words, text)

    def words(self, text: Column | str) -> Column:
        """Return the unstemmed words without stop words, preserving order and duplicates."""
        return _build_analyzer_udf(partial(_extract_content_words, self.stop_words))(
            text
        )

    def lexemes(self, text: Column | str) -> Column:
        """Return the lexemes of a text column, preserving order and duplicates."""
        return _build_analyzer_udf(partial(_extract_lexemes, self.stop_words))(text)

    def spaced_lexemes(self, text: Column | str) -> Column:
        """Like ``lexemes``, but replace stop words with empty strings to preserve positions."""
        return _build_analyzer_udf(
            partial(_extract_positional_lexemes, self.stop_words)
        )(text)

    def postings(self, text: Column | str) -> Column:
        """Return each distinct lexeme with its ascending positions. Stop words occupy positions."""
        postings_type = "array<struct<lexeme: string, positions: array<int>>>"
        return _build_analyzer_udf(
            partial(_extract_positional_lexemes, self.stop_words),
            postings_type,
            _to_postings,
        )(text)


def split_words(text: str) -> list[str]:
    """Tokenize a string into lowercase words, including stop words."""
    return _WORD_PATTERN.findall(text.replace("\0", "").lower())


def _extract_content_words(stop_words: frozenset[str], text: str) -> list[str]:
    return [word for word in split_words(text) if word not in stop_words]


def _extract_lexemes(stop_words: frozenset[str], text: str) -> list[str]:
    return [stemmer.stem(word) for word in _extract_content_words(stop_words, text)]


def _extract_positional_lexemes(stop_words: frozenset[str], text: str) -> list[str]:
    return [
        "" if word in stop_words else stemmer.stem(word) for word in split_words(text)
    ]


def _build_analyzer_udf(
    tokenize: Callable[[str], list[str]],
    return_type: str = "array<string>",
    postprocess: Callable[[pa.ListArray], pa.Array] = lambda tokens: tokens,
) -> Callable[[Column | str], Column]:
    """Build a UDF that splits text on whitespace and flat-maps ``tokenize`` over the raw tokens."""

    @arrow_udf(return_type)
    def analyze(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_tokenize = lru_cache(_TOKEN_CACHE_SIZE)(tokenize)
        for texts in batches:
            raw_tokens = pc.ascii_split_whitespace(texts)
            encoded = raw_tokens.flatten().dictionary_encode()
            analyzed_vocab = [
                cached_tokenize(raw_token)
                for raw_token in encoded.dictionary.to_pylist()
            ]
            tokens = pa.array(analyzed_vocab, pa.list_(pa.string())).take(
                encoded.indices
            )
            offsets = tokens.offsets.take(raw_tokens.offsets)
            yield postprocess(
                pa.ListArray.from_arrays(offsets, tokens.values, mask=texts.is_null())
            )

    # Prevent the optimizer from copying the UDF into inferred filters and evaluating it twice.
    return analyze.asNondeterministic()


def _to_postings(documents: pa.ListArray) -> pa.ListArray:
    """Convert each document's positional lexemes to a list of (lexeme, positions) structs."""
    lexemes = documents.values
    nonempty_indices = np.flatnonzero(pc.binary_length(lexemes).to_numpy())
    doc_indices = documents.value_parent_indices().to_numpy()
    group_keys = (
        doc_indices * len(lexemes) + lexemes.dictionary_encode().indices.to_numpy()
    )

    sorted_indices = nonempty_indices[
        np.argsort(group_keys[nonempty_indices], kind="stable")
    ]
    positions = pa.array(
        sorted_indices - documents.offsets.to_numpy()[doc_indices[sorted_indices]] + 1,
        pa.int32(),
    )
    group_starts = np.flatnonzero(np.diff(group_keys[sorted_indices], prepend=-1))
    position_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(sorted_indices)), positions
    )
    postings = pa.StructArray.from_arrays(
        [lexemes.take(sorted_indices[group_starts]), position_lists],
        ["lexeme", "positions"],
    )
    offsets = np.searchsorted(
        doc_indices[sorted_indices[group_starts]], np.arange(len(documents) + 1)
    )
    return pa.ListArray.from_arrays(offsets, postings, mask=documents.is_null())
