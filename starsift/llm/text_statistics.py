"""Compute the per-document word, symbol and repetition counts used by the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa

from starsift.llm.words import Texts, mix64, window_hashes

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_plain_words",
    "n_short_words",
    "n_distinct_words",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3


def compute_text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Words are delimited by ASCII whitespace.

    - ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``.
    - ``n_letters`` counts ASCII letters and all non-ASCII code points; ``n_capitals`` counts A-Z.
    - ``n_lines`` counts non-blank lines; ``n_dup_lines`` counts those that repeat an earlier line.
    - ``n_repeat_words`` counts words covered by a word trigram that occurs more than once.
    - Plain words end in a letter, and short words are plain words of at most three bytes.
    """
    texts = Texts.of(column)
    in_word = ~texts.is_space()
    words = texts.runs(in_word)
    lines = texts.runs(texts.data != ord("\n"))
    word_text_ids = words.owners
    line_text_ids = lines.owners

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(column))

    # Salt each hash with its text's index so duplicates are only detected within the same text.
    word_hashes = mix64(words.hashes() + word_text_ids.astype(np.uint64))
    line_hashes = mix64(lines.hashes() + line_text_ids.astype(np.uint64))
    has_word = np.less(*np.searchsorted(words.starts, [lines.starts, lines.ends]))

    repeat_starts = np.flatnonzero(
        _duplicate_mask(window_hashes(word_hashes, _REPEAT_WINDOW), keep=False)
    )
    in_repeat = np.zeros(len(word_text_ids), bool)
    in_repeat[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True

    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in _SYMBOLS])
    in_letter = texts.lower().between("a", "z") | texts.between("\x80", "\xff")
    is_plain = in_letter[words.ends - 1]
    is_short = is_plain & (words.ends - words.starts <= _SHORT_WORD_BYTES)
    return {
        "n_words": words.counts,
        "word_chars": texts.count(in_word & texts.begins_character()),
        "n_symbols": texts.count(is_symbol),
        "n_dup_lines": count_per_text(
            line_text_ids[has_word & _duplicate_mask(line_hashes)]
        ),
        "n_repeat_words": count_per_text(word_text_ids[in_repeat]),
        "n_lines": count_per_text(line_text_ids[has_word]),
        "n_letters": texts.count(in_letter & texts.begins_character()),
        "n_capitals": texts.count(texts.between("A", "Z")),
        "n_plain_words": count_per_text(word_text_ids[is_plain]),
        "n_short_words": count_per_text(word_text_ids[is_short]),
        "n_distinct_words": count_per_text(
            word_text_ids[~_duplicate_mask(word_hashes)]
        ),
    }


def _duplicate_mask(hashes: np.ndarray, keep: str | bool = "first") -> np.ndarray:
    return pd.Series(hashes, copy=False).duplicated(keep).to_numpy()
