"""Detect licence notices using winnowing fingerprints and banded local alignment.

Templates and documents are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003), which
selects the minimum hash in each sliding window of word bigrams. An inverted index of the template
fingerprints yields candidate templates and positions in a document. Only those candidates are
aligned, word by word, within a band around the matching diagonal (Smith and Waterman, 1981).

The index is small and is shared with every task, so the corpus is scanned once without a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starsift.llm.blocks import share, iter_text_blocks, configure_arrow_batch_size
from starsift.llm.license_templates import LICENSE_NAMES, LICENSE_TEMPLATES
from starsift.llm.words import ByteSpans, Texts, enumerate_ranges, window_hashes

MAX_TEMPLATE_WORDS = 2_000_000

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)
_GRAM_WORDS = 2
_MAX_WINDOW = 4

# Alignment penalty for a substituted, deleted or inserted word. A match scores 1.
_EDIT_COST = 1


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_coverage: float = 0.7,
    band: int = 16,
    names: Mapping[str, Sequence[str]] = LICENSE_NAMES,
) -> DataFrame:
    """Add a ``licenses`` column listing the licence notices in each document, in text order.

    Each notice has a ``license``, ``coverage``, ``start`` and ``end``. Positions are zero-based
    code point offsets, and ``end`` is exclusive. Null and empty texts have no notices.

    ``templates`` maps a licence to its template texts. Coverage is the fraction of a template's
    words that appear in order in the text, ignoring punctuation and ASCII case. The text may drift
    from the template by ``band`` words or half the template length, whichever is smaller.
    Overlapping notices are resolved by best alignment, with ties broken by licence name.

    ``names`` maps a licence to the phrases that identify it and its version, defaulting to the
    parts of its identifier. A notice must contain every such phrase that its template contains.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_index = share(
        docs.sparkSession, _TemplateIndex.of(templates, names, min_coverage)
    )
    result_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    @arrow_udf(_MATCHES_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})])
            results = (
                get_index().scan(block["text"], min_coverage, band) for block in blocks
            )
            yield pa.array(
                [notices for block in results for notices in block], result_type
            )

    # Mark the UDF nondeterministic, or the optimizer inlines it into filters and it runs twice.
    return docs.withColumn("licenses", scan.asNondeterministic()("text"))


class Alignment(NamedTuple):
    """A local alignment with ``matched`` matching words, spanning words ``first`` to ``last``."""

    score: int
    matched: int
    first: int
    last: int


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding window minima, taking the rightmost on ties."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    n_windows = len(hashes) - window + 1
    minima = hashes[:n_windows]
    offset = np.zeros(n_windows, np.int64)
    for step in range(1, window):
        shifted = hashes[step : step + n_windows]
        offset = np.maximum(offset, step * (shifted <= minima))
        minima = np.minimum(minima, shifted)
    positions = np.arange(n_windows) + offset
    return positions[np.diff(positions, prepend=-1) > 0]


def align(
    template: Sequence[int], text: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Return the best Smith-Waterman alignment within ``band`` words of ``diagonal``."""
    best = empty = Alignment(0, 0, 0, 0)
    prev_row: dict[int, Alignment] = {}
    for position, word in enumerate(template, diagonal):
        row: dict[int, Alignment] = {}
        for column in range(
            max(position - band, 0), min(position + band + 1, len(text))
        ):
            prev = prev_row.get(column - 1, empty)
            if text[column] == word:
                first = prev.first if prev.score else column
                row[column] = Alignment(prev.score + 1, prev.matched + 1, first, column)
                best = max(best, row[column])
                continue
            prev = max(prev, prev_row.get(column, empty), row.get(column - 1, empty))
            if prev.score > _EDIT_COST:
                row[column] = Alignment(prev.score - _EDIT_COST, *prev[1:])
        prev_row = row
    return best


def _tokenize(texts: Texts) -> ByteSpans:
    """Split texts into runs of letters and digits.

    Non-ASCII characters count as letters, except U+0080 to U+00BF and U+2000 to U+2FFF.
    """
    lower = texts.lower()
    in_token = (
        lower.between("a", "z")
        | lower.between("0", "9")
        | lower.between("\x80", "\xff")
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        positions = np.flatnonzero(lower.data == lead_byte)[:, None] + np.arange(length)
        in_token[np.minimum(positions, len(in_token) - 1)] = False
    return lower.runs(in_token)


def _hash_terms(texts: Sequence[str]) -> list[list[int]]:
    """Tokenize each text and return its term hashes."""
    if not texts:
        return []
    terms = _tokenize(Texts.of(pa.array(texts, pa.string())))
    return [words.tolist() for words in np.split(terms.hashes(), terms.offsets[1:-1])]


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[start : start + len(phrase)] == phrase for start in range(len(words))
    )


@dataclass(frozen=True)
class _TemplateIndex:
    """Tokenized templates and an inverted index from fingerprint to template and position."""

    licenses: list[str]
    wordings: list[list[int]]
    required: list[list[list[int]]]
    window: int
    fingerprints: pd.Index
    posting_offsets: np.ndarray
    posting_wording: np.ndarray
    posting_place: np.ndarray

    @classmethod
    def of(
        cls,
        templates: Mapping[str, Sequence[str]],
        names: Mapping[str, Sequence[str]],
        min_coverage: float,
    ) -> "_TemplateIndex":
        entries = [
            (name, text) for name in sorted(templates) for text in templates[name]
        ]
        terms = _tokenize(
            Texts.of(pa.array([text for _, text in entries], pa.string()))
        )
        if not entries or terms.counts.min() < _GRAM_WORDS:
            raise ValueError(
                f"there must be templates, each of at least {_GRAM_WORDS} words"
            )
        if terms.counts.sum() > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates have more than {MAX_TEMPLATE_WORDS:,} words"
            )

        # A partial notice's longest matching run must span a window, or winnowing may miss it.
        min_matched = np.ceil(np.round(terms.counts * min_coverage, 9))
        run_length = np.ceil(min_matched / (terms.counts - min_matched + 1)).min()
        window = int(np.clip(run_length - _GRAM_WORDS + 1, 1, _MAX_WINDOW))
        template_words = np.split(terms.hashes(), terms.offsets[1:-1])
        phrases = {
            name: _hash_terms(names.get(name, name.split("-"))) for name in templates
        }
        required_phrases = [
            [
                phrase
                for phrase in phrases[name]
                if _contains_phrase(words.tolist(), phrase)
            ]
            for (name, _), words in zip(entries, template_words, strict=True)
        ]
        ngrams = [window_hashes(words, _GRAM_WORDS) for words in template_words]
        positions = [winnow(hashes, window) for hashes in ngrams]
        hashes = np.concatenate(
            [grams[idx] for grams, idx in zip(ngrams, positions, strict=True)]
        )
        template_ids = np.repeat(
            np.arange(len(entries)), [len(idx) for idx in positions]
        )
        order = np.argsort(hashes, kind="stable")
        fingerprints, posting_starts = np.unique(hashes[order], return_index=True)
        return cls(
            [name for name, _ in entries],
            [words.tolist() for words in template_words],
            required_phrases,
            window,
            pd.Index(fingerprints),
            np.append(posting_starts, len(order)),
            template_ids[order],
            np.concatenate(positions)[order],
        )

    def scan(
        self, column: pa.Array, min_coverage: float, band: int
    ) -> list[list[tuple]]:
        """Return the licence notices found in each text."""
        texts = Texts.of(column)
        terms = _tokenize(texts)
        hashes = terms.hashes()
        matches_by_row: dict[int, list[tuple[Alignment, int]]] = {}
        for row, template_id, diagonal in self._candidates(
            terms, hashes, min_coverage, band
        ):
            words = self.wordings[template_id]
            # A wider band would let an adjacent copy of a short notice mask this match.
            max_drift = min(band, len(words) // 2)
            low = max(diagonal - max_drift, terms.offsets[row])
            high = min(diagonal + len(words) + max_drift, terms.offsets[row + 1])
            region = hashes[low:high].tolist()
            if sum(map(set(region).__contains__, words)) / len(words) < min_coverage:
                continue
            match = align(words, region, diagonal - low, max_drift)
            span = region[match.first : match.last + 1]
            has_names = all(
                _contains_phrase(span, phrase) for phrase in self.required[template_id]
            )
            if has_names and match.matched / len(words) >= min_coverage:
                shifted = match._replace(first=match.first + low, last=match.last + low)
                matches_by_row.setdefault(row, []).append((shifted, template_id))

        notices: list[list[tuple]] = [[] for _ in range(len(column))]
        char_starts = (
            np.flatnonzero(texts.begins_character()) if matches_by_row else None
        )
        for row, matches in matches_by_row.items():
            for match, template_id in _remove_overlaps(matches):
                byte_offsets = (
                    texts.borders[row],
                    terms.starts[match.first],
                    terms.ends[match.last],
                )
                char_offsets = np.searchsorted(char_starts, byte_offsets)
                start, end = (char_offsets[1:] - char_offsets[0]).tolist()
                coverage = match.matched / len(self.wordings[template_id])
                notices[row].append((self.licenses[template_id], coverage, start, end))
        return notices

    def _candidates(
        self, terms: ByteSpans, hashes: np.ndarray, min_coverage: float, band: int
    ) -> Iterator[tuple[int, int, int]]:
        """Return each (row, template id, diagonal) with enough fingerprint hits within the band."""
        ngrams = window_hashes(hashes, _GRAM_WORDS)
        positions = winnow(ngrams, self.window)
        entries = self.fingerprints.get_indexer(ngrams[positions])
        positions = positions[entries >= 0]
        entries = entries[entries >= 0]
        hit_idx, offsets = enumerate_ranges(np.diff(self.posting_offsets)[entries])
        postings = self.posting_offsets[entries[hit_idx]] + offsets
        template_ids = self.posting_wording[postings]
        diagonals = positions[hit_idx] - self.posting_place[postings]
        rows = np.searchsorted(terms.offsets, positions[hit_idx], "right") - 1

        # An unmatched word can change the fingerprint of every window that overlaps it.
        min_hit_ratio = 1 - (1 - min_coverage) * (_GRAM_WORDS + self.window)
        min_hits = min_hit_ratio * np.bincount(self.posting_wording)[template_ids]
        keys = (template_ids << 40) + diagonals
        sorted_keys = np.sort(keys)
        hits_in_band = np.searchsorted(sorted_keys, keys + band, "right")
        hits_in_band -= np.searchsorted(sorted_keys, keys - band)
        candidates = np.column_stack([rows, template_ids, diagonals])[
            hits_in_band >= min_hits
        ]
        return map(tuple, np.unique(candidates, axis=0).tolist())


def _remove_overlaps(
    matches: list[tuple[Alignment, int]],
) -> list[tuple[Alignment, int]]:
    """Greedily select the best non-overlapping alignments and return them in text order."""
    covered: set[int] = set()
    selected = []
    for match, template_id in sorted(
        matches, key=lambda x: (-x[0].score, -x[0].matched, x[1])
    ):
        positions = range(match.first, match.last + 1)
        if covered.isdisjoint(positions):
            covered.update(positions)
            selected.append((match, template_id))
    return sorted(selected, key=lambda x: x[0].first)
