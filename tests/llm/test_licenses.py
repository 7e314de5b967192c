import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.license_templates import LICENSE_TEMPLATES
from starsift.llm.licenses import align, scan_licenses, winnow
from starsift.llm.queries import license_notices
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents,
    replace_words,
    random_text,
)
from tests.support import get_executed_plan, rows

MIT_TEXT = LICENSE_TEMPLATES["MIT"][-1]
WORDS = st.lists(st.integers(0, 3), max_size=12)


def collect_license_notices(spark, texts, **options):
    scanned_rows = collect_and_check_passthrough(
        scan_licenses(make_documents(spark, texts), **options)
    )
    return [
        [(*notice[:2], row.text[notice.start : notice.end]) for notice in row.licenses]
        for row in scanned_rows
    ]


@settings(deadline=None)
@given(WORDS, st.integers(1, 4))
def test_winnowing_selects_rightmost_minimum_per_window(hashes, window_size):
    windows = [
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    ]
    expected = {
        min(window, key=lambda index: (hashes[index], -index)) for window in windows
    }
    assert winnow(np.array(hashes, np.uint64), window_size).tolist() == sorted(expected)


@settings(deadline=None)
@given(WORDS, WORDS)
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal = scores[i, j] + (1 if template[i] == text[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert align(template, text, 0, 12).score == scores.max()


def test_each_template_matches_its_license(spark):
    templates = [
        (license_id, text)
        for license_id, texts in LICENSE_TEMPLATES.items()
        for text in texts
    ]
    actual = collect_license_notices(
        spark,
        [f"{random_text(n, n)} {text} w1" for n, (_, text) in enumerate(templates)],
    )
    assert [[notice[:2] for notice in notices] for notices in actual] == [
        [(license_id, 1.0)] for license_id, _ in templates
    ]


def test_spans_use_code_point_offsets_and_ignore_case_and_punctuation(spark):
    text = "😀 é “RELEASED\nunder the MIT-License” and … Tous droits réservés."
    assert collect_license_notices(spark, [text]) == [
        [
            ("MIT", 1.0, "RELEASED\nunder the MIT-License"),
            ("LicenseRef-All-Rights-Reserved", 1.0, "Tous droits réservés"),
        ]
    ]


def test_edits_reduce_coverage_until_notice_no_longer_matches(spark):
    extended_text = MIT_TEXT.replace(
        "free of charge,", "free of any charge whatsoever,"
    )
    actual = collect_license_notices(
        spark,
        [extended_text, replace_words(MIT_TEXT, 9, 40), MIT_TEXT[: len(MIT_TEXT) // 2]],
    )
    assert actual[0] == [("MIT", 1.0, extended_text[:-1])]
    assert actual[1][0][:2] == ("MIT", pytest.approx(1 - 2 / 88, abs=0.002))
    assert actual[2] == []


def test_reports_partial_notices_with_coverage(spark):
    expected = {
        "Licensed under the Apache License 2.0": ("Apache-2.0", 7 / 8),
        "Distributed under the MIT License": ("MIT", 4 / 5),
        "Released under an ISC License": ("ISC", 4 / 5),
        MIT_TEXT.partition(" The above")[0]: ("MIT", 67 / 87),
        "Offered under the GNU Lesser General Public License, version 3": (
            "LGPL-3.0",
            9 / 10,
        ),
        "Shared under CC BY-NC-SA 4.0": ("CC-BY-NC-SA-4.0", 7 / 8),
    }
    actual = collect_license_notices(
        spark, [f"{random_text(1, 9)} {text} {random_text(2, 9)}" for text in expected]
    )
    assert [[notice[:2] for notice in notices] for notices in actual] == [
        [e] for e in expected.values()
    ]


def test_match_requires_license_name_and_version(spark):
    non_matching_texts = [
        "Licensed under the Artistic License",
        "Licensed under the Apache License, Version 1.1",
        "Licensed under the BSD 4-Clause License",
        "Licensed under the GNU Lesser General Public License, version 2",
        "Licensed under CC BY 3.0",
        "todos los derechos humanos",
    ]
    assert collect_license_notices(spark, non_matching_texts) == [[]] * len(
        non_matching_texts
    )
    custom_templates = {"Zlib": ["Licensed under the zlib License"]}
    actual = collect_license_notices(
        spark,
        ["Offered under the zlib License", non_matching_texts[0]],
        templates=custom_templates,
    )
    assert actual == [[("Zlib", 0.8, "under the zlib License")], []]


def test_handles_edge_case_texts(spark):
    long_text = f"{random_text(1, 300_000)} Licensed under CC BY-NC 4.0"
    texts = [
        None,
        "",
        "All",
        "rights reserved",
        long_text,
        long_text,
        "All rights reserved. " * 500,
    ]
    assert [len(notices) for notices in collect_license_notices(spark, texts)] == [
        0,
        0,
        0,
        0,
        1,
        1,
        500,
    ]
    assert collect_license_notices(spark, []) == []
    with pytest.raises(ValueError, match="at least 2 words"):
        collect_license_notices(spark, texts, templates={"short": ["MIT"]})


def test_query_detects_notices_without_shuffle(spark, corpus, corpus_folder):
    result = license_notices(spark, corpus_folder)
    assert "Exchange" not in get_executed_plan(result)
    expected_df = corpus("documents").filter(
        "contains(lower(text), 'apache license, version 2.0')"
    )
    actual_df = result.filter("contains(spans, 'Apache-2.0')")
    assert rows(actual_df, "doc_id") == rows(expected_df, "doc_id") != []
