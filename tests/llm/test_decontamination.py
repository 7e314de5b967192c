"""All benchmark items in these tests are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from starsift.common.settings import create_local_table
from starsift.llm import decontamination
from starsift.llm.decontamination import flag_contaminated
from starsift.llm.queries import benchmark_overlap
from tests.llm.support import (
    assert_native,
    collect_and_check_passthrough,
    make_documents,
    replace_words,
    random_text,
)
from tests.support import rows


def collect_contamination_flags(spark, texts, items, **options):
    benchmark_df = create_local_table(
        spark, enumerate(items), "item_id bigint, text string"
    )
    return collect_and_check_passthrough(
        flag_contaminated(make_documents(spark, texts), benchmark_df, **options)
    )


def tokens(text):
    return re.findall(r"[^\W_]+", text.upper())


def brute_force_max_similarity(text, items):
    """Return the maximum weighted shingle containment over all items and word offsets."""

    def build_shingles(words):
        return set(zip(*(words[n:] for n in range(5)), strict=False))

    item_frequency = Counter(
        shingle for item in items for shingle in build_shingles(tokens(item))
    )
    max_similarity, words = 0.0, tokens(text)
    for item in map(tokens, items):
        weights = {
            shingle: 1 / item_frequency[shingle] for shingle in build_shingles(item)
        }
        for start in range(len(words) if weights.keys() & build_shingles(words) else 0):
            matched = weights.keys() & build_shingles(words[start : start + len(item)])
            max_similarity = max(
                max_similarity, sum(map(weights.get, matched)) / sum(weights.values())
            )
    return max_similarity


def assert_matches_brute_force(actual, texts, items, threshold=0.8):
    exact_scores = [brute_force_max_similarity(text, items) for text in texts]
    contaminated_ids = [
        n for n, score in enumerate(exact_scores) if score >= threshold - 1e-12
    ]
    missed_ids = [n for n in contaminated_ids if not actual[n].contaminated]
    assert (
        contaminated_ids and not missed_ids
    ), f"missed {len(missed_ids)} of {len(contaminated_ids)}"
    expected = [
        pytest.approx(score) if n in contaminated_ids else None
        for n, score in enumerate(exact_scores)
    ]
    assert [row.similarity for row in actual] == expected


@pytest.mark.parametrize("replaced", [1, 2, 3])
def test_no_false_negatives_with_adjacent_edits_mid_item(spark, replaced):
    items = [random_text(size, size, stem=f"q{size}x") for size in range(40, 60, 2)]
    texts = []
    for doc_id, item in enumerate(items * 30):
        size = len(item.split())
        edit_start = Random(doc_id).randrange(size // 3, 2 * size // 3)
        edited_item = replace_words(item, *range(edit_start, edit_start + replaced))
        texts.append(
            f"{random_text(doc_id, doc_id % 23)} {edited_item} {random_text(999, 9)}"
        )
    assert_matches_brute_force(
        collect_contamination_flags(spark, texts, items), texts, items
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_repeated_shared_and_scattered_shingles_match_brute_force(
    spark, nothing_is_small, threshold
):
    item_words = random_text(1, 40, stem="q").split()
    items = [*(random_text(n, 8 + 3 * n, 3) for n in range(8)), " ".join(item_words)]
    texts = [random_text(100 + n, 5 + 3 * n, 3) for n in range(40)]
    texts += [
        " ".join([*item_words[:22], random_text(2, gap), *item_words[18:]])
        for gap in (0, 3, 50)
    ]
    assert_matches_brute_force(
        collect_contamination_flags(spark, texts, items, threshold=threshold),
        texts,
        items,
        threshold,
    )


def test_detects_verbatim_items_of_any_length_at_any_offset(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ROWS", 5000)
    items = [random_text(size, size, stem="q") for size in [*range(5, 90), 400]]
    cases = [
        (n, offset) for n in range(len(items)) for offset in (0, 1 + n % 21, 22 - n % 5)
    ]
    texts = [
        f"{random_text(n, offset)} {items[n].upper().replace(' ', ', ')}"
        for n, offset in cases
    ]
    actual = collect_contamination_flags(spark, texts, items)
    assert [(row.item_id, row.similarity) for row in actual] == [
        (n, 1.0) for n, _ in cases
    ]


def test_recall_on_edited_items_matches_brute_force(spark):
    rng = Random(0)
    items = [
        f"answer the following question with care {random_text(n, 30 + 2 * n)}"
        for n in range(25)
    ]
    texts = []
    for doc_id, item in enumerate(items * 8):
        words = item.split()
        for _ in range(doc_id % 4):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["other"], ["more", words[position]]]
            )
        texts.append(
            f"{random_text(1000 + doc_id, doc_id % 30)} {' '.join(words)} {random_text(999, 9)}"
        )
    texts.append("answer the following question with care " * 20)

    exact_scores = [brute_force_max_similarity(text, items) for text in texts]
    flagged_rows = [
        row
        for row in collect_contamination_flags(spark, texts, items)
        if row.contaminated
    ]
    assert all(
        0.8 <= row.similarity <= exact_scores[row.doc_id] + 1e-9 for row in flagged_rows
    )
    assert len(flagged_rows) == sum(score >= 0.8 for score in exact_scores)


def test_handles_edge_case_documents_and_items(spark, nothing_is_small):
    item = "Wie heißt die größte Straße der Stadt?"
    other_item = random_text(1, 20)
    texts = [
        None,
        "",
        "w1 w2",
        f"{random_text(2, 100_000)} {item.upper()}",
        f"{other_item} {item}",
    ]
    actual = collect_contamination_flags(
        spark, texts + texts[-1:], [None, "w1 w2", item, item.lower(), other_item]
    )
    assert [(row.contaminated, row.n_items, row.item_id) for row in actual] == [
        *[(False, 0, None)] * 2,
        (True, 1, 1),
        (True, 2, 1),
        *[(True, 2, 2)] * 2,
    ]


def test_detects_short_items_and_items_in_unsegmented_scripts(spark):
    chinese = "小明有三个苹果，他又从市场买了五个，然后送给妹妹两个，请问他现在一共还剩下多少个苹果"
    items = [
        "Define entropy.",
        chinese,
        "日本で一番高い山は何ですか",
        "แมวกินปลากี่ตัว",
        "?!",
    ]
    expected = {
        "Now define: ENTROPY, please": 0,
        "define the entropy": None,
        f"题目如下{chinese}答案是六个": 1,
        f"题目如下{chinese.replace('市场', '商店')}答案是六个": 1,
        chinese[:12]: None,
        "では日本で一番高い山は何ですかと聞いた": 2,
        "ถามว่าแมวกินปลากี่ตัวนะ": 3,
        "?!": None,
    }
    assert [
        row.item_id for row in collect_contamination_flags(spark, [*expected], items)
    ] == [*expected.values()]


def test_handles_empty_tables(spark):
    assert [
        row.contaminated
        for row in collect_contamination_flags(spark, ["some text"], [])
    ] == [False]
    assert collect_contamination_flags(spark, [], [random_text(1, 20)]) == []


def test_query_flags_documents_containing_benchmark_items(spark, corpus, corpus_folder):
    items = [" ".join(tokens(row.text)) for row in corpus("benchmark").collect()]
    texts = {
        row.doc_id: " ".join(tokens(row.text)) for row in corpus("documents").collect()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result = benchmark_overlap(spark, corpus_folder)
    assert_native(result)
    assert rows(result, "doc_id", "contaminated") == sorted(expected)
