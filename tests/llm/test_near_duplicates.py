from dataclasses import replace
from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from starsift.common.settings import create_local_table
from starsift.llm import minhash, near_duplicates, queries
from starsift.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents,
    replace_words,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql


def build_shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(texts, threshold_pct):
    shingles, labels = [build_shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [(len(shingles[n]), label, label == n) for n, label in enumerate(labels)]


def generate_near_duplicates(seed, n_texts, edit_counts):
    """Generate near-duplicates by replacing a few words in randomly chosen earlier texts."""
    rng = Random(seed)
    texts = [random_text(seed, 150)]
    while len(texts) < n_texts:
        texts.append(
            replace_words(
                rng.choice(texts), *rng.sample(range(150), rng.choice(edit_counts))
            )
        )
    return texts


def collect_components(spark, texts, threshold):
    result_rows = collect_and_check_passthrough(
        find_near_duplicates(make_documents(spark, texts), threshold)
    )
    return [(row.n_shingles, row.component_id, row.kept) for row in result_rows]


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    distinct_words = [f"t{n}" for n in range(104)]
    long_text = random_text(1, 60_000)
    texts = [None, None, "", " \n", "one", "ONE ", "É", "é", "a b c d", "a b c d e"]
    texts += [
        "a " * 9,
        "a " * 7,
        *(" ".join(distinct_words[:size]) for size in (104, 89, 76)),
    ]
    texts += [long_text, replace_words(long_text, 7)]
    expected = brute_force_components(texts, 85)
    assert [label for _, label, _ in expected[12:]] == [12, 12, 14, 15, 15]
    assert collect_components(spark, texts, 0.85) == expected


def test_large_sparse_components_match_brute_force_with_small_chunks(
    spark, monkeypatch
):
    search_configs = [
        replace(config, chunk_nodes=8) for config in near_duplicates.EFFORTS
    ]
    monkeypatch.setattr(near_duplicates, "EFFORTS", search_configs)
    monkeypatch.setattr(near_duplicates, "CHEAP_COMPARISONS", 0)
    texts = (
        generate_near_duplicates(1, 200, [1, 2, 3])
        + generate_near_duplicates(2, 40, [0, 1])
        + [random_text(n, 40) for n in range(9)]
    )
    Random(3).shuffle(texts)
    assert collect_components(spark, texts, 0.85) == brute_force_components(texts, 85)


def test_skips_candidate_search_for_documents_sharing_only_boilerplate(
    spark, monkeypatch
):
    search_spy = Mock(wraps=near_duplicates.propose_partners)
    monkeypatch.setattr(near_duplicates, "propose_partners", search_spy)
    monkeypatch.setattr(near_duplicates, "CHEAP_COMPARISONS", 6)
    texts = [
        f"{random_text(0, 160)} {random_text(n, 35, stem=f'own{n}-')}"
        for n in range(200)
    ]
    assert collect_components(spark, texts, 0.85) == brute_force_components(texts, 85)
    search_spy.assert_not_called()

    texts += [replace_words(texts[7], 170), replace_words(texts[7], 3)]
    assert collect_components(spark, texts, 0.85) == brute_force_components(texts, 85)


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(
    spark, nothing_is_small
):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    records = [
        (4, text),
        (4, text),
        (None, text),
        (7, replace_words(text, 0)),
        (4, other_text),
    ]
    records += [
        (None, "alone"),
        (8, None),
        (9, None),
        *[(n, other_text) for n in range(10, 60)],
    ]
    docs = with_conflicting_columns(
        create_local_table(spark, records, "doc_id bigint, text string")
    )
    deduplicated = [
        (row.doc_id, row.text)
        for row in collect_and_check_passthrough(drop_near_duplicates(docs))
    ]
    assert len(deduplicated) == 5
    assert set(deduplicated) == {
        (4, text),
        (4, other_text),
        (8, None),
        (9, None),
        (None, "alone"),
    }


def test_empty_input_returns_no_components(spark):
    assert collect_components(spark, [], 0.8) == []


@pytest.mark.parametrize("edits", [0, 2, 10, 200])
def test_jaccard_estimates_are_unbiased_and_upper_bound_holds(edits):
    edit_positions = Random(edits).sample(range(200), edits)
    pairs = [
        (random_text(n, 200), replace_words(random_text(n, 200), *edit_positions))
        for n in range(60)
    ]
    shingles_by_side = [
        minhash.build_shingle_sets(pa.array(texts), 5)
        for texts in zip(*pairs, strict=True)
    ]
    left, right = (minhash.compute_signatures(sets, 36) for sets in shingles_by_side)
    exact_jaccard = [
        len(build_shingles(a) & build_shingles(b))
        / len(build_shingles(a) | build_shingles(b))
        for a, b in pairs
    ]
    errors = minhash.estimate_similarity(left ^ right) - exact_jaccard
    assert abs(errors.mean()) < (0.002 if edits == 200 else 0.012)
    assert np.abs(errors).max() < 0.12

    left, right = (
        np.array([minhash.compute_parity_sketch(shingles) for shingles in sets])
        for sets in shingles_by_side
    )
    combined_sizes = np.array(
        [len(a) + len(b) for a, b in zip(*shingles_by_side, strict=True)]
    )
    assert (
        minhash.similarity_upper_bound(left ^ right, combined_sizes) >= exact_jaccard
    ).all()


def test_query_matches_reference_sql(spark, corpus_folder):
    result = queries.near_duplicate_groups(spark, corpus_folder)
    assert (
        assert_matches_sql(result, queries.NEAR_DUPLICATE_GROUPS_SQL, corpus_folder) > 0
    )
