import numpy as np
import pytest

from starsift.common.settings import create_local_table
from starsift.learning import themes
from tests.support import rows


def collect_theme_factors(spark, monkeypatch, edges, seed_words, in_memory):
    monkeypatch.setattr(themes, "is_small", lambda df: in_memory)
    symmetric_edges = [
        *edges,
        *((other, word, affinity) for word, other, affinity in edges),
    ]
    edges_df = create_local_table(
        spark, symmetric_edges, "word string, other string, affinity double"
    )
    return rows(themes._factorise(edges_df, seed_words), "word", "theme", "weight")


def test_theme_propagates_to_distant_words_and_weights_converge(spark, monkeypatch):
    chain_edges = [(f"w{n}", f"w{n + 1}", 0.5) for n in range(9)]
    actual = collect_theme_factors(
        spark, monkeypatch, chain_edges, ["w0"], in_memory=True
    )
    matrix = (np.eye(10, k=1) + np.eye(10, k=-1)) / 2
    expected_weights = np.abs(
        np.linalg.eigh(matrix + np.diag((matrix**2).sum(axis=1)))[1][:, -1]
    )
    assert actual == [
        (f"w{n}", "w0", pytest.approx(expected_weights[n], abs=1e-4)) for n in range(10)
    ]


def test_distributed_factorization_matches_in_memory(spark, monkeypatch):
    edges = [
        ("a", "b", 0.5),
        ("b", "c", 0.4),
        ("a", "c", 0.3),
        ("c", "d", 0.05),
        ("d", "e", 0.9),
    ]
    expected = collect_theme_factors(
        spark, monkeypatch, edges, ["a", "e"], in_memory=True
    )
    actual = collect_theme_factors(
        spark, monkeypatch, edges, ["a", "e"], in_memory=False
    )
    assert actual == [(*row[:2], pytest.approx(row[2], abs=1e-8)) for row in expected]
    assert [theme for _, theme, _ in actual] == [*"aaaee"]


def test_oscillating_theme_assignments_converge(spark, monkeypatch):
    actual = collect_theme_factors(
        spark, monkeypatch, [("a", "b", 0.55)], ["a", "b"], in_memory=True
    )
    assert sorted(row[1:] for row in actual) == [("a", 1.0), ("b", 1.0)]


def test_distributed_oscillation_handling_matches_in_memory(spark, monkeypatch):
    monkeypatch.setattr(themes, "_FREE_SWAPS", 1)
    monkeypatch.setattr(themes, "_MAX_STEPS", 10)
    edges = [("a", "b", 0.985)]
    expected = collect_theme_factors(
        spark, monkeypatch, edges, ["a", "b"], in_memory=True
    )
    assert (
        collect_theme_factors(spark, monkeypatch, edges, ["a", "b"], in_memory=False)
        == expected
    )
