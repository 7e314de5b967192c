from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from starsift.common.settings import create_local_table
from starsift.llm.label_model import LabelModel
from starsift.llm.quality_rules import default_rules, score_quality
from starsift.llm.queries import quality_verdicts
from starsift.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import collect_and_check_passthrough, make_documents, split_words
from tests.support import rows

TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a b c ", "É", "😀", "#", "<", "\n", "\r", " ", "\x85"]
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_statistics_match_reference_counts(texts):
    stats = compute_text_statistics(pa.array(texts, pa.string()))
    columns = [stats[name].tolist() for name in STATISTICS[:5]]
    assert list(zip(*columns, strict=True)) == [
        reference_quality_counts(text) for text in texts
    ]


def test_label_model_recovers_accuracies_without_labels_and_overrides_majority_vote(
    spark,
):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.8, 0.6, 0.6])
    true_labels = np.where(rng.random((8000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((8000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.fit(
        create_local_table(spark, zip(votes.tolist()), "votes array<int>"), 5
    )

    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.03)
    posterior = model.probability(lit([1, 0, 0, -1, -1]))
    assert spark.range(1).select(posterior).first()[0] > 0.9


def test_handles_edge_case_rows(spark):
    sentence = "The quick brown fox jumps over the lazy dog, and then it naps in the warm garden."
    docs = make_documents(spark, [None, "", sentence, "$$$ " * 200_000]).withColumn(
        "quality", lit(7)
    )
    scored_df, accuracies = score_quality(docs.union(docs))
    actual = [
        (row.n_words, round(row.quality))
        for row in collect_and_check_passthrough(scored_df)
    ]
    assert actual[::2] == actual[1::2] == [(0, 0), (0, 0), (17, 1), (200_000, 0)]
    assert accuracies.keys() == default_rules().keys()
    assert score_quality(docs.limit(0))[0].collect() == []


def test_query_matches_reference_counts_and_labels(spark, corpus, corpus_folder):
    result = quality_verdicts(spark, corpus_folder).withColumnRenamed(
        "quality", "posterior"
    )
    texts = rows(corpus("documents"), "doc_id", "text")
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in texts]
    assert rows(result, "doc_id", *STATISTICS[:5]) == expected
    assert result.filter("base_failed AND kept").isEmpty()
    assert result.filter("n_repeat_words > 0.9 * n_words AND posterior > 0.5").isEmpty()

    labeled_df = result.filter("NOT base_failed").join(corpus("labels"), "doc_id")
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05
