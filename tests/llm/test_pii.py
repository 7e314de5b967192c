"""All addresses, numbers and keys in these tests are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starsift.common.settings import create_local_table
from starsift.llm.boosting import BoostedTrees
from starsift.llm.pii import detect_pii, fit_span_model, redact
from starsift.llm.pii_examples import ANNOTATED_SCHEMA, generate_synthetic_annotations
from starsift.llm.queries import personal_data
from tests.llm.support import (
    assert_native,
    collect_and_check_passthrough,
    make_documents,
)
from tests.support import get_executed_plan, rows


def extract_digits(value):
    return [int(digit) for digit in re.sub(r"\D", "", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_annotations(spark))


def collect_redacted_texts(spark, model, texts):
    detected_df = detect_pii(make_documents(spark, texts), model)
    redacted_df = detected_df.withColumn("text", redact(col("text"), col("spans")))
    return [row.text for row in collect_and_check_passthrough(redacted_df)]


def test_strict_spans_match_reference_patterns(spark, model):
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "256",
        "0001",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
    ]
    fragments += ["😀", "é", "x", *".. --@_+%\n7"]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(500)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "4111111111111111@1.2.3.4"]
    result_rows = collect_and_check_passthrough(
        detect_pii(make_documents(spark, texts), model)
    )
    strict_spans = [
        [(s.kind, s.start, s.end) for s in row.spans if s.certain]
        for row in result_rows
    ]
    assert strict_spans == [find_strict_pii_spans(text) for text in texts]


def test_classifies_ambiguous_spans_by_context(spark, model):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    expected = {
        "😀 call 2025550143 today": "😀 call [PHONE] today",
        "order 2025550143 today": "order 2025550143 today",
        f'token = "{key}"': 'token = "[SECRET]"',
        f"see commit {key}": f"see commit {key}",
        "ann [at] example [dot] org, logo@2x.png": "[EMAIL], [EMAIL]",
        "SSN 078-05-1120 on 2021-03-14 at 10:15:30": "SSN [NATIONAL_ID] on 2021-03-14 at 10:15:30",
        "from 10.0.0.7 4111111111111111.": "from [IP] [CARD].",
        "4111111111111111@1.2.3.4 x": "[EMAIL] x",
        "": "",
        None: None,
    }
    assert collect_redacted_texts(spark, model, list(expected)) == list(
        expected.values()
    )


def test_held_out_precision_and_recall(spark, model):
    holdout_df = generate_synthetic_annotations(spark, 40, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    predictions = detect_pii(holdout_df, model).collect()
    ambiguous_rows = [
        row for row in predictions if not any(span.certain for span in row.spans)
    ]
    true_positives = sum(bool(row.spans and row.truth) for row in ambiguous_rows)
    assert true_positives / sum(bool(row.truth) for row in ambiguous_rows) > 0.95
    assert true_positives / sum(bool(row.spans) for row in ambiguous_rows) > 0.95


def test_handles_very_long_tokens_and_many_spans(spark, model):
    texts = [
        "7" * 200_000,
        "@" + "a" * 200_000,
        "a@" + "b." * 50_000 + "c",
        "é a@b.c" * 5000,
    ]
    assert collect_redacted_texts(spark, model, texts) == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL]" * 5000,
    ]


def test_untrained_model_detects_only_strict_spans(spark):
    untrained_model = fit_span_model(create_local_table(spark, [], ANNOTATED_SCHEMA))
    texts = ["a@b.c, call 2025550143"] * 2
    assert (
        collect_redacted_texts(spark, untrained_model, texts)
        == ["[EMAIL], call 2025550143"] * 2
    )
    assert collect_redacted_texts(spark, untrained_model, []) == []


def test_boosted_trees_learn_feature_interaction_and_match_sql_predictions(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (4000, 2))
    true_probs = np.where((features[:, 0] > 2) & (features[:, 1] < 5), 0.8, 0.1)
    labels = rng.random(len(true_probs)) < true_probs
    trees = BoostedTrees.fit(features[::2], labels[::2], rounds=4, depth=2)
    trees = trees.calibrated(features[1::2], labels[1::2])
    assert np.abs(trees.predict(features) - true_probs).mean() < 0.04

    features_df = create_local_table(spark, features[:50].tolist(), "a int, b int")
    sql_predictions = features_df.select(
        trees.probability([col("a"), col("b")])
    ).collect()
    assert [value for (value,) in sql_predictions] == pytest.approx(
        trees.predict(features[:50])
    )


def test_query_hashes_strict_spans_natively_without_shuffle(
    spark, corpus, corpus_folder
):
    def build_expected_row(doc_id, text):
        spans = find_strict_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in STRICT_PII_RULES]
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result = personal_data(spark, corpus_folder)
    assert_native(result)
    assert "Exchange" not in get_executed_plan(result)
    expected = [
        build_expected_row(*row) for row in rows(corpus("documents"), "doc_id", "text")
    ]
    assert rows(result.drop("spans")) == expected
