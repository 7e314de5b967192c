import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit

from starsift.common import filesystem, scratch
from starsift.common.settings import create_local_table
from starsift.llm import kneser_ney, passes, slices
from starsift.llm.perplexity_filter import classify_by_perplexity
from starsift.llm.queries import perplexity_verdicts
from tests.llm.support import (
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows, settings


class ReferenceKneserNey:
    """Recursive reference Kneser-Ney model over word tuples, with None as the boundary token."""

    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        highest_order_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        self.raw = Counter()
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram, count in highest_order_counts.items():
            for start in range(order):
                self.raw[ngram[start:]] += count
        ngram_counts = highest_order_counts
        for ngram_order in range(order, 0, -1):
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[ngram_order] = self.estimate_discounts(
                Counter(ngram_counts.values())
            )
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    @staticmethod
    def estimate_discounts(count_of_counts):
        if all(count_of_counts[k] for k in (1, 2, 3)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = {
                k: k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            }
            if all(0 < discount < k for k, discount in discounts.items()):
                return discounts
        return {1: 0.5, 2: 1.0, 3: 1.5}

    def grams(self, text):
        tokens = (
            [None] * (self.order - 1) + split_words(text) + [None] * (self.order - 1)
        )
        return list(zip(*(tokens[n:] for n in range(self.order)), strict=False))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers[ngram[:-1]]
        total = sum(counts.values())
        discounted_probs = {
            word: (count - self.discounts[len(ngram)][min(count, 3)]) / total
            for word, count in counts.items()
            if len(ngram) == 1 or self.raw[(*ngram[:-1], word)] >= self.min_count
        }
        return discounted_probs.get(ngram[-1], 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(ngram[1:])

    def log_perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return -sum(log_probs) / len(log_probs)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey([random_text(n, 60, 40) for n in range(20)], 3, 2)
    vocabulary = [*model.followers[()], "unknown"]
    for context in [("w1", "w1"), (None, None), ("unknown", "w2")]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "min_count", "parts"), [(1, 1, 1), (2, 3, 1), (3, 2, 3), (4, 1, 1)]
)
def test_sharded_scores_match_reference_model(
    spark, monkeypatch, order, min_count, parts
):
    monkeypatch.setattr(passes, "is_small", lambda source: False)
    monkeypatch.setattr(passes, "PASSES", parts)
    monkeypatch.setattr(kneser_ney, "HOT_NGRAMS", 20)
    monkeypatch.setattr(kneser_ney, "MAX_FILTER_WORDS", 64)
    training_texts = {
        "en": [random_text(n, 60, 300) for n in range(30)],
        None: ["w1 w2", "w1", "w1"],
    }
    texts = [
        random_text(99, 80, 400),
        training_texts["en"][0],
        "w1",
        "never seen",
        "w1 " * 50,
    ]
    training_records = [
        (lang, text)
        for lang, lang_texts in training_texts.items()
        for text in [*lang_texts, None, " "]
    ]
    model = kneser_ney.train_language_model(
        create_local_table(spark, training_records, "lang string, text string"),
        order,
        min_count,
    )

    cases = [(lang, text) for lang in training_texts for text in texts]
    reference_models = {
        lang: ReferenceKneserNey(lang_texts, order, min_count)
        for lang, lang_texts in training_texts.items()
    }
    expected = [
        pytest.approx(reference_models[lang].log_perplexity(text), abs=1e-5)
        for lang, text in cases
    ]
    cases += [("en", None), ("en", "\n"), ("unknown", "w1")]
    records = [(n, *case) for n, case in enumerate(cases)]
    df = create_local_table(spark, records, "key int, lang string, text string")
    scores = rows(kneser_ney.with_log_perplexity(df, model), "key", "log_perplexity")
    assert [score for _, score in scores] == [*expected, None, None, None]


def test_default_model_includes_singleton_ngrams(spark):
    texts = [random_text(n, 60, 300) for n in range(5)]
    records = [(n, "en", text) for n, text in enumerate(texts)]
    df = create_local_table(spark, records, "key int, lang string, text string")
    scored_df = kneser_ney.with_log_perplexity(df, kneser_ney.train_language_model(df))
    expected = [*map(ReferenceKneserNey(texts, 3, 1).log_perplexity, texts)]
    actual = [score for _, score in rows(scored_df, "key", "log_perplexity")]
    assert actual == pytest.approx(expected, abs=1e-5)


def test_peak_training_storage_is_under_twice_model_size(spark, monkeypatch, tmp_path):
    def get_stored_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    def measure_and_remove(spark, folder):
        sizes.append(get_stored_bytes())
        original_remove(spark, folder)

    sizes, original_remove = [], filesystem.remove
    monkeypatch.setattr(filesystem, "remove", measure_and_remove)
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: str(tmp_path))
    monkeypatch.setattr(passes, "is_small", lambda source: False)
    texts = [random_text(n, 1000, 3000) for n in range(100)]
    df = create_local_table(
        spark, [("en", text) for text in texts], "lang string, text string"
    )
    model = kneser_ney.train_language_model(df)
    assert model.ngrams.filter("order > 0").count() == len(
        ReferenceKneserNey(texts, 3, 1).raw
    )
    assert max(sizes) < 2 * get_stored_bytes()


def test_shuffles_far_fewer_records_than_input_words(spark):
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    shuffle_counter = (
        executor_sources.head().metricRegistry().counter("shuffleRecordsWritten")
    )
    records = [(n, "en", random_text(n, 10_000, 1000)) for n in range(40)]
    df = create_local_table(spark, records, "key int, lang string, text string")
    initial_count = shuffle_counter.getCount()
    scored_df = kneser_ney.with_log_perplexity(df, kneser_ney.train_language_model(df))
    assert [row.log_perplexity > 0 for row in scored_df.collect()] == [True] * 40
    assert shuffle_counter.getCount() - initial_count < 40 * 10_000 / 10


def test_scores_are_independent_of_batch_size(spark, monkeypatch):
    texts = [random_text(n, 60, 300) for n in range(20)]
    records = [(n, "en", text) for n, text in enumerate(texts)]
    df = create_local_table(spark, records, "key int, lang string, text string")
    monkeypatch.setattr(kneser_ney, "SLICE_BYTES", 500)
    monkeypatch.setattr(slices, "GATHERED_RECORDS", 5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        scored_df = kneser_ney.with_log_perplexity(
            df, kneser_ney.train_language_model(df)
        )
        actual = [score for _, score in rows(scored_df, "key", "log_perplexity")]
    expected = [*map(ReferenceKneserNey(texts, 3, 1).log_perplexity, texts)]
    assert actual == pytest.approx(expected, abs=1e-5)


def test_small_model_scores_every_row_of_large_table(spark, monkeypatch):
    texts = [random_text(n, 60, 300) for n in range(3)]
    records = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2])]
    df = create_local_table(spark, records, "key int, text string").withColumn(
        "lang", lit("en")
    )
    model = kneser_ney.train_language_model(df.distinct())
    monkeypatch.setattr(passes, "is_small", lambda source: False)
    actual = [
        row.log_perplexity
        for row in kneser_ney.with_log_perplexity(df, model).collect()
    ]
    reference_model = ReferenceKneserNey(texts, 3, 1)
    expected = sorted(reference_model.log_perplexity(text) for _, text in records)
    assert sorted(actual) == pytest.approx(expected, abs=1e-5)


def test_scoring_large_table_runs_few_spark_jobs(spark, monkeypatch):
    records = [(n, "en", random_text(n, 60, 300)) for n in range(3)]
    df = create_local_table(spark, records, "key int, lang string, text string")
    model = kneser_ney.train_language_model(df)
    monkeypatch.setattr(passes, "is_small", lambda source: False)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    assert len(kneser_ney.with_log_perplexity(df, model).collect()) == len(records)
    # The job count matters because Spark retains each job's plan and task metadata in memory.
    assert scheduler.numTotalJobs() - initial_job_count < 40


def test_applies_per_language_thresholds(spark, nothing_is_small):
    trusted = [("plain", random_text(n, 100, 20)) for n in range(80)]
    trusted += [("rich", random_text(n, 100, 5000)) for n in range(80)]
    expected = [
        ("plain", random_text(1000, 20_000, 20), True),
        ("plain", random_text(1001, 500, 5000), False),
        ("rich", random_text(1001, 500, 5000), True),
        ("rich", random_text(1002, 100, stem="junk"), False),
        ("rich", None, False),
        ("rich", " ", False),
        ("rare", random_text(1003, 100, 20), True),
        ("rare", random_text(1004, 100, stem="junk"), False),
        (None, "no model to judge by", False),
        (None, random_text(1005, 100, 20), True),
    ]
    records = [(n, *row[:2]) for n, row in enumerate(trusted + expected)]
    records += [records[-1], (None, "plain", "w1 w1 w2 w1")]
    docs = with_conflicting_columns(
        create_local_table(spark, records, "doc_id bigint, lang string, text string")
    )
    trusted_ids_df = create_local_table(
        spark, [[n] for n in [None, 0, *range(len(trusted))]], "doc_id bigint"
    )

    keep_flags = [
        row.kept
        for row in collect_and_check_passthrough(
            classify_by_perplexity(docs, trusted_ids_df)
        )
    ]
    assert sum(keep_flags[: len(trusted)]) >= len(trusted) - 2
    assert keep_flags[len(trusted) :] == [
        *(should_keep for *_, should_keep in expected),
        True,
        True,
    ]


def test_rejects_junk_when_no_language_has_enough_trusted_text(spark):
    trusted = [
        (lang, random_text(n, 100, 20, lang)) for lang in ("a", "b") for n in range(8)
    ]
    junk = [(lang, random_text(99, 100, stem="junk")) for lang in ("a", "b", None)]
    records = [(n, *row) for n, row in enumerate(trusted + junk)]
    docs = with_conflicting_columns(
        create_local_table(spark, records, "doc_id bigint, lang string, text string")
    )
    actual = collect_and_check_passthrough(
        classify_by_perplexity(docs, docs.filter(docs.doc_id < len(trusted)))
    )
    assert sum(row.kept for row in actual[: len(trusted)]) >= len(trusted) - 1
    assert [row.kept for row in actual[len(trusted) :]] == [False] * len(junk)


def test_empty_input_returns_no_rows(spark):
    docs = create_local_table(spark, [], "doc_id bigint, lang string, text string")
    assert classify_by_perplexity(docs, docs).collect() == []


def test_query_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, corpus, corpus_folder
):
    labeled_df = perplexity_verdicts(spark, corpus_folder).join(
        corpus("labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.35
