"""Test model quality on held-out data and check for data leakage."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from starsift.learning import recommend
from starsift.learning.categories import predict_product_categories
from starsift.learning.recommend import recommend_products
from starsift.learning.results import TRAINING_CUTOFF
from starsift.learning.sentiment import predict_text_sentiment
from starsift.learning.themes import discover_topics
from starsift.learning.topic_tags import predict_topic_tags
from starsift.operators.topics import tag_topics
from starsift.sources.rules import parse_rules
from tests.support import (
    create_clean_products,
    make_review,
    create_clean_reviews,
    rows,
    settings,
    measure_shuffle_bytes,
)

BEFORE, AFTER = "12 31, 2022", "1 1, 2023"


class TestSentiment:
    def test_held_out_quality(self, sample):
        result = predict_text_sentiment(sample.reviews)
        labelled_pdf = result.rows.dropna().toPandas()
        num_positive = (labelled_pdf.sentiment == 1).sum()
        num_negative = (labelled_pdf.sentiment == 0).sum()
        rank_sum = labelled_pdf.score.rank()[labelled_pdf.sentiment == 1].sum()
        roc_auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
            num_positive * num_negative
        )

        assert roc_auc > 0.85
        assert result.quality["converged"]
        assert result.quality["roc_area"] == pytest.approx(roc_auc, abs=1e-3)
        assert (
            result.quality["accuracy"]
            == (labelled_pdf.predicted == labelled_pdf.sentiment).mean()
        )

    def test_scored_reviews_do_not_leak_into_training(self, spark):
        training_records = [
            make_review("A", f"U{n}", stars, review_text=text, review_time=BEFORE)
            for n, (stars, text) in enumerate([(5.0, "great"), (1.0, "awful")] * 5)
        ]
        scoring_records = [
            make_review("A", "later", 1.0, review_text="great", review_time=AFTER),
            make_review("A", "undated", 5.0, summary="awful"),
            make_review("A", "unrated", None, review_time=BEFORE),
        ]
        scored_df = predict_text_sentiment(
            create_clean_reviews(spark, *training_records, *scoring_records * 20)
        ).rows.distinct()
        assert rows(scored_df, "reviewer_id", "sentiment", "score") == [
            ("later", 0, pytest.approx(1, abs=0.1)),
            ("undated", 1, pytest.approx(0, abs=0.1)),
            ("unrated", None, pytest.approx(0.5)),
        ]

    @pytest.mark.parametrize(("stars", "score"), [(None, 0.5), (1.0, 0.0), (5.0, 1.0)])
    def test_single_class_or_empty_training_set(self, spark, stars, score):
        reviews_df = create_clean_reviews(
            spark,
            make_review("A", "U", stars, review_time=BEFORE),
            make_review("B", "U"),
        )
        assert rows(
            predict_text_sentiment(reviews_df).rows.where("asin = 'B'"), "score"
        ) == [(score,)]


class TestCategories:
    def test_held_out_quality(self, sample, analyzer):
        result = predict_product_categories(sample.products, analyzer)
        predictions = result.rows.collect()
        is_correct = [row.predicted in row.known for row in predictions if row.known]

        assert len(predictions) == sample.products.select("asin").distinct().count()
        assert all(0 < row.confidence <= 1 for row in predictions)
        assert result.quality["accuracy"] == pytest.approx(
            sum(is_correct) / len(is_correct)
        )
        assert result.quality["accuracy"] > max(
            0.7, result.quality["baseline_accuracy"]
        )

    def test_product_labels_do_not_leak_into_own_prediction(
        self, awkward, analyzer, nothing_is_small
    ):
        updated_categories = when(col("asin") == "HOT", lit([["Other"]])).otherwise(
            col("categories")
        )
        before, after = (
            predict_product_categories(products_df, analyzer)
            .rows.where("asin = 'HOT'")
            .first()
            for products_df in (
                awkward.products,
                awkward.products.withColumn("categories", updated_categories),
            )
        )
        assert before.known != after.known
        assert (after.predicted, after.confidence) == pytest.approx(before[2:])

    def test_sole_labelled_product_has_null_prediction(self, spark, analyzer):
        products_df = create_clean_products(
            spark, {"asin": "A", "categories": [["Yard"]]}, {"asin": "B"}
        )
        predictions = rows(predict_product_categories(products_df, analyzer).rows)
        assert predictions == [("A", ["Yard"], None, None), ("B", [], "Yard", 1.0)]


class TestRecommendations:
    def check_lists(self, reviews_df):
        seen_items = defaultdict(set)
        train_likes = defaultdict(set)
        test_likes = defaultdict(set)
        for row in reviews_df.dropna(subset="review_date").collect():
            if row.review_date < TRAINING_CUTOFF:
                seen_items[row.reviewer_id].add(row.asin)
            if row.sentiment:
                likes = train_likes if row.review_date < TRAINING_CUTOFF else test_likes
                likes[row.reviewer_id].add(row.asin)
        candidate_items = set().union(*train_likes.values())

        result = recommend_products(reviews_df)
        recommendations = defaultdict(list)
        for reviewer_id, *entry in rows(result.rows):
            recommendations[reviewer_id].append(entry)
        assert recommendations.keys() <= train_likes.keys()
        hits = 0
        for reviewer_id in train_likes:
            eligible_items = candidate_items - seen_items[reviewer_id]
            ranks, asins, scores = (
                [entry[n] for entry in recommendations[reviewer_id]] for n in range(3)
            )
            assert ranks == list(range(1, min(10, len(eligible_items)) + 1))
            assert len(set(asins) & eligible_items) == len(asins)
            assert scores == sorted(scores, reverse=True)
            hits += not test_likes[reviewer_id].isdisjoint(asins)
        assert result.quality["hits"] == hits
        return result

    def test_matches_or_exceeds_popularity_baseline(self, sample):
        metrics = self.check_lists(sample.reviews).quality
        assert metrics["hits"] >= metrics["baseline_hits"] > 0

    def test_recommendations_are_complete_on_edge_case_data(
        self, awkward, nothing_is_small
    ):
        self.check_lists(awkward.reviews)

    def test_results_are_independent_of_history_partitioning(
        self, spark, awkward, monkeypatch
    ):
        expected = rows(recommend_products(awkward.reviews.coalesce(1)).rows)
        monkeypatch.setattr(recommend, "PIECE", 3)
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            assert (
                rows(recommend_products(awkward.reviews.repartition(5)).rows)
                == expected
            )

    def test_uses_lower_ranked_neighbours_when_top_items_are_seen(
        self, spark, monkeypatch
    ):
        baskets = [["hub", f"P{n:02}"] for n in range(30) for _ in range(20)]
        baskets += [[f"popular{n}"] for n in range(10) for _ in range(25)]
        records = [
            make_review(asin, f"U{n}", review_time=BEFORE)
            for n, basket in enumerate(baskets)
            for asin in basket
        ]
        records += [
            make_review(f"P{n:02}", "picky", 1.0, review_time=BEFORE) for n in range(18)
        ]
        reviews_df = create_clean_reviews(
            spark, *records, make_review("hub", "picky", review_time=BEFORE)
        )
        recommendations = rows(recommend_products(reviews_df).rows)
        recommended_asins = [
            asin
            for reviewer_id, _, asin, _ in recommendations
            if reviewer_id == "picky"
        ]
        assert recommended_asins == [f"P{n}" for n in range(18, 28)]
        monkeypatch.setattr(recommend, "GATHERED_HISTORY", 0)
        assert rows(recommend_products(reviews_df).rows) == recommendations

    def test_shuffle_size_grows_at_most_linearly_with_history_length(self, spark):
        def get_shuffle_bytes(history_length):
            rng = Random(6)
            records = [
                make_review(f"P{asin}", f"U{n}", review_time=f"1 1, {1000 + position}")
                for n in range(150)
                for position, asin in enumerate(rng.sample(range(300), history_length))
            ]
            reviews_df = create_clean_reviews(spark, *records)
            with settings(spark, {"spark.starsift.broadcastBytes": "20000"}):
                return measure_shuffle_bytes(
                    spark, lambda: recommend_products(reviews_df).rows
                )

        assert 0 < get_shuffle_bytes(160) <= 4.5 * get_shuffle_bytes(40)

    def test_neighbour_lookups_per_like_are_bounded_for_long_histories(
        self, spark, monkeypatch
    ):
        rng = Random(7)
        original_numbers = recommend._numbers
        lookup_counts = []
        records = [
            make_review(f"P{asin}", f"U{n}", review_time=f"1 1, {1900 + position}")
            for n in range(60)
            for position, asin in enumerate(rng.sample(range(300), 80))
        ]

        def numbers_spy(starts, first, last, name):
            numbered_df = original_numbers(starts, first, last, name)
            if name == "link":
                lookup_counts.append(numbered_df.count())
            return numbered_df

        monkeypatch.setattr(recommend, "_numbers", numbers_spy)
        monkeypatch.setattr(recommend, "GATHERED_HISTORY", 50, raising=False)
        assert (
            recommend_products(create_clean_reviews(spark, *records)).rows.count()
            == 600
        )
        assert 0 < sum(lookup_counts) <= 40 * len(records)

    def test_cooccurrence_outweighs_popularity(self, spark):
        baskets = [["tent", "tarp"]] * 30 + [["kettle"]] * 40 + [["tent"]]
        records = [
            make_review(asin, f"U{n}", review_time=BEFORE)
            for n, basket in enumerate(baskets)
            for asin in basket
        ]
        recommendations_df = recommend_products(
            create_clean_reviews(spark, *records)
        ).rows.where("reviewer_id = 'U70'")
        assert rows(recommendations_df, "place", "asin") == [(1, "tarp"), (2, "kettle")]


class TestTopics:
    THEMES = [
        ["courier", "parcel", "late", "tracking"],
        ["smell", "stench", "fumes", "airing"],
        ["tight", "size", "narrow", "width"],
    ]

    @pytest.fixture
    def reviews(self, spark):
        rng = Random(4)

        def generate_text():
            return ". ".join(
                " ".join(rng.sample(keywords, 3))
                for keywords in rng.sample(self.THEMES, 2)
            )

        texts = [generate_text() for _ in range(300)] + [None, "", "the"]
        records = [
            make_review("A", f"U{n}", review_text=text) for n, text in enumerate(texts)
        ]
        return create_clean_reviews(spark, *records)

    def test_discovers_synthetic_topics_and_proposes_valid_rules(
        self, spark, reviews, analyzer
    ):
        topics = discover_topics(reviews, analyzer, themes=3).collect()
        assert sorted(sorted(row.keywords) for row in topics) == sorted(
            map(sorted, self.THEMES)
        )
        assert parse_rules(spark, topics[0].rules_json) == {
            r.topic: r.keywords for r in topics
        }
        assert sum(row.reviews for row in topics) == 600

    def test_discovers_topic_with_rare_and_short_words(self, spark, analyzer):
        rng = Random(5)
        common_words = [f"word{n}" for n in range(1200)]
        texts = [
            " ".join(rng.sample(common_words, len(common_words))) for _ in range(60)
        ]
        texts += [
            " ".join(rng.sample(["box", "dented", "crushed", "tv"], 4))
            for _ in range(40)
        ]
        reviews_df = create_clean_reviews(
            spark, *[make_review("A", "U", review_text=text) for text in texts]
        )
        (topic,) = discover_topics(reviews_df, analyzer, themes=1).collect()
        assert sorted(topic.keywords) == [" tv ", "box", "crushed", "dented"]

    @pytest.mark.parametrize("texts", [[], [None, "the"], ["lonely"]])
    def test_texts_without_word_pairs_produce_no_topics(self, spark, analyzer, texts):
        reviews_df = create_clean_reviews(
            spark, *[make_review("A", "U", review_text=text) for text in texts]
        )
        assert discover_topics(reviews_df, analyzer).count() == 0

    def test_tagger_generalizes_from_single_seed_keyword(self, reviews, analyzer):
        rules = {"delivery": ["courier"], "gifts": []}
        result = predict_topic_tags(reviews, rules, analyzer)
        all_tags_df = tag_topics(reviews, {"delivery": self.THEMES[0]})
        missed_tags_df = all_tags_df.subtract(tag_topics(reviews, rules))

        assert (
            rows(result.rows, "asin", "reviewer_id", "topic")
            == rows(missed_tags_df)
            != []
        )
        assert result.quality["recall"] == 1

    def test_predicts_held_out_keyword_tags_from_context_words(self, sample, analyzer):
        metrics = predict_topic_tags(sample.reviews, sample.rules, analyzer).quality
        assert metrics["recall"] > 0.6
        assert metrics["agreement"] > 0.7
