import pytest
from pyspark.sql.functions import asc, desc

from starsift.common.settings import create_local_table
from starsift.operators import audits
from starsift.plans.post_load import post_load
from starsift.schemas import REVIEW_INDEX, REVIEW_KEY
from tests.support import (
    create_clean_products,
    make_review,
    create_clean_reviews,
    rows,
    settings,
    measure_shuffle_bytes,
)

POSTINGS = [(word, asin, "U") for word in "abcd" for asin in ("A", "B", "C", None)]
DUPLICATE_POSTINGS = [("b", "A", "U")] * 2 + [("c", None, "U")] + [(None, "B", "U")] * 2


@pytest.mark.parametrize("layout", ["sorted", "sorted parts", "descending"])
def test_counts_duplicate_keys_regardless_of_layout(spark, monkeypatch, layout):
    monkeypatch.setattr(audits, "_BATCHES_PER_CHUNK", 2)
    postings_df = create_local_table(
        spark,
        POSTINGS + DUPLICATE_POSTINGS,
        "lexeme string, asin string, reviewer_id string",
    )
    sort_order = map(desc if layout == "descending" else asc, REVIEW_INDEX.key)
    postings_df = postings_df.repartition(
        3 if layout == "sorted parts" else 1
    ).sortWithinPartitions(*sort_order)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        summary_df = audits.summarize_sorted_keys(
            postings_df, REVIEW_INDEX.key, REVIEW_KEY
        )
    assert rows(summary_df) == [(21, 3, 3, False)]


def test_post_load_does_not_shuffle_postings(spark, warehouse, analyzer):
    text = " ".join(f"w{n}" for n in range(200))
    records = [
        make_review("A", f"U{n}", summary="", review_text=text) for n in range(500)
    ]
    warehouse.replace("reviews", create_clean_reviews(spark, *records))
    warehouse.replace(
        "products", create_clean_products(spark, {"asin": "A", "title": "Shoes"})
    )
    shuffle_bytes = measure_shuffle_bytes(spark, lambda: post_load(warehouse, analyzer))
    assert 0 < shuffle_bytes < 2 * warehouse.read(REVIEW_INDEX.name).count()
