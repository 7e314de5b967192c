from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    isnotnull,
    octet_length,
    spark_partition_id,
)

from starsift.operators import index
from starsift.queries import searching
from tests.support import assert_matches_sql, make_review, create_clean_reviews, rows


def test_segment_size_limits_text_indexed_per_task(spark, analyzer, monkeypatch):
    text_fields = {"summary": "red", "review_text": "blue shoes!"}
    records = [make_review("A", f"U{n:03}", **text_fields) for n in range(400)]
    reviews_df = create_clean_reviews(
        spark, *records, {**records[0], "summary": "shoe"}
    ).coalesce(1)
    expected = rows(index.build_review_index(reviews_df, analyzer))

    # Each review is 20 bytes, so a segment holds 50 reviews.
    monkeypatch.setattr(index, "SEGMENT_BYTES", 1000, raising=False)
    postings_df = index.build_review_index(reviews_df, analyzer)
    postings_by_task = postings_df.withColumn("task", spark_partition_id()).groupBy(
        "task"
    )
    assert (
        max(
            count
            for _, count in rows(postings_by_task.agg(count_distinct("reviewer_id")))
        )
        <= 60
    )
    assert rows(postings_df) == expected


def test_saved_searches_read_all_index_segments(spark, awkward, monkeypatch):
    reviews_df = awkward.reviews.filter(isnotnull("summary"))
    text_bytes = reviews_df.agg(F.sum(octet_length("review_text"))).first()[0]
    monkeypatch.setattr(index, "SEGMENT_BYTES", text_bytes // 12, raising=False)
    result_df = searching.search_reviews_indexed(spark, awkward.folder)
    assert sum("review_index" in path for path in result_df.inputFiles()) >= 12
    assert (
        assert_matches_sql(
            result_df, searching.SEARCH_REVIEWS_INDEXED_SQL, awkward.folder
        )
        > 0
    )
