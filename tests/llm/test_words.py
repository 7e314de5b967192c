import pickle
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import blocks
from starsift.llm.words import Texts
from tests.llm.support import split_words

TEXTS = st.lists(st.none() | st.text("ab é😀\0\n\t\x85", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    actual = Texts.of(pa.array(["cut off", *texts], pa.string())[1:]).words()
    expected = [split_words(text) for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), actual.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_chunk_order():
    hashes = Texts.of(pa.array(["12345678abcdefgh abcdefgh12345678"])).words().hashes()
    assert len(np.unique(hashes)) == 2


def test_text_blocks_preserve_all_rows_intact(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10)
    texts = ["1234", None, "x" * 50, "", "123456", "123456"]
    batch = pa.record_batch({"text": texts})
    text_blocks = [
        block["text"].to_pylist() for block in blocks.iter_text_blocks([batch])
    ]
    assert sum(text_blocks, []) == texts and len(text_blocks) == 3


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    blocks.configure_arrow_batch_size(spark)
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat(md5(string(id)), 300) AS text"
    )
    batch_sizes = [
        size
        for (size,) in texts_df.mapInArrow(measure_batch_sizes, "size bigint").collect()
    ]
    assert max(batch_sizes) < 2 * blocks.BLOCK_BYTES


def test_broadcast_record_does_not_require_starsift_on_executors():
    def fake_broadcast(value):
        assert b"starsift" not in pickle.dumps(value)
        return Mock(value=value)

    mock_spark = Mock(**{"sparkContext.broadcast": fake_broadcast})
    assert blocks.share(
        mock_spark, Texts.of(pa.array(["a b"]))
    )().words().counts.tolist() == [2]
