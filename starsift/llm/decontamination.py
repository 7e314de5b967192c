"""Detect documents contaminated with benchmark items, using only built-in Spark functions.

1. Fingerprint the word shingle at every offset of every document, and keep the positions of the
   shingles that also occur in a benchmark item.
2. Generate candidate pairs by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). An item's
   prefix contains enough of its highest-weight shingles that the rest cannot reach the threshold.
   A document is paired with an item if it contains any shingle in the item's prefix.
3. For each pair, slide an item-length window over the whole document and sum the weights of the
   item's shingles inside it.

This finds every match that reaches the threshold, verbatim or edited, regardless of case and
punctuation. The corpus is scanned; only the shingles that it shares with items are shuffled.
"""

from functools import reduce
from math import ceil, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.common.scratch import materialize, materialize_result
from starsift.common.skew import many_to_many_join, skew_join
from starsift.llm.rows import join_by_row_key, row_key

# The index is broadcast in chunks of about this many rows; each chunk requires one corpus scan.
MAX_INDEX_ROWS = 2_000_000

# Integer weights avoid floating-point drift in running sums. This scale is divisible by small counts.
_FULL_WEIGHT = lcm(*range(1, 29))

# Unicode blocks of scripts without spaces between words. Ranges match faster than script names.
_UNSPACED = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"  # Thai, Lao, Myanmar, Khmer
    r"\u1950-\u19DF\u1A20-\u1AAF\u1B00-\u1B7F\uA980-\uA9FF"  # Tai scripts, Balinese, Javanese
    r"\u3000-\uA4CF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"  # Chinese, Japanese, Yi
)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` matched, and the best match's ``item_id`` and ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Similarity is the largest fraction of
    an item's shingle weight found in any item-length window of the document. Each shingle is
    weighted by the inverse of the number of distinct item texts containing it, which down-weights
    boilerplate instructions shared by many items.

    Null and empty documents are never flagged, and items without words never match. An item shorter
    than ``shingle_words`` words forms a single shingle and flags every document containing it in
    full. Items with identical words are deduplicated, keeping the smallest id. Similarity ties are
    also broken by smallest id.
    """
    key = row_key("text")

    def find_contaminated() -> DataFrame:
        corpus = docs.select(key.alias("key"), _normalized_words().alias("words"))
        shingles = _build_weighted_shingles(
            _deduplicate_benchmark(benchmark, shingle_words)
        )
        shingle_matches = _find_shingle_matches(corpus, shingles)
        scored_pairs = _score_pairs(
            _candidates(shingle_matches, shingles, threshold), shingle_matches, shingles
        )
        sort_key = struct(-col("similarity"), isnull("item_id"), "item_id")
        return (
            scored_pairs.filter(col("similarity") >= threshold)
            .groupBy("key")
            .agg(
                count("item").alias("n_items"),
                min_by("item_id", sort_key).alias("item_id"),
                F.max("similarity").alias("similarity"),
            )
        )

    flagged = join_by_row_key(
        docs, key, materialize_result(docs.sparkSession, find_contaminated)
    )
    return flagged.withColumns(
        {"n_items": zeroifnull("n_items"), "contaminated": isnotnull("similarity")}
    )


def _normalized_words() -> Column:
    """Tokenize ``text`` into uppercase alphanumeric words; uppercasing also maps ß to SS.

    In scripts without spaces, each letter or digit is a separate word.
    """
    text = upper(coalesce("text", lit("")))
    word_pattern = r"[A-Z[\p{L}\p{N}&&[^" + _UNSPACED + r"]]]+|[\p{L}\p{N}]"
    return regexp_extract_all(text, lit(word_pattern), 0)


def _deduplicate_benchmark(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return distinct non-empty texts with a surrogate ``item`` key and shingle ``width`` in words."""
    num_words = size("words")
    unique_texts = benchmark.groupBy(_normalized_words().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    width = least(num_words, lit(shingle_words))
    item_columns = {"item": monotonically_increasing_id(), "width": width}
    return materialize(unique_texts.filter(num_words > 0).withColumns(item_columns))


def _explode_shingle_starts(texts: DataFrame) -> DataFrame:
    """Explode to one row per 1-based ``start`` position of ``width`` consecutive ``words``."""
    last_start = size("words") - col("width") + 1
    return texts.withColumn(
        "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )


def _shingle() -> Column:
    return array_join(F.slice("words", col("start"), col("width")), " ")


def _build_weighted_shingles(items: DataFrame) -> DataFrame:
    """Return each item's distinct shingles with their ``weight`` and the item's ``total`` weight.

    ``rest`` is the inclusive suffix sum of weights, with shingles in descending weight order.
    ``span`` is the number of shingle start positions in an item-length window.
    """
    span = (size("words") - col("width") + 1).alias("span")
    columns = ["item", "item_id", "width", span, _shingle().alias("shingle")]
    shingles = materialize(_explode_shingle_starts(items).select(columns).distinct())
    shared_counts = materialize(shingles.groupBy("shingle").count().filter("count > 1"))
    weight = F.ceil(_FULL_WEIGHT / coalesce("count", lit(1)))
    weighted = skew_join(shingles, shared_counts, ["shingle"], "left").withColumn(
        "weight", weight
    )
    item_window = Window.partitionBy("item")
    weight_sums = {
        "total": F.sum("weight").over(item_window),
        "rest": F.sum("weight").over(item_window.orderBy("weight", "shingle")),
    }
    return materialize(weighted.drop("count").withColumns(weight_sums))


def _find_shingle_matches(corpus: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return ``key``, ``start`` and ``shingle`` for corpus shingles matching a benchmark fingerprint."""
    counts_by_width = dict(shingles.groupBy("width").count().collect()) or {1: 0}
    num_chunks = max(1, ceil(sum(counts_by_width.values()) / MAX_INDEX_ROWS))
    index = shingles.select(xxhash64("shingle").alias("fingerprint")).distinct()
    probes = _explode_shingle_starts(
        corpus.withColumn("width", explode(lit(sorted(counts_by_width))))
    )

    def probe_chunk(chunk_id: int) -> DataFrame:
        index_chunk = broadcast(
            index.filter(pmod("fingerprint", num_chunks) == chunk_id)
        )
        matches = probes.join(
            index_chunk, xxhash64(_shingle()) == col("fingerprint"), "left_semi"
        )
        return materialize(
            matches.select("key", "start", _shingle().alias("shingle")).distinct()
        )

    return reduce(DataFrame.union, map(probe_chunk, range(num_chunks)))


def _candidates(
    shingle_matches: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``key``, ``item``) pairs where the document contains a prefix shingle of the item."""
    prefix_shingles = shingles.filter(col("rest") / col("total") >= threshold).select(
        "shingle", "item"
    )
    pairs = many_to_many_join(
        shingle_matches.select("key", "shingle").distinct(),
        prefix_shingles,
        ["shingle"],
    )
    return materialize(pairs.select("key", "item").distinct())


def _score_pairs(
    pairs: DataFrame, shingle_matches: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Compute each pair's ``similarity`` as the maximum over the document's sliding windows.

    A shingle's weight is added when it enters the window and subtracted when it leaves. A repeated
    shingle's interval starts no earlier than the previous occurrence's ends, to avoid double counting.
    """
    pair_shingles = many_to_many_join(pairs, shingles.drop("width", "rest"), ["item"])
    matches = pair_shingles.join(shingle_matches.hint("merge"), ["key", "shingle"])
    pair_window = Window.partitionBy("key", "item")
    previous = lag(struct("shingle", "start")).over(
        pair_window.orderBy("shingle", "start")
    )
    previous_start = when(previous.shingle == col("shingle"), previous.start)
    intervals = matches.withColumn(
        "after", greatest(col("start") - col("span"), previous_start)
    )
    enter_event = struct(col("after").alias("place"), col("weight").alias("change"))
    exit_event = struct(col("start").alias("place"), (-col("weight")).alias("change"))
    events = intervals.select(
        "key", "item", "item_id", "total", inline(array(enter_event, exit_event))
    )
    coverage = F.sum("change").over(pair_window.orderBy("place")) / col("total")
    coverage_by_pair = events.withColumn("share", coverage).groupBy(
        "key", "item", "item_id"
    )
    return coverage_by_pair.agg(F.max("share").alias("similarity"))
