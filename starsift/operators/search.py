"""Full-text search for a single query or a table of saved searches.

Queries are plain text, analysed the same way as documents. A document matches if it contains all of
the query's lexemes, in any order. A query without lexemes matches nothing.

Tables of searches are joined to documents on lexeme. Only narrow postings are shuffled, so the cost
scales linearly with the amount of text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    array_size,
    asc_nulls_last,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    size,
    startswith,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.common.columns import unique_column_name
from starsift.common.costly import explode_once
from starsift.common.pruning import push_down_filter
from starsift.common.ranking import top_per_group
from starsift.common.scratch import materialize
from starsift.common.sizing import is_small, repartition_if_small
from starsift.common.skew import many_to_many_join, skew_join
from starsift.functions.cleaning import strip_nul
from starsift.functions.display import price_label
from starsift.functions.stemmer import get_stem_prefix
from starsift.functions.text import Analyzer, contains_all, review_search_text
from starsift.operators.products import popularity_order
from starsift.schemas import REVIEW_KEY

# Number of products per result page.
RESULT_PAGE_SIZE = 15

# BM25's term saturation and length normalisation (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75

_CONDITIONS = ("q", "any_of", "none_of", "prefix", "phrase")

# Maximum number of prefix characters in a join key. The full prefix is checked after the join.
_PREFIX_KEY_LENGTH = 3


def analyze_text(df: DataFrame, text: Column, analyzer: Analyzer) -> DataFrame:
    """Add the ``lexemes`` of ``text``, preserving order and duplicates."""
    return repartition_if_small(df).withColumn("lexemes", analyzer.lexemes(text))


def search_text(
    df: DataFrame, text: Column, query: str, analyzer: Analyzer
) -> DataFrame:
    """Return the rows whose ``text`` matches ``query``, in a single scan without an index.

    No shuffle is needed beyond repartitioning a small input.
    """
    terms = sorted(set(analyzer.terms(query)))
    if not terms:
        return df.filter(lit(False))
    # Pre-filter with a substring check in the JVM so that most rows skip text analysis.
    for term in terms:
        df = df.filter(lower(strip_nul(text)).contains(get_stem_prefix(term)))
    return repartition_if_small(df).filter(
        contains_all(analyzer.lexemes(text), lit(terms))
    )


def search_reviews(
    reviews: DataFrame, query: str | None, analyzer: Analyzer
) -> DataFrame:
    """Search the combined summary and body of cleaned reviews. An empty ``query`` returns all."""
    return (
        search_text(reviews, review_search_text(), query, analyzer)
        if query
        else reviews
    )


def search_index(
    index: DataFrame, key: Sequence[str], searches: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return each ``search_id`` with the ``key`` of every indexed document matching its ``q``."""
    terms = _search_lexemes(searches, analyzer)
    postings = push_down_filter(index, "lexeme", terms).select("lexeme", *key)
    hits = skew_join(postings, terms, ["lexeme"])
    matches = hits.groupBy("search_id", *key, "needed").count().filter("count = needed")
    return matches.select("search_id", *key)


def match_searches(
    df: DataFrame, text: Column, searches: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return each ``search_id`` with every row whose own ``text`` matches its ``q``.

    A small search table is broadcast and joined on each query's longest lexeme, which tends to be
    the most selective. A large one is joined with postings instead.
    """
    searches = searches.select("search_id", "q")
    if not is_small(searches):
        row_id_col = unique_column_name("row", df)
        with_row_ids = materialize(
            df.withColumn(row_id_col, monotonically_increasing_id())
        )
        hits = search_boolean(with_row_ids, [row_id_col], text, searches, analyzer)
        return skew_join(hits, with_row_ids, [row_id_col], costly=True).drop(row_id_col)

    with_terms = searches.select("search_id", analyzer.lexemes("q").alias("terms"))
    term_lengths = transform(
        "terms", lambda term: struct(F.length(term), term.alias("term"))
    )
    keyed_searches = explode_once(
        with_terms, array(array_max(term_lengths)["term"]), "lexeme"
    )
    docs = analyze_text(df, text, analyzer)
    keyed_docs = docs.withColumn("lexeme", explode(array_distinct("lexemes")))
    candidates = keyed_docs.join(broadcast(keyed_searches), "lexeme")
    return candidates.filter(contains_all("lexemes", "terms")).select(
        "search_id", *df.columns
    )


def top_product_matches(
    products: DataFrame,
    searches: DataFrame,
    analyzer: Analyzer,
    limit: int = RESULT_PAGE_SIZE,
) -> DataFrame:
    """Return the most reviewed enriched ``products`` whose titles match each search."""
    listings = products.select("asin", "title", "price", "sum_overall", "review_count")
    matches = match_searches(listings, col("title"), searches, analyzer)
    order = [*popularity_order(), asc_nulls_last("price")]
    return top_per_group(matches, ["search_id"], order, limit).select(
        "search_id",
        "place",
        "asin",
        "title",
        "sum_overall",
        "review_count",
        price_label(col("price")).alias("price_label"),
    )


def search_boolean(
    df: DataFrame,
    key: Sequence[str],
    text: Column,
    searches: DataFrame,
    analyzer: Analyzer,
) -> DataFrame:
    """Return each ``search_id`` with the distinct ``key`` of every row matching all its conditions.

    The conditions are five strings of terms: ``q`` (AND), ``any_of`` (OR), ``none_of`` (NOT),
    ``prefix`` (each must be a prefix of a lexeme) and ``phrase`` (same order and relative offsets).
    A string that is missing or has no lexemes is ignored, and a search needs at least one
    condition. Only searches with just ``none_of`` are joined to every row, as they match most rows.
    """
    terms = _boolean_terms(searches, analyzer)
    postings = _postings_with_join_keys(
        repartition_if_small(df), key, text, analyzer, terms
    )
    if not is_small(terms):
        join_keys = materialize(terms.select("route").distinct())
        postings = skew_join(postings, join_keys, ["route"], "left_semi", costly=True)
    hits = many_to_many_join(postings, terms, ["route"]).filter(
        startswith("lexeme", "term")
    )

    # Subtract each phrase term's offset to get the phrase's candidate start positions.
    starts = transform("positions", lambda position: position - col("offset"))
    candidates = hits.groupBy("search_id", *key, "digest", "needed").agg(
        collect_set("condition").alias("met"),
        bool_or(isnull("condition")).alias("is_excluded"),
        collect_set(when(isnotnull("offset"), starts)).alias("starts"),
    )
    common_starts = aggregate(
        "starts", get("starts", 0), lambda acc, x: array_intersect(acc, x)
    )
    has_phrase = (size("starts") == 0) | (size(common_starts) > 0)
    is_match = (size("met") == col("needed")) & ~col("is_excluded") & has_phrase
    return candidates.filter(is_match).select("search_id", *key).distinct()


def ranked_review_search(
    reviews: DataFrame, searches: DataFrame, analyzer: Analyzer, limit: int = 10
) -> DataFrame:
    """Return the top matching reviews for each search, ranked by BM25 ``score``.

    Review text is analysed once, and term frequencies are kept only for the queried lexemes.
    """
    terms = _search_lexemes(searches, analyzer)
    counts = materialize(_term_counts(reviews, terms.select("lexeme"), analyzer))
    docs = counts.filter(col("lexeme") == "")
    num_docs, avg_doc_length = docs.agg(count("*"), avg("length")).first()

    counts = counts.filter(col("lexeme") != "")
    doc_frequencies = counts.groupBy("lexeme").agg(count("*").alias("holders"))
    idf = log(1 + (num_docs - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / lit(avg_doc_length))
    term_score = (
        idf * (BM25_K1 + 1) * col("frequency") / (col("frequency") + length_norm)
    )

    term_stats = materialize(terms.join(doc_frequencies, "lexeme"))
    scored = (
        skew_join(counts, term_stats, ["lexeme"])
        .groupBy("search_id", "needed", "row", *REVIEW_KEY)
        .agg(count("*").alias("found"), F.sum(term_score).alias("score"))
        .filter("found = needed")
    )
    # Round so that floating-point summation order does not break ties between equal scores.
    order = [F.round("score", 6).desc(), *REVIEW_KEY]
    ranked = top_per_group(scored, ["search_id"], order, limit)
    return ranked.select("search_id", "place", *REVIEW_KEY, "score")


def _search_lexemes(searches: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per ``search_id`` and distinct lexeme, with the lexeme count as ``needed``."""
    terms = searches.select(
        "search_id", array_distinct(analyzer.lexemes("q")).alias("terms")
    )
    with_counts = terms.withColumn("needed", array_size("terms"))
    return materialize(explode_once(with_counts, col("terms"), "lexeme").drop("terms"))


def _term_counts(
    reviews: DataFrame, lexemes: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count occurrences of ``lexemes`` per review, adding an empty-lexeme row for each review."""
    docs = repartition_if_small(reviews).select(
        *REVIEW_KEY,
        monotonically_increasing_id().alias("row"),
        analyzer.postings(review_search_text()).alias("postings"),
    )
    counts = (
        docs.withColumn("length", size(flatten("postings.positions")))
        .select("*", inline(array_append("postings", _match_all_posting())))
        .select(
            *REVIEW_KEY, "row", "length", "lexeme", size("positions").alias("frequency")
        )
    )
    join_keys = lexemes.select(
        explode(array("lexeme", lit(""))).alias("lexeme")
    ).distinct()
    # Materializing the counts before a shuffle also keeps row ids stable across task retries.
    return skew_join(counts, join_keys, ["lexeme"], "left_semi", costly=True)


def _boolean_terms(searches: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per search and ``term``, with its join key to the postings as ``route``.

    ``condition`` is the condition a term satisfies, or null for an excluded term. ``needed`` is the
    number of conditions the search requires.
    """

    def build_terms(name: str, condition_fn: Callable[[Column], Column]) -> Column:
        def build_term_struct(term: Column, offset: Column) -> Column:
            return struct(
                term.alias("term"),
                (
                    _prefix_join_key(term, _PREFIX_KEY_LENGTH)
                    if name == "prefix"
                    else term
                ).alias("route"),
                condition_fn(offset).cast("string").alias("condition"),
                when(lit(name == "phrase"), offset).alias("offset"),
            )

        return F.filter(
            transform(name, build_term_struct), lambda entry: entry["term"] != ""
        )

    def extract_lexemes(name: str) -> Column:
        query = coalesce(name, lit("")) if name in searches.columns else lit("")
        return analyzer.spaced_lexemes(query).alias(name)

    def build_required_terms(name: str) -> Column:
        return build_terms(name, lambda offset: concat_ws(" ", lit(name), offset))

    any_of = build_terms("any_of", lambda _: lit("any_of"))
    parsed = searches.select("search_id", *map(extract_lexemes, _CONDITIONS)).select(
        "search_id",
        concat(*map(build_required_terms, ("q", "prefix", "phrase")), any_of).alias(
            "wanted"
        ),
        build_terms("none_of", lambda _: lit(None)).alias("unwanted"),
    )
    match_all = expr(
        "array(struct('' term, '' route, 'any text' condition, int(null) offset))"
    )
    is_exclusion_only = (size("wanted") == 0) & (size("unwanted") > 0)
    included_terms = when(is_exclusion_only, match_all).otherwise(col("wanted"))
    num_conditions = size(array_distinct(included_terms["condition"])).alias("needed")
    return materialize(
        parsed.select(
            "search_id", num_conditions, inline(concat(included_terms, "unwanted"))
        )
    )


def _postings_with_join_keys(
    df: DataFrame,
    key: Sequence[str],
    text: Column,
    analyzer: Analyzer,
    terms: DataFrame,
) -> DataFrame:
    """Return each row's postings, keyed by lexeme and by prefixes of the lengths used in ``terms``.

    ``digest``, a hash of the text, distinguishes rows with duplicate keys.
    """
    lengths = (
        terms.filter(col("route").endswith("*"))
        .select(F.length("route") - 1)
        .distinct()
    )
    lexeme = col("lexeme")
    join_keys = [
        lexeme,
        *(_prefix_join_key(lexeme, length) for (length,) in lengths.collect()),
    ]
    docs = df.withColumns({"digest": xxhash64(text), "all": analyzer.postings(text)})
    postings = docs.select(
        *key, "digest", inline(array_append("all", _match_all_posting()))
    )
    return postings.withColumn("route", explode(array(*join_keys)))


def _prefix_join_key(term: Column, length: int) -> Column:
    return concat(left(term, lit(length)), lit("*"))


def _match_all_posting() -> Column:
    """Return the empty-lexeme sentinel posting that is added to every document."""
    return struct(
        lit("").alias("lexeme"), array().cast("array<int>").alias("positions")
    )
