import sys
import unicodedata
from collections import defaultdict
from itertools import product
from random import Random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starsift.functions import keywords
from starsift.functions.stemmer import get_stem_prefix, stem
from starsift.functions.text import Analyzer
from starsift.queries.shared_sql import lexemes_sql
from tests.awkward_tables import WORDS
from tests.support import evaluate_expression, settings

# Words and their Porter2 stems, covering every step of the algorithm and its exceptions.
EXPECTED_STEMS = """
    caresses caress  ponies poni  ties tie  cries cri  gas gas  gaps gap  kiwis kiwi  bonus bonus
    agreed agre  feed feed  luxuriated luxuri  hopping hop  hoping hope  sized size  sing sing
    troubled troubl  falling fall  filing file  failing fail  exceedingly exceed  added ad
    cry cri  by by  say say  yelled yell  enjoying enjoy  relational relat  conditional condit
    valency valenc  digitizer digit  conformably conform  radically radic  differently differ
    vilely vile  analogously analog  predication predic  operator oper  feudalism feudal
    decisiveness decis  hopefulness hope  callousness callous  formality formal  sensibility sensibl
    geology geolog  carelessly careless  triplicate triplic  formative format  formalize formal
    electrical electr  goodness good  revival reviv  allowance allow  airliner airlin
    adjustable adjust  replacement replac  adoption adopt  opinion opinion  activate activ
    probate probat  rate rate  cease ceas  controlling control  roll roll  generously generous
    communism communism  arsenal arsenal  skies sky  dying die  early earli  news news
    innings inning  succeeds succeed  consignment consign  knackeries knackeri  décors décor
""".split()

WORD_PREFIXES = (
    "a y ab ay hop tray fiz rel gener commun abandon sens ébé x1 geol".split()
)
WORD_SUFFIXES = """
    s es ies ied us ss ed eed ing ly y e l ll at bl iz tt tion sion al ance ency ent ement er ic
    able ably ible ism ate ator ation ative ity ility ivity ous ive ize ful less ness ogy
""".split()


def test_known_stems():
    expected = dict(zip(EXPECTED_STEMS[::2], EXPECTED_STEMS[1::2], strict=True))
    assert {word: stem(word) for word in expected} == expected


def test_stemmer_matches_sql_implementation():
    words = {
        "".join(parts)
        for parts in product(["", *WORD_PREFIXES], ["", *WORD_SUFFIXES], WORD_SUFFIXES)
    }
    words.update(EXPECTED_STEMS)
    connection = duckdb.connect()
    connection.register("texts", pa.table({"text": sorted(words)}))
    connection.sql("CREATE TABLE stop_words (word VARCHAR)")
    stems = connection.sql(lexemes_sql("texts", "text", "text")).select(
        "text", "lexeme"
    )
    assert dict(stems.fetchall()) == {word: stem(word) for word in words}


@given(
    st.sampled_from(WORD_PREFIXES + EXPECTED_STEMS),
    st.lists(st.sampled_from(WORD_SUFFIXES), max_size=3),
)
def test_word_starts_with_its_stem_prefix(prefix, suffixes):
    word = prefix + "".join(suffixes)
    assert word.startswith(get_stem_prefix(stem(word)))


def test_tokenizer_accepts_exactly_unicode_letters_and_numbers():
    lowercase_invariant_chars = [
        c for c in map(chr, range(1, sys.maxunicode + 1)) if c.lower() == c
    ]
    expected = [
        c for c in lowercase_invariant_chars if unicodedata.category(c)[0] in "LN"
    ]
    assert Analyzer(frozenset()).terms(" ".join(lowercase_invariant_chars)) == expected


def test_default_stop_words_match_sample_tables(analyzer, sample):
    assert analyzer == sample.analyzer


def test_lexemes(spark, analyzer):
    # Synthetic text, including deliberately malformed input.
    cases = {
        "The Batteries died!": ["batteri", "die"],
        "heavy-duty over_heat it's": ["heavi", "duti", "heat"],
        "bat\0teries DÉCOR décor": ["batteri", "décor", "de", "cor"],
        "run run\nRUNS": ["run", "run", "run"],
        " the, of ": [],
        "": [],
        None: None,
    }
    assert evaluate_expression(spark, analyzer.lexemes("value"), list(cases)) == list(
        cases.values()
    )


def test_postings_track_token_positions_in_long_texts_across_batches(spark, analyzer):
    rng = Random(3)
    texts = [
        " ".join(rng.choices(WORDS, k=size)) for size in [0, 1, 5, 20_000, 0, 2, 50] * 3
    ]
    texts += [None, "the of", None, None, "Shoes for Running"]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = evaluate_expression(spark, analyzer.postings("value"), texts)

    def build_expected_postings(text):
        positions_by_lexeme = defaultdict(list)
        stop_stems = {stem(word) for word in analyzer.stop_words}
        for position, lexeme in enumerate(Analyzer(frozenset()).terms(text), start=1):
            if lexeme not in stop_stems:
                positions_by_lexeme[lexeme].append(position)
        return positions_by_lexeme

    expected = [
        None if text is None else build_expected_postings(text) for text in texts
    ]
    assert [
        None if postings is None else dict(postings) for postings in actual
    ] == expected
    assert expected[-1] == {"shoe": [1], "run": [3]}


@pytest.mark.parametrize("inline_limit", [0, 1000], ids=["automaton", "generated code"])
class TestKeywordMatching:
    @pytest.fixture(autouse=True)
    def matcher(self, monkeypatch, inline_limit):
        monkeypatch.setattr(keywords, "MAX_INLINE_KEYWORDS", inline_limit)

    def test_matches_naive_substring_search(self, spark):
        rng = Random(5)
        search_terms = {word[start:] for word in WORDS for start in (0, 1)} | {
            ".*",
            "%",
            "_",
            "e s",
        }
        texts = [" ".join(rng.choices(WORDS, k=rng.randrange(6))) for _ in range(200)]
        actual = evaluate_expression(
            spark, keywords.match_keywords(col("value"), search_terms), texts
        )
        assert actual == [
            sorted(k for k in search_terms if k in text) for text in texts
        ]

    def test_shared_keyword_matches_all_its_topics(self, spark):
        rules = {"service": ["refund"], "price": ["refund", "price"], "gifts": []}
        texts = ["no refund", "priceless", "Price", None]
        actual = evaluate_expression(
            spark, keywords.match_topics(col("value"), rules), texts
        )
        assert actual == [["price", "service"], ["price"], [], []]

    def test_empty_keyword_matches_any_non_null_text(self, spark):
        actual = evaluate_expression(
            spark, keywords.match_topics(col("value"), {"all": [""]}), ["", None]
        )
        assert actual == [["all"], []]

    def test_empty_rules_match_no_topics(self, spark):
        assert evaluate_expression(
            spark, keywords.match_topics(col("value"), {}), ["text"]
        ) == [[]]
