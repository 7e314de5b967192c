"""All conversations in these tests are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from starsift.common.settings import create_local_table
from starsift.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    digest_examples,
    expand_replies,
)
from tests.llm.support import assert_native, with_conflicting_columns
from tests.support import get_executed_plan, rows

SHORT_TEMPLATE = ChatTemplate("<(", "<:", "<)", reserved=())
CONTROL_TOKENS = (
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    *DEFAULT_TEMPLATE.reserved,
)


def make_turns(spark, *records):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_local_table(spark, records, schema))


def collect_examples(df):
    examples = sorted(df.collect(), key=lambda row: row.n_turns)
    return [(row.text, row.text[row.loss_start : row.loss_end]) for row in examples]


def compute_conversation_digests(conversation):
    transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
    replies = "".join(text for role, text in conversation if role == "assistant")
    transcript_digest, reply_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, replies)
    )
    return len(conversation), transcript_digest, len(replies), reply_digest


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [("user", "😀?"), ("assistant", "é"), ("assistant", "<)"), ("user", "bye")]
    turns_df = make_turns(spark, *[(1, n, *turn) for n, turn in enumerate(turns)][::-1])
    first = "<(user<:😀?<)<(assistant<:é<)"
    second = first + "<(assistant<:<\\)<)"
    assert collect_examples(expand_replies(turns_df, SHORT_TEMPLATE)) == [
        (first, "é"),
        (second, "<\\)"),
    ]

    examples_df = expand_replies(
        turns_df, SHORT_TEMPLATE, train_end_marker=True, keep_unanswered=True
    )
    transcript = second + "<(user<:bye<)"
    assert collect_examples(examples_df) == [
        (first, "é<)"),
        (second, "<\\)<)"),
        (transcript, ""),
    ]


def test_escaping_removes_control_tokens_and_round_trips(spark):
    fragments = [
        *CONTROL_TOKENS,
        *(token[1:] for token in CONTROL_TOKENS),
        *"<[\\\\$1\n",
    ]
    rng = Random(0)
    texts = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 8)))] for _ in range(2000)
    ]
    escaped_col = DEFAULT_TEMPLATE.escape(col("text"))
    columns = "text", escaped_col, DEFAULT_TEMPLATE.unescape(escaped_col)
    for text, escaped, unescaped in (
        create_local_table(spark, texts, "text string").select(*columns).collect()
    ):
        assert unescaped == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )


def test_edge_case_conversations_round_trip(spark):
    adversarial = "".join(CONTROL_TOKENS) + "<|im_end|"
    long_text = "<" + "\\" * 300_000
    records = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 1, "assistant", adversarial)] * 2,
        (1, 1, adversarial, "tie"),
        (2, 0, "user", "unanswered"),
        (None, 0, "assistant", None),
        (None, 1, "assistant", long_text),
    ]
    expected_turns = [
        ("", ""),
        (adversarial, "tie"),
        *[("assistant", adversarial)] * 2,
        ("user", "last"),
    ]
    digests_df = digest_examples(
        expand_replies(make_turns(spark, *records), keep_unanswered=True)
    )
    assert rows(digests_df.drop("formatted_chars")) == [
        (
            None,
            *compute_conversation_digests(
                [("assistant", ""), ("assistant", long_text)]
            ),
            2,
        ),
        (1, *compute_conversation_digests(expected_turns), 3),
        (2, *compute_conversation_digests([("user", "unanswered")]), 1),
    ]
    assert digest_examples(expand_replies(make_turns(spark))).collect() == []


@pytest.mark.parametrize(
    "markers", [("<a<", "<b", "<c"), ("<", "<b", "<c"), ("<a", "<ab", "<c")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_sample_corpus_round_trips_natively_with_one_shuffle(corpus):
    conversations = {}
    for conv_id, _, role, text in rows(corpus("conversations")):
        conversations.setdefault(conv_id, []).append((role, text))
    digests_df = digest_examples(
        expand_replies(corpus("conversations"), keep_unanswered=True)
    )
    assert_native(digests_df)
    assert get_executed_plan(digests_df).count("Exchange") == 1
    expected = [
        (conv_id, *compute_conversation_digests(turns))
        for conv_id, turns in conversations.items()
    ]
    assert rows(digests_df.drop("formatted_chars", "n_examples")) == expected
