"""Convert conversations to prefix-target training examples, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``start``, role, ``separator``, text and ``end``.

    These three markers and the ``reserved`` strings (special tokens of other templates) are control
    strings. In a role or text, each is escaped with a backslash after its first character, even if
    it already has backslashes there. Escaping is reversible and leaves other text unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        first_chars = {control[0] for control in self._controls}
        if any(first_chars.intersection(control[1:]) for control in self._controls):
            raise ValueError(
                "a character that begins a control string may not occur inside one"
            )
        markers = sorted(self._controls[:3])
        if any(
            marker.startswith(prev)
            for prev, marker in zip(markers, markers[1:], strict=False)
        ):
            raise ValueError("no marker of a turn may begin with another")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return regexp_replace(text, self._openers("*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, self._openers("+") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns, each with its original ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            body = substring_index(rendered, self.end, 1)
            role = self.unescape(substring_index(body, self.separator, 1))
            text = self.unescape(substring_index(body, self.separator, -1))
            return struct(role.alias("role"), text.alias("text"))

        rendered = array_remove(split(formatted, rf"\Q{self.start}\E"), "")
        return transform(rendered, parse_turn)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _openers(self, quantifier: str) -> str:
        """Build a regex that captures the first character of any control string.

        ``quantifier`` sets how many backslashes may follow that character.
        """
        patterns = (
            rf"\Q{token[0]}\E(?=\\{quantifier}+\Q{token[1:]}\E)"
            for token in self._controls
        )
        return f"({'|'.join(patterns)})"


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per assistant reply, with prior turns as context and loss on that reply.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. An example has ``conv_id``,
    ``n_turns``, ``text``, ``loss_start``, ``loss_end`` and ``is_whole``, which is true if it holds
    the whole conversation. The loss span uses zero-based, end-exclusive code point offsets. It
    covers the reply, plus its end marker with ``train_end_marker``. With ``keep_unanswered``, a
    conversation that does not end in a reply gets an extra, complete example with an empty span.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept.
    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Turns are shuffled once, before being exploded into examples. A conversation must
    fit in a single row, as its last example holds all of it.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))

    def render_turn(turn: Column) -> Column:
        header = concat(lit(template.start), template.escape(turn.role))
        body = concat(
            lit(template.separator), template.escape(turn.text), lit(template.end)
        )
        return concat(header, body)

    def get_example_boundary(turn: Column, index: Column) -> Column:
        is_reply = turn.role == "assistant"
        is_last = index + 1 == size("turns")
        boundary = struct((index + 1).alias("n_turns"), is_reply.alias("is_reply"))
        return when(is_reply | (is_last & lit(keep_unanswered)), boundary)

    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    conversations = conversations.withColumn(
        "rendered", transform("turns", render_turn)
    )
    boundaries = array_compact(transform("turns", get_example_boundary))
    prefix = array_join(F.slice("rendered", 1, col("n_turns")), "")
    examples = conversations.select("conv_id", "rendered", inline(boundaries))

    last_turn = element_at("rendered", col("n_turns"))
    after_separator = substring_index(last_turn, template.separator, -1)
    loss_end = length("text") - (0 if train_end_marker else len(template.end))
    loss_start = when(col("is_reply"), length("text") - length(after_separator))
    return examples.withColumn("text", prefix).select(
        "conv_id",
        col("n_turns").cast("long"),
        "text",
        loss_start.otherwise(loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
        (col("n_turns") == size("rendered")).alias("is_whole"),
    )


def digest_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse examples into one row of digests per conversation, to audit a formatted dataset.

    ``turns_sha256`` hashes the role, newline, text and newline of every turn in the ``is_whole``
    example, and is null without one. ``loss_chars`` and ``loss_sha256`` cover the unescaped loss
    spans of all examples, in order. ``formatted_chars`` is the total length of all ``n_examples``.
    """
    newline = lit("\n")
    span = substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    parsed = examples.withColumn(
        "turns", when(col("is_whole"), template.parse(col("text")))
    )
    parsed = parsed.select(
        "conv_id",
        array_size("turns").cast("long").alias("turns_read"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        struct("n_turns", template.unescape(span).alias("text")).alias("loss"),
        length("text").alias("chars"),
    )
    loss_text = array_join(sort_array(collect_list("loss"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max("turns_read").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
