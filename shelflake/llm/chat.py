"""Convert conversations into supervised training examples, one per assistant reply."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.columns import text_or_empty
from shelflake.operators.joins import broadcast_if_small
from shelflake.sources.scratch import materialize

# Output size is quadratic in conversation length, so long conversations are processed in blocks of this many turns.
_BLOCK_TURNS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Markers and `reserved` strings inside a role or text are escaped by inserting `escape_char` after their first
    character, and `escape_char` itself is doubled. This prevents turn injection and is fully reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    escape_char: str = "␛"

    def __post_init__(self):
        if len(self.escape_char) != 1 or any(
            len(text) < 2 or self.escape_char in text for text in self._controls
        ):
            raise ValueError(
                "Control strings need two characters or more, and must not hold the escape character."
            )

    def render(self, role: Column, text: Column) -> Column:
        """Format a single turn with the template's markers."""
        start, role_end, end = map(
            F.lit, (self.turn_start, self.role_end, self.turn_end)
        )
        return F.concat(start, self.escape(role), role_end, self.escape(text), end)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                F.split_part(turn, F.lit(self.role_end), F.lit(part)) for part in (1, 2)
            )
            role = F.substr(role, F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def escape(self, text: Column) -> Column:
        escaped = F.replace(text, F.lit(self.escape_char), F.lit(2 * self.escape_char))
        control_pattern = "|".join(map(re.escape, self._controls))
        return F.regexp_replace(
            escaped, f"(?s)(?={control_pattern}).", f"$0\\{self.escape_char}"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"(?s){re.escape(self.escape_char)}(.)", "$1")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per assistant turn, with all earlier turns as context and loss on that reply only.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Each example has `conv_id`,
    a zero-based `example_no`, `is_last`, `n_turns`, the formatted `text`, and a loss mask covering `loss_length`
    code points from the zero-based offset `loss_start`. With `keep_unanswered`, a conversation that does not end
    with a reply gets an extra example containing the full conversation and an empty mask.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows count as separate turns. Each row with a null `conv_id` is its own conversation.
    Nothing is truncated, so an example and its context must fit in one string. Empty input yields no examples.
    """
    short_examples, other_examples = expand_replies_by_length(
        turns, template, keep_unanswered=keep_unanswered
    )
    return short_examples.unionByName(other_examples)


def expand_replies_by_length(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    keep_unanswered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the `expand_replies` examples as two DataFrames: short conversations with an id, and all others.

    The first is still partitioned by `conv_id`, so it can be grouped by conversation without another shuffle.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turns_with_id = turns.filter("conv_id IS NOT NULL")
    turn_counts = turns_with_id.groupBy("conv_id").count()
    long_ids = broadcast_if_small(
        materialize(turn_counts.filter(F.col("count") > _BLOCK_TURNS).select("conv_id"))
    )

    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    sorted_turns = F.sort_array(F.collect_list(turn)).alias("turns")
    short_convs = (
        turns_with_id.join(long_ids, "conv_id", "left_anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    null_id_convs = turns.filter("conv_id IS NULL").select(
        "conv_id", F.array(turn).alias("turns")
    )
    short_slices, null_id_slices = (
        _build_single_slices(df, template, keep_unanswered)
        for df in (short_convs, null_id_convs)
    )
    long_slices = _build_block_slices(
        turns_with_id.join(long_ids, "conv_id", "left_semi"), template, keep_unanswered
    )
    return _build_examples(short_slices, template), _build_examples(
        long_slices.unionByName(null_id_slices), template
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(F.expr("substring(text, loss_start + 1, loss_length)"))


def _build_single_slices(
    conversations: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Build one slice per short conversation, with the end position of each example in `ends`."""
    is_example_end = (
        f"turns[n - 1].role = 'assistant' OR {keep_unanswered} AND n = size(turns)"
    )
    return conversations.select(
        "conv_id",
        F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["text"])
        ).alias("rendered"),
        F.expr(f"filter(sequence(1, size(turns)), n -> {is_example_end}) AS ends"),
    ).withColumns({"n_examples": F.size("ends"), "first_no": F.lit(0)})


def _build_block_slices(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Build one slice per block in which an example ends, including all earlier blocks as context.

    The slices of a conversation are distributed across tasks.
    """
    conv_window = Window.partitionBy("conv_id")
    running_window = conv_window.orderBy("block")
    is_example_end = (
        f"replies[n - 1] OR {keep_unanswered} AND is_final AND n = size(replies)"
    )
    # Example boundaries depend only on roles, so the text is kept out of the per-conversation window.
    slices = materialize(
        _group_into_blocks(
            turns.withColumn("text", F.lit("")), F.col("role") == "assistant", "replies"
        )
        .withColumn(
            "turns_before",
            F.sum(F.size("replies")).over(running_window) - F.size("replies"),
        )
        .withColumn("is_final", F.isnull(F.lead("block").over(running_window)))
        .withColumn(
            "ends", F.expr(f"filter(sequence(1, size(replies)), n -> {is_example_end})")
        )
        .filter("size(ends) > 0")
        .select(
            "conv_id",
            F.col("block").alias("last_block"),
            F.sum(F.size("ends")).over(conv_window).cast("int").alias("n_examples"),
            (F.sum(F.size("ends")).over(running_window) - F.size("ends"))
            .cast("int")
            .alias("first_no"),
            F.expr("transform(ends, n -> int(turns_before + n)) AS ends"),
        )
    )
    return (
        _group_into_blocks(
            turns, template.render(F.col("role"), F.col("text")), "rendered"
        )
        .join(broadcast_if_small(slices), "conv_id")
        .filter("block <= last_block")
        .groupBy("conv_id", "n_examples", "first_no", "ends")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("block", "rendered")))["rendered"]
            ).alias("rendered")
        )
    )


def _group_into_blocks(turns: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Collect each turn's `value` into arrays of bounded size. Sorting by `block` restores conversation order."""
    # Duplicate or null turn numbers can make a range arbitrarily large, so each range is split further by rank.
    range_window = Window.partitionBy("conv_id", "turn_range").orderBy(
        "turn", "role", "text"
    )
    return (
        turns.withColumn("turn_range", F.floor(F.col("turn") / _BLOCK_TURNS))
        .withColumn("rank", F.row_number().over(range_window) - 1)
        .groupBy(
            "conv_id", "turn_range", F.expr(f"rank DIV {_BLOCK_TURNS}").alias("piece")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", value.alias("value"))))[
                "value"
            ].alias(output_col)
        )
        .selectExpr(
            "conv_id",
            "struct(isnull(turn_range) AS unnumbered, turn_range, piece) AS block",
            output_col,
        )
    )


def _build_examples(slices: DataFrame, template: ChatTemplate) -> DataFrame:
    reply_prefix = f"{template.turn_start}assistant{template.role_end}"
    last_turn = F.expr("rendered[n_turns - 1]")
    reply_length = F.length(last_turn) - len(reply_prefix) - len(template.turn_end)
    return (
        slices.selectExpr("*", "posexplode(ends) AS (place, n_turns)")
        .withColumn("example_no", F.expr("first_no + place"))
        .withColumn("text", F.expr("concat_ws('', slice(rendered, 1, n_turns))"))
        .withColumn(
            "loss_length",
            F.when(last_turn.startswith(reply_prefix), reply_length).otherwise(0),
        )
        .selectExpr(
            "conv_id",
            "example_no",
            "example_no = n_examples - 1 AS is_last",
            "n_turns",
            "text",
            f"length(text) - loss_length - {len(template.turn_end)} AS loss_start",
            "loss_length",
        )
    )
