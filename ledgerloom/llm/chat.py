"""Chat formatting with perspective rotation: each participant is rendered as the assistant once.

A conversation with n speakers produces n ChatML training examples. In each, one speaker's turns
take the assistant role and contribute to the loss, and all other speakers are named users:

    <|im_start|>user name=bob
    Is it far?<|im_end|>
    <|im_start|>assistant
    Two miles.<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate, column
from ledgerloom.scaling.joins import lookup_join, salted_join
from ledgerloom.scaling.running import (
    preceding_max,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.scaling.staging import materialize

# ChatML special tokens that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_TEMPLATE_OVERHEAD_CHARS = len(f"{START}user name=\n{END}\n")
_TURN_CHARS = f"bigint(length(text) + length(speaker) + {_TEMPLATE_OVERHEAD_CHARS})"
_TURN_STRUCT = "struct(turn IS NULL AS unnumbered, turn, speaker, text, is_system)"

# Loss spans are accumulated in chunks of this many messages, since each append copies the array.
_MESSAGES_PER_CHUNK = 256


def render_perspectives(
    turns: DataFrame,
    *,
    system_speaker: str = "system",
    part_chars: int | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render one ChatML example per conversation and participant (`perspective`).

    `text` is the rendered conversation of `n_turns` turns. `loss_spans` is its loss mask: the
    zero-based, half-open character ranges [`start`, `end`) of that participant's turns, including
    the end token. Turns from `system_speaker` remain system messages and produce no perspective.

    By default each row holds a whole conversation as `part` 0, subject to Spark's 2 GiB row limit.
    With `part_chars`, longer conversations are split at turn boundaries so that no row or task
    holds one in full. Each later part starts with the earlier system turns and the preceding turn,
    which is masked because its own context is missing. A part has one row per participant who
    speaks in it, and each turn contributes to the loss exactly once. A very long turn leaves gaps
    in the part numbers.

    Turns are sorted by number (nulls last), then by speaker and text, and are deduplicated. Null
    text is treated as empty, a null speaker as `unknown`, and all rows with a null ID as one
    conversation. Special tokens in texts and names, and line breaks in names, are escaped to
    prevent turn injection. Other columns are ignored, and empty input produces no rows.
    """
    speaker = F.coalesce(column(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER))
    turns = turns.select(
        F.struct(column(id_col).alias("id")).alias("conversation"),
        column(turn_col).alias("turn"),
        speaker.alias("speaker"),
        F.coalesce(column(text_col), F.lit("")).alias("text"),
        (speaker == system_speaker).alias("is_system"),
    )
    examples = (
        _collect_turns(turns)
        if part_chars is None
        else _collect_or_split_turns(turns, part_chars)
    )
    trainable_turns = "filter(turns, (turn, n) -> n >= repeated AND NOT turn.is_system)"
    participants = f"array_distinct({trainable_turns}.speaker)"
    examples = examples.selectExpr("*", f"explode({participants}) AS perspective")
    return examples.withColumn(
        "messages", F.transform("turns", _render_message)
    ).select(
        F.col("conversation.id").alias(id_col),
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join("messages.text", "").alias("text"),
        _compute_loss_spans().alias("loss_spans"),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each conversation into a sorted, deduplicated `turns` array."""
    grouped = aggregate(
        turns, ["conversation"], f"sort_array(collect_set({_TURN_STRUCT})) AS turns"
    )
    return grouped.selectExpr("*", "0L AS part", "0 AS repeated")


def _collect_or_split_turns(turns: DataFrame, part_chars: int) -> DataFrame:
    sizes = aggregate(turns, ["conversation"], f"sum({_TURN_CHARS}) AS chars")
    oversized = materialize(
        sizes.where(F.col("chars") > part_chars).select("conversation")
    )
    unsplit = _collect_turns(
        lookup_join(turns, oversized, ["conversation"], "left_anti")
    )
    return unsplit.unionByName(
        _split_into_parts(lookup_join(turns, oversized, ["conversation"]), part_chars)
    )


def _split_into_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Return each part's sorted `turns`; the first `repeated` are context from earlier parts."""
    turns = materialize(turns.distinct())
    with_offsets = with_running_aggregates(
        turns,
        ["conversation"],
        [F.asc_nulls_last("turn"), "speaker", "text"],
        through=running_sum(_TURN_CHARS),
        prompt=preceding_max(f"if(is_system, NULL, {_TURN_STRUCT})"),
    )
    parts = aggregate(
        with_offsets,
        ["conversation", f"(through - {_TURN_CHARS}) div {part_chars} AS part"],
        f"sort_array(collect_list({_TURN_STRUCT})) AS own",
        "min_by(prompt, through) AS prompt",
    )
    system_turns = aggregate(
        turns.where("is_system"),
        ["conversation"],
        f"collect_list({_TURN_STRUCT}) system",
    )
    context = (
        "array_append(coalesce(filter(system, turn -> turn < own[0]), array()), prompt)"
    )
    return (
        salted_join(
            materialize(parts), system_turns.hint("merge"), ["conversation"], "left"
        )
        .selectExpr("*", f"sort_array(array_compact({context})) AS earlier")
        .selectExpr(
            "conversation",
            "concat(earlier, own) turns",
            "part",
            "size(earlier) repeated",
        )
    )


def _render_message(turn: Column, place: Column) -> Column:
    """Render a turn's `text` from the row's perspective, with its loss length as `trained`."""
    is_assistant = turn.speaker == F.col("perspective")
    name = F.regexp_replace(_escape_special_tokens(turn.speaker), r"[\r\n]", " ")
    header = (
        F.when(turn.is_system, "system")
        .when(is_assistant, "assistant")
        .otherwise(F.concat(F.lit("user name="), name))
    )
    text = F.concat(
        F.lit(START),
        header,
        F.lit("\n"),
        _escape_special_tokens(turn.text),
        F.lit(f"{END}\n"),
    )
    has_loss = is_assistant & (place >= F.col("repeated"))
    loss_chars = F.when(has_loss, F.length(turn.text) + len(END)).otherwise(0)
    return F.struct(text.alias("text"), loss_chars.alias("trained"))


def _escape_special_tokens(text: Column) -> Column:
    """Replace `<|im_` with `<|im-`, preserving the text length."""
    return F.replace(text, F.lit("<|im_"), F.lit("<|im-"))


def _compute_loss_spans() -> Column:
    end_expr = "so_far.chars + length(message.text) - 1"
    span_expr = (
        f"named_struct('start', {end_expr} - message.trained, 'end', {end_expr})"
    )
    spans_type = "array<struct<start: int, end: int>>"
    return F.expr(f"""aggregate(
            sequence(1, size(messages), {_MESSAGES_PER_CHUNK}),
            named_struct('chars', 0, 'lists', cast(array() AS array<{spans_type}>)),
            (done, first) -> aggregate(
                slice(messages, first, {_MESSAGES_PER_CHUNK}),
                named_struct('chars', done.chars, 'spans', cast(array() AS {spans_type})),
                (so_far, message) -> named_struct(
                    'chars', so_far.chars + length(message.text),
                    'spans', concat(so_far.spans, if(message.trained = 0, array(), array({span_expr})))),
                so_far -> named_struct(
                    'chars', so_far.chars, 'lists', concat(done.lists, array(so_far.spans)))),
            done -> flatten(done.lists))""")
