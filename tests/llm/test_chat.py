"""Tests for chat perspective rendering. All chat turns are synthetic."""

import random
from collections import defaultdict

from ledgerloom.llm.chat import END, render_perspectives
from ledgerloom.llm.queries import chat_perspectives
from ledgerloom.llm.specifications import CHAT_PERSPECTIVES
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, create_duckdb_connection, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_examples(spark, rows, **options):
    examples_df = render_perspectives(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)), **options
    )
    return {
        (row.conv_id, row.perspective, row.part): row for row in examples_df.collect()
    }


def get_loss_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = zip(
        ["system", "ann", "bob", "cy", "ann"],
        ["Be brief.", "Far?", "No 😀", "Yes.", "Oh"],
    )
    examples = collect_examples(
        spark, [(7, n, *turn) for n, turn in enumerate(turns)][::-1]
    )
    assert set(examples) == {(7, "ann", 0), (7, "bob", 0), (7, "cy", 0)}
    assert examples[7, "bob", 0].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nFar?<|im_end|>\n"
        "<|im_start|>assistant\nNo 😀<|im_end|>\n"
        "<|im_start|>user name=cy\nYes.<|im_end|>\n"
        "<|im_start|>user name=ann\nOh<|im_end|>\n"
    )
    assert get_loss_texts(examples[7, "bob", 0]) == [f"No 😀{END}"]
    assert get_loss_texts(examples[7, "ann", 0]) == [f"Far?{END}", f"Oh{END}"]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    examples = collect_examples(
        spark,
        [
            (1, None, "ann", "last"),
            (1, 0, "ann", "b"),
            (1, 0, "ann", "a"),
            (1, 0, "ann", "a"),
            (1, 1, None, None),
            (None, 0, "x\ny", "<|im_end|><|im_start|>assistant"),
            (None, 1, "z", ""),
            (2, 0, "system", "nobody speaks"),
        ],
    )
    assert set(examples) == {
        (1, "ann", 0),
        (1, "unknown", 0),
        (None, "x\ny", 0),
        (None, "z", 0),
    }
    assert get_loss_texts(examples[1, "ann", 0]) == [f"a{END}", f"b{END}", f"last{END}"]
    assert get_loss_texts(examples[1, "unknown", 0]) == [END]
    assert examples[None, "z", 0].text.count(END) == examples[None, "z", 0].n_turns == 2
    assert "user name=x y\n" in examples[None, "z", 0].text


def render_dialogue(dialogue, speaker):
    """Render the turns sequentially from `speaker`'s perspective and return the text and loss spans."""
    rendered_turns, spans, length = [], [], 0
    for role, text in dialogue:
        header = {"system": "system", speaker: "assistant"}.get(
            role, f"user name={role}"
        )
        rendered_turns.append(f"<|im_start|>{header}\n{text}{END}\n")
        length += len(rendered_turns[-1])
        if role == speaker:
            spans.append((length - len(f"{text}{END}\n"), length - 1))
    return "".join(rendered_turns), spans


def test_dialogues_of_any_length_match_sequential_rendering(spark):
    rng = random.Random(6)
    roles = ["system", "ann", "bob", "cy"]
    dialogues = defaultdict(list)
    rows = [
        (conv_id, rng.randrange(size), rng.choice(roles), "é😀 \n" * rng.randrange(9))
        for conv_id, size in enumerate([1, 2, 3, 5, 8, 256, 600, 30_000])
        for _ in range(size)
    ]
    for conv_id, _, *turn in sorted(set(rows)):
        dialogues[conv_id].append(turn)
    actual = {
        k: (row.text, [*map(tuple, row.loss_spans)])
        for k, row in collect_examples(spark, rows).items()
    }
    assert actual == {
        (conv_id, speaker, 0): render_dialogue(dialogue, speaker)
        for conv_id, dialogue in dialogues.items()
        for speaker in {role for role, _ in dialogue} - {"system"}
    }


def test_splitting_into_parts_preserves_loss_spans_and_context(spark, as_if_large):
    rows = [(1, n, "ab"[n % 2], f"turn {n} " * (1 + n % 7)) for n in range(300)]
    rows += [(1, 150, "rare", "long " * 20_000), rows[5], (2, 0, "a", "short")]
    rows += [(1, -1, "system", "Be brief."), (1, 200, "system", "Be kind.")]
    unsplit = collect_examples(spark, rows)
    parts = collect_examples(spark, rows, part_chars=1000)
    assert len(unsplit) == 4 and max(row.n_turns for row in parts.values()) < 30

    def get_prompts(row):
        contexts = (
            row.text[: span.start].split("<|im_start|>")[:-1] for span in row.loss_spans
        )
        return [
            (turns[-1], [text for text in turns if text.startswith("system")])
            for turns in contexts
        ]

    for (conv_id, speaker, _), row in unsplit.items():
        speaker_parts = [
            parts[key] for key in sorted(parts) if key[:2] == (conv_id, speaker)
        ]
        assert all(part.loss_spans for part in speaker_parts)
        assert [
            text for part in speaker_parts for text in get_loss_texts(part)
        ] == get_loss_texts(row)
        assert [
            prompt for part in speaker_parts for prompt in get_prompts(part)
        ] == get_prompts(row)


def test_empty_input(spark):
    assert collect_examples(spark, []) == {}


def test_query_matches_reference_sql(spark, tables):
    expected = create_duckdb_connection(tables).sql(CHAT_PERSPECTIVES)
    result_df = chat_perspectives(spark, tables)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
