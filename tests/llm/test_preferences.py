"""Tests for preference pair formatting. All conversations are synthetic."""

import os.path
import random

from skyledger.llm.preferences import (
    FORMATTED_COLUMNS,
    ChatTemplate,
    format_pairs,
    format_preferences,
)
from skyledger.llm.tables import SCHEMAS
from skyledger.sources.tables import create_literal_table
from tests.llm.corpus import count_shuffles, with_conflicting_columns

SHORT_TEMPLATE = ChatTemplate(opening="<", after_role=":", closing=">", separator="\n")


def collect_preferences(spark, chosen, rejected, **options):
    conversation_dfs = (
        create_literal_table(spark, rows, SCHEMAS["conversations"])
        for rows in (chosen, rejected)
    )
    input_dfs = (
        with_conflicting_columns(df, "key side chosen prompt part")
        for df in conversation_dfs
    )
    return (
        format_preferences(*input_dfs, **options).orderBy("conv_id", "part").collect()
    )


def get_masked_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_shared_turns_form_prompt_and_loss_mask_selects_only_responses(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Rain? 🌧")]
    chosen = [
        *prompt_turns,
        (1, 2, "assistant", "Yes 😀"),
        (1, 3, "user", "Thanks"),
        (1, 4, "assistant", "Gladly"),
    ]
    (row,) = collect_preferences(
        spark,
        chosen[::-1],
        [*prompt_turns, (1, 2, "assistant", "No"), (1, 3, "user", "Thanks")],
    )
    assert (
        row.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nRain? 🌧<|im_end|>\n"
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert get_masked_spans(row, "chosen") == ["Yes 😀<|im_end|>", "Gladly<|im_end|>"]
    assert get_masked_spans(row, "rejected") == ["No<|im_end|>"]
    assert (
        row.prompt_turns,
        row.chosen_turns,
        row.rejected_turns,
        row.usable,
        row.has_marks,
    ) == (2, 3, 2, True, False)


def test_concatenated_parts_of_random_pairs_match_reference_rendering(spark):
    rng = random.Random(0)

    def make_turns(limit):
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["a", "bé"]))
            for _ in range(rng.randrange(limit))
        ]

    def render_turns(turns):
        return "".join(f"<{role}:{text}>\n" for role, text in turns)

    pairs = [
        (prefix + make_turns(12), prefix + make_turns(12))
        for prefix in (make_turns(12) for _ in range(80))
    ]
    rows_per_side = (
        [
            (conv_id, turn, *message)
            for conv_id, pair in enumerate(pairs)
            for turn, message in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    rows = collect_preferences(
        spark, *rows_per_side, template=SHORT_TEMPLATE, turns_per_part=5
    )
    for conv_id, pair in enumerate(pairs):
        parts, prefix = [
            row for row in rows if row.conv_id == conv_id
        ], os.path.commonprefix(pair)
        assert "".join(part.prompt for part in parts) == render_turns(prefix)
        for side, completion in zip(
            ("chosen", "rejected"),
            (conversation[len(prefix) :] for conversation in pair),
        ):
            assert "".join(part[side] for part in parts) == render_turns(completion)
            responses = [f"{text}>" for role, text in completion if role == "assistant"]
            assert [
                text for part in parts for text in get_masked_spans(part, side)
            ] == responses


def test_handles_edge_case_pairs(spark):
    long_text = "x" * 500_000
    tied_turns = [(3, 0, "user", "b"), (3, 0, "user", "a"), (3, None, None, None)]
    chosen = [
        (None, 0, "assistant", long_text),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (2, 0, "user", "<"),
        *tied_turns,
    ]
    rejected = [(None, 0, "assistant", ""), (1, 0, "user", "a"), *tied_turns[1:]]
    rows = collect_preferences(spark, chosen, rejected, template=SHORT_TEMPLATE)
    assert [
        (row.prompt, row.chosen, row.rejected, row.usable, row.has_marks)
        for row in rows
    ] == [
        ("", f"<assistant:{long_text}>\n", "<assistant:>\n", True, False),
        ("<user:a>\n", "", "", False, False),
        ("", "<user:<>\n", "", False, True),
        ("<:>\n<user:a>\n", "<user:b>\n", "", False, False),
    ]


def test_pair_with_null_id_stays_diverged_after_first_part(spark):
    chosen, rejected = (
        [(None, 0, "assistant", response), (None, 1, "user", "same")]
        for response in "ab"
    )
    rows = collect_preferences(
        spark, chosen, rejected, template=SHORT_TEMPLATE, turns_per_part=1
    )
    assert [(row.prompt, row.chosen) for row in rows] == [
        ("", "<assistant:a>\n"),
        ("", "<user:same>\n"),
    ]


def test_format_pairs_matches_format_preferences_without_shuffle(spark):
    user_turn = ("user", "Rain? 🌧")
    pairs = [
        (
            [user_turn, ("assistant", "Yes"), user_turn],
            [user_turn, ("assistant", "x" * 100_000), user_turn],
        ),
        ([user_turn], [user_turn]),
        ([user_turn, ("assistant", "<")], None),
        ([None, (None, "a")], [("", None), ("user", None)]),
    ]
    turns_type = "array<struct<role string, content string>>"
    schema = f"conv_id long, chosen {turns_type}, rejected {turns_type}"
    pairs_df = create_literal_table(
        spark, [(conv_id, *pair) for conv_id, pair in enumerate(pairs)], schema
    )
    formatted_df = format_pairs(
        with_conflicting_columns(pairs_df, "prompt prompt_turns shared"),
        SHORT_TEMPLATE,
        text_field="content",
    )
    rows_per_side = (
        [
            (conv_id, turn, *(message or ("", "")))
            for conv_id, pair in enumerate(pairs)
            for turn, message in enumerate(pair[side] or [])
        ]
        for side in (0, 1)
    )
    expected = [
        row[2:]
        for row in collect_preferences(spark, *rows_per_side, template=SHORT_TEMPLATE)
    ]
    assert (
        list(map(tuple, formatted_df.select(*FORMATTED_COLUMNS).collect())) == expected
    )
    assert {row.shared for row in formatted_df.collect()} == {"extra"}
    assert count_shuffles(formatted_df) == 0
    assert format_pairs(pairs_df.limit(0), text_field="content").collect() == []


def test_empty_input_returns_no_rows(spark):
    assert collect_preferences(spark, [], []) == []
