"""Tests for preference pair formatting. All conversations are synthetic."""

import re
from itertools import takewhile
from random import Random

import pytest

from millrace.llm.preferences import ChatTemplate, format_preferences
from millrace.sources.tables import create_local_dataframe
from tests.llm.support import add_conflicting_columns
from tests.support import get_executed_plan, count_shuffled_rows

TEMPLATE = ChatTemplate("<", ">", "|")


def create_conversations_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return add_conflicting_columns(df, "chosen", "part", "fork")


def build_expected_pair(chosen, rejected):
    """Return the prompt, both completions, and the text selected by each loss mask."""

    def deduplicate_turns(rows):
        min_by_turn = {}
        for _, turn, role, text in (row for row in rows if row[1] is not None):
            message = (turn, role or "", text or "")
            min_by_turn[turn] = min(message, min_by_turn.get(turn, message))
        return sorted(min_by_turn.values())

    chosen_turns = deduplicate_turns(chosen)
    rejected_turns = deduplicate_turns(rejected)
    prefix_len = len(
        list(
            takewhile(
                lambda pair: pair[0] == pair[1], zip(chosen_turns, rejected_turns)
            )
        )
    )
    parts = (
        chosen_turns[:prefix_len],
        chosen_turns[prefix_len:],
        rejected_turns[prefix_len:],
    )
    return (
        *("".join(f"<{role}>{text}|" for _, role, text in part) for part in parts),
        *(
            [f"{text}|" for _, role, text in part if role == "assistant"]
            for part in parts[1:]
        ),
    )


def test_common_prefix_becomes_prompt_and_loss_mask_selects_only_assistant_turns(spark):
    prefix = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "Sum?"),
    ]
    chosen = [*prefix, (1, 3, "assistant", "4 😀"), (1, 4, "user", "Thanks")]
    rejected = [*prefix, (1, 3, "assistant", "5"), (1, 4, "user", "Thanks")]
    pairs_df = format_preferences(
        create_conversations_df(spark, chosen),
        create_conversations_df(spark, rejected),
        TEMPLATE,
    )
    assert pairs_df.first().asDict() == {
        "conv_id": 1,
        "part": 0,
        "prompt": "<user>Hi 😀|<assistant>Hello|<user>Sum?|",
        "chosen": "<assistant>4 😀|<user>Thanks|",
        "rejected": "<assistant>5|<user>Thanks|",
        "chosen_mask": [(11, 15)],
        "rejected_mask": [(11, 13)],
        "prompt_turns": 3,
        "chosen_turns": 2,
        "rejected_turns": 2,
        "trainable": True,
    }
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(pairs_df))


@pytest.mark.parametrize("turns_per_row", [2, 1024])
def test_edge_case_conversations_match_python_reference_for_any_chunk_size(
    spark, turns_per_row
):
    def random_turns(conv_id, upper_bound):
        choices = (
            [*range(-1, 9), None],
            ["user", "assistant", None],
            ["a", "é😀", "", None],
        )
        return [
            (conv_id, *map(rng.choice, choices))
            for _ in range(rng.randrange(upper_bound))
        ]

    rng, pairs_by_id = Random(1), {}
    for conv_id in [*range(300), None]:
        common = [*random_turns(conv_id, 9), (conv_id, 20, "assistant", "long " * 2000)]
        pairs_by_id[conv_id] = common + random_turns(conv_id, 2), common + random_turns(
            conv_id, 3
        )
    pairs_by_id[0] = pairs_by_id[0][0], []
    input_dfs = (
        create_conversations_df(
            spark, [row for pair in pairs_by_id.values() for row in pair[n]]
        )
        for n in (0, 1)
    )
    parts = sorted(format_preferences(*input_dfs, TEMPLATE, turns_per_row).collect())

    assert {row.conv_id for row in parts} == set(range(300))
    for conv_id in range(300):
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        texts = (
            "".join(row[name] for row in conv_parts)
            for name in ("prompt", "chosen", "rejected")
        )
        target_texts = (
            [
                row[side][start:end]
                for row in conv_parts
                for start, end in row[f"{side}_mask"]
            ]
            for side in ("chosen", "rejected")
        )
        assert (*texts, *target_texts) == build_expected_pair(*pairs_by_id[conv_id])


def test_shuffles_text_once_for_typical_pairs(spark):
    turns_df = create_conversations_df(
        spark,
        [(conv_id, turn, "user", "a") for conv_id in range(50) for turn in (0, 1)],
    )
    assert count_shuffled_rows(format_preferences(turns_df, turns_df), "text") == 200


def test_heavily_duplicated_turn_is_reduced_before_shuffle(spark):
    turns_df = create_conversations_df(
        spark, [(1, 0, "user", f"copy {i}") for i in range(3000)]
    )
    pairs_df = format_preferences(turns_df, turns_df, TEMPLATE)
    assert [row.prompt for row in pairs_df.collect()] == ["<user>copy 0|"]
    assert count_shuffled_rows(pairs_df, "text") < 600


def test_splits_negative_turn_numbers_into_chunks(spark):
    turns_df = create_conversations_df(
        spark, [(1, turn, "user", "a") for turn in range(-10, 0)]
    )
    parts_df = format_preferences(turns_df, turns_df, turns_per_row=4).select(
        "part", "prompt_turns"
    )
    assert sorted(parts_df.collect()) == [(-3, 2), (-2, 4), (-1, 4)]


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(
        create_conversations_df(spark, []), create_conversations_df(spark, [])
    ).isEmpty()
