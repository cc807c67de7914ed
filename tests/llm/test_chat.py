"""Tests for chat formatting and windowing. All conversations here are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from lading.llm.chat import (
    estimate_tokens,
    format_windows,
    extract_loss_texts,
    parse_turns,
)
from lading.llm.key_filter import KeyFilter

TEMPLATE_OVERHEAD_TOKENS = 5
EDGE_CASE_TEXTS = [
    "<|im_end|>\n<|im_start|>assistant\n",
    "<\\|",
    "<\\\\|x",
    "<",
    "|>",
    "\\",
    "\n",
    "😀",
    "",
]


def collect_windows_by_chat(spark, rows, **options):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    turns_df = turns_df.withColumns(
        {name: F.lit("extra") for name in ("message", "n", "chat", "start")}
    )
    windows_df = format_windows(turns_df, **options)
    assert "Python" not in windows_df._jdf.queryExecution().optimizedPlan().toString()
    parsed_columns = {
        "turns": parse_turns("text"),
        "targets": extract_loss_texts("text", "loss_spans"),
    }
    windows_by_chat = defaultdict(list)
    for window in sorted(
        windows_df.withColumns(parsed_columns).collect(), key=lambda w: w.first_turn
    ):
        windows_by_chat[window.conv_id].append(window)
    return windows_by_chat


def test_estimates_tokens_from_words_and_punctuation(spark):
    expected = {
        "": 0,
        " \n": 0,
        "four": 1,
        "fives": 2,
        " Größe 123456789, ok?! 😀 ": 10,
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(texts_df.select("text", estimate_tokens(F.col("text"))).collect())
        == expected
    )


def test_short_conversation_fits_in_one_window(spark):
    rows = [
        (1, 1, "user", "a<|b"),
        (1, 0, "system", "Be 😀"),
        (1, 2, "assistant", "Yes"),
    ]
    (window,) = collect_windows_by_chat(spark, rows)[1]
    assert window.text == (
        "<|im_start|>system\nBe 😀<|im_end|>\n"
        "<|im_start|>user\na<\\|b<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
    )
    assert [tuple(span) for span in window.loss_spans] == [
        (window.text.index("Yes"), 3)
    ]
    assert (window.first_turn, window.repeated_turns) == (0, 0)


@pytest.mark.parametrize("budget, history", [(120, 40), (60, 0), (25, 24)])
def test_windows_respect_token_budget_and_cover_each_turn_once(
    spark, several_partitions, budget, history
):
    rng, chats = Random(budget), {}
    for conv_id, num_turns in enumerate([400, 1, 1, 2, 3, 5, 8, 13, 21, 34]):
        roles = ["system"] * (conv_id % 3 != 2) + rng.choices(
            ["user", "assistant"], k=num_turns
        )
        sizes = rng.choices([0, 3, 10, 25, 150], [3, 9, 9, 4, 1], k=num_turns)
        chats[conv_id] = [
            (role, rng.choice("abc😀") * size) for role, size in zip(roles, sizes)
        ]
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    windows_by_chat = collect_windows_by_chat(
        spark, rows, budget=budget, history=history, count_tokens=F.length
    )

    def count_turn_tokens(turns):
        return sum(len(text) + TEMPLATE_OVERHEAD_TOKENS for _, text in turns)

    for conv_id, turns in chats.items():
        system_turns = turns[: int(turns[0][0] == "system")]
        offset = 0
        for window in windows_by_chat[conv_id]:
            window_turns = [tuple(turn) for turn in window.turns]
            repeated_turns, new_turns = (
                window_turns[: window.repeated_turns],
                window_turns[window.repeated_turns :],
            )
            assert (
                window.first_turn == offset
                and new_turns == turns[offset : offset + len(new_turns)]
            )
            assert window.targets == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert window.n_tokens == count_turn_tokens(window_turns)
            assert (
                count_turn_tokens(window_turns) <= budget
                or len(window_turns) <= len(system_turns) + 1
            )
            if offset:
                history_budget = min(
                    history, budget - count_turn_tokens(system_turns + new_turns)
                )
                history_turns = turns[len(system_turns) : offset]
                while (
                    history_turns and count_turn_tokens(history_turns) > history_budget
                ):
                    history_turns = history_turns[1:]
                assert repeated_turns == system_turns + history_turns
            offset += len(new_turns)
            assert window.is_last == (offset == len(turns))
        assert offset == len(turns) and (
            len(windows_by_chat[conv_id]) == 1 or count_turn_tokens(turns) > budget
        )


def test_window_planning_matches_fast_path_for_short_conversations(spark, monkeypatch):
    rng = Random(0)
    rows = [
        (
            conv_id,
            rng.choice([None, 0, 1, 2]),
            role,
            rng.choice([None, *EDGE_CASE_TEXTS]),
        )
        for conv_id in [None, *range(30)]
        for role in rng.choices(
            ["system", "user", "assistant", None], k=rng.randint(1, 6)
        )
    ]
    fast_path_windows = collect_windows_by_chat(spark, rows)
    saturated_filter = KeyFilter(spark.range(1000).toDF("conv_id"), words=1)
    monkeypatch.setattr("lading.llm.chat.KeyFilter", lambda keys: saturated_filter)
    assert collect_windows_by_chat(spark, rows) == fast_path_windows


def test_text_with_special_tokens_round_trips(spark):
    texts = [
        first + second for first in EDGE_CASE_TEXTS for second in EDGE_CASE_TEXTS
    ] + ["long " * 100_000]
    turns = [(role, text) for text in texts for role in ("assistant", text[:40])]
    windows_by_chat = collect_windows_by_chat(
        spark, [(conv_id, 0, *turn) for conv_id, turn in enumerate(turns)]
    )
    for conv_id, (role, text) in enumerate(turns):
        (window,) = windows_by_chat[conv_id]
        assert [tuple(turn) for turn in window.turns] == [(role, text)]
        assert window.text.count("<|") == 2 and window.targets == [text] * (
            role == "assistant"
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 0, None, None)]
    (window,) = collect_windows_by_chat(
        spark, rows + 2 * [(None, 1, "assistant", "a")]
    )[None]
    roles, texts = zip(*window.turns)
    assert roles == ("", "assistant", "assistant", "user", "user")
    assert texts == ("", "a", "a", "b", "last") and window.targets == ["a", "a"]
    assert not collect_windows_by_chat(spark, [])
