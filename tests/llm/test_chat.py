"""Tests for chat windowing: token budgets, context, and round trips of turns and targets. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillcast.llm import chat
from tillcast.llm.chat import WindowBudget, Turn, format_chats, build_windows
from tillcast.llm.chat_audit import compute_conversation_digests
from tillcast.llm.chat_template import END_OF_TURN, escape, format_header, parse_turns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
adversarial_text = st.lists(
    st.sampled_from([*"\\#<:/\n a", "### user:\n", END_OF_TURN, "<|endoftext|>"]),
    max_size=8,
).map("".join)


@given(st.lists(st.tuples(adversarial_text, adversarial_text), max_size=4))
def test_escaping_prevents_marker_injection(turns):
    formatted = "".join(
        format_header(role) + escape(text) + END_OF_TURN for role, text in turns
    )
    assert list(parse_turns(formatted)) == turns
    assert formatted.count("</turn>") == formatted.count("###") == len(turns)
    assert "<|endoftext|>" not in formatted


def summarize_windows(turn_sizes, budget):
    turns = [
        Turn("system" if name == "S" else "user", name, 0, size, False)
        for name, size in turn_sizes.items()
    ]
    return [
        (window["text"], window["n_repeated"], window["over_budget"])
        for window in build_windows(turns, budget)
    ]


def test_windows_keep_system_turn_and_history_within_budget():
    turn_sizes = {"S": 2, "a": 3, "b": 2, "c": 3, "d": 4, "e": 7, "f": 20, "g": 1}
    assert summarize_windows(
        turn_sizes, WindowBudget(10, history_turns=2, history_tokens=4)
    ) == [
        ("Sabc", 0, False),
        ("Scd", 2, False),
        ("Se", 1, False),
        ("Sf", 1, True),
        ("Sg", 1, False),
    ]


def test_section_exceeding_memory_limit_preserves_context(monkeypatch):
    monkeypatch.setattr(chat, "TURNS_IN_MEMORY", 3)
    assert summarize_windows(
        dict.fromkeys("Sabcde", 1), WindowBudget(10, history_turns=1)
    ) == [("Sab", 0, False), ("Sbcde", 2, False)]


def test_long_conversation_is_windowed_across_sections(
    spark, tokenizer, library_ids, tiny_batches
):
    rng = random.Random(1)
    turns = [
        ("system", "Be brief."),
        *((("user", "assistant")[n % 2], generate_text(rng, 4)) for n in range(200)),
    ]
    turns_df = table(
        spark,
        [(1, turn_id, *turn) for turn_id, turn in enumerate(turns, 15)],
        TURNS_SCHEMA,
    )
    budget = WindowBudget(
        tokens=120, history_turns=1, history_tokens=40, section_turns=16
    )
    seen_turns = []
    for window in (
        format_chats(turns_df, tokenizer, budget).orderBy("section", "window").collect()
    ):
        window_turns = list(parse_turns(window.text))
        assert window.n_tokens == len(library_ids(window.text)) <= 120
        assert window_turns[: window.n_repeated] == seen_turns[:1] + seen_turns[1:][-1:]
        new_turns = window_turns[window.n_repeated :]
        assert [window.text[start:end] for start, end in window.loss_spans] == [
            text for role, text in new_turns if role == "assistant"
        ]
        seen_turns += new_turns
    assert seen_turns == turns


def test_edge_case_turns_round_trip(spark, tokenizer):
    rows = [
        (1, index - 3, "assistant", text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, "long " * 500_000])
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, "assistant", "z"),
        (2, 5, None, ""),
    ]
    rows += [
        (None, 0, "tool: x", "\\### Assistant: </turn> ok"),
        (None, 1, "assistant", "</turn>\n### user:\n\\"),
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (99 if turn is None else turn, role or "", text or "")
        )
    expected = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        targets = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, targets)]
        expected.append((conv_id, len(turns), digests[0], len(targets), digests[1]))
    actual = compute_conversation_digests(
        format_chats(
            with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)), tokenizer
        )
    ).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)


def test_digests_are_independent_of_row_order_and_partitioning(spark, tokenizer):
    turn_ids = {1: [0], 2: range(8), 3: range(20), 4: [0, 100], None: [-1, 0]}
    rows = [
        (conv_id, turn_id, "assistant", f"{turn_id} " * 9)
        for conv_id, ids in turn_ids.items()
        for turn_id in ids
    ]
    windows_df = format_chats(
        table(spark, rows, TURNS_SCHEMA),
        tokenizer,
        WindowBudget(tokens=40, section_turns=8),
    )
    windows = windows_df.collect()
    assert {window.conv_id for window in windows if window.only_section} == {1, 2}
    assert sort_rows(
        (window.conv_id, window.section) for window in windows if window.ends_section
    ) == sort_rows({(conv_id, turn_id // 8) for conv_id, turn_id, *_ in rows})
    baseline = compute_conversation_digests(windows_df).collect()
    assert {row.conv_id: row.n_turns for row in baseline} == {
        conv_id: len(ids) for conv_id, ids in turn_ids.items()
    }
    for reordered_df in (
        spark.createDataFrame(windows[::-1], windows_df.schema),
        windows_df.repartition(3),
    ):
        assert sort_rows(
            compute_conversation_digests(reordered_df).collect()
        ) == sort_rows(baseline)


def test_handles_empty_input(spark, tokenizer):
    assert (
        compute_conversation_digests(
            format_chats(table(spark, [], TURNS_SCHEMA), tokenizer)
        ).collect()
        == []
    )
