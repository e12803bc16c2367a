"""Format conversations as token-budgeted training windows without splitting turns.

Conversations are first split into sections of consecutive turn numbers, so that very long ones are distributed across
tasks. Each section gets copies of the system turn and the preceding turns, and is then windowed independently.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.chat_template import END_OF_TURN, escape, format_header
from tillcast.llm.spans import SPANS_TYPE
from tillcast.llm.tokens import TokenizerFile
from tillcast.llm.words import iter_text_blocks
from tillcast.operators.lookups import null_safe_join

SYSTEM, ASSISTANT = "system", "assistant"
LAST_TURN = 2**63 - 1
TURNS_IN_MEMORY = 4096
WINDOWS = f"""section bigint, window int, text string, n_tokens bigint, n_repeated int, n_new int,
    loss_spans {SPANS_TYPE}, over_budget boolean, ends_section boolean, only_section boolean"""


@dataclass(frozen=True)
class WindowBudget:
    """Limits on tokens per window, repeated history per window, and turn numbers per section."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 256

    def __post_init__(self) -> None:
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.section_turns
        ):
            raise ValueError(
                f"a window needs tokens, and less history than a section has turns: {self}"
            )


class Turn(NamedTuple):
    """A formatted turn. ``body`` is the offset after the header; ``copy`` marks a turn from an earlier section."""

    role: str
    text: str
    body: int
    tokens: int
    copy: bool


def _build_window(
    context_turns: list[Turn], new_turns: list[Turn], budget: WindowBudget
) -> dict:
    turns = context_turns + new_turns
    offsets = list(accumulate((len(turn.text) for turn in turns), initial=0))[
        len(context_turns) :
    ]
    n_tokens = sum(turn.tokens for turn in turns)
    return {
        "text": "".join(turn.text for turn in turns),
        "n_tokens": n_tokens,
        "n_repeated": len(context_turns),
        "n_new": len(new_turns),
        "loss_spans": [
            (offset + turn.body, offset + len(turn.text) - len(END_OF_TURN))
            for turn, offset in zip(new_turns, offsets)
            if turn.role == ASSISTANT
        ],
        "over_budget": n_tokens > budget.tokens,
    }


def build_windows(section: Iterable[Turn], budget: WindowBudget) -> Iterator[dict]:
    """Yield the windows of one section, using prefix sums of token counts to find history and window boundaries."""
    system_turn, turns = None, []
    for batch in batched(section, TURNS_IN_MEMORY):
        turns = turns[max(0, len(turns) - budget.history_turns) :]
        start = len(turns) + sum(turn.copy for turn in batch)
        turns += batch
        offsets = list(accumulate((turn.tokens for turn in turns), initial=0))
        consumed = turns[:start]
        while True:
            system_turn = system_turn or next(
                (turn for turn in consumed if turn.role == SYSTEM), None
            )
            if start == len(turns):
                break
            available_tokens = budget.tokens - (
                system_turn.tokens if system_turn else 0
            )
            history_budget = min(
                budget.history_tokens, available_tokens - turns[start].tokens
            )
            history_start = bisect_left(
                offsets,
                offsets[start] - history_budget,
                max(0, start - budget.history_turns),
                start,
            )
            history = [
                turn for turn in turns[history_start:start] if turn is not system_turn
            ]
            available_tokens -= sum(turn.tokens for turn in history)
            end = max(
                start + 1, bisect_right(offsets, offsets[start] + available_tokens) - 1
            )
            consumed, start = turns[start:end], end
            yield _build_window(
                [system_turn] * bool(system_turn) + history, consumed, budget
            )


def _format_turns(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile
) -> Iterator[tuple]:
    """Yield ``((conv_id, section), turn)`` for each row. The turn is None for multi-section marker rows."""
    encoder = None
    for batch in batches:
        encoder = encoder or tokenizer.open()
        for block in iter_text_blocks(batch["text"]):
            rows = batch[block].to_pylist()
            headers = [format_header(row["role"]) for row in rows]
            texts = [
                header + escape(row["text"]) + END_OF_TURN
                for header, row in zip(headers, rows)
            ]
            token_counts = encoder.encode(pa.array(texts))[1].tolist()
            for row, header, text, n_tokens in zip(rows, headers, texts, token_counts):
                turn = (
                    None
                    if row["turn"] is None
                    else Turn(row["role"], text, len(header), n_tokens, row["copy"])
                )
                yield (row["conv_id"], row["section"]), turn


def _enumerate_windows(
    turns: Iterator[Turn | None], budget: WindowBudget
) -> Iterator[dict]:
    first = next(turns)
    windows = build_windows(chain([first], turns) if first else turns, budget)
    for index, (window, next_window) in enumerate(pairwise(chain(windows, [None]))):
        yield {
            "window": index,
            **window,
            "ends_section": next_window is None,
            "only_section": first is not None,
        }


def _format_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    budget: WindowBudget,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    windows = (
        {"conv_id": conv_id, "section": section, **window}
        for (conv_id, section), turns in groupby(
            _format_turns(batches, tokenizer), key=lambda entry: entry[0]
        )
        for window in _enumerate_windows((turn for _, turn in turns), budget)
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(windows, 1024)
    )


def _assign_sections(conversations: DataFrame, budget: WindowBudget) -> DataFrame:
    turns = conversations.selectExpr(
        "conv_id",
        f"coalesce(turn, {LAST_TURN}) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    section_size = budget.section_turns
    turns = turns.selectExpr(
        "*", f"turn div {section_size} - int(turn % {section_size} < 0) AS home"
    )
    is_history = f"pmod(turn, {section_size}) >= {section_size - budget.history_turns} AND turn < {LAST_TURN}"
    assigned_turns = turns.selectExpr(
        "*", f"explode(sequence(home, home + int({is_history}))) AS section"
    )
    system_turns = (
        turns.where(col("role") == SYSTEM)
        .groupBy("conv_id")
        .agg(F.min(struct(*turns.columns[1:])).alias("first"))
    )
    sections = turns.selectExpr("conv_id", "home AS section").distinct()
    system_copies = null_safe_join(
        sections, system_turns.select("conv_id", "first.*"), ["conv_id"]
    ).where("section > home")
    # A system turn at the end of its section is already copied to the next section as history.
    system_copies = system_copies.where(f"NOT ({is_history} AND section - 1 = home)")
    # Add a marker row to each section of a multi-section conversation. Its turn number is null, so it sorts first.
    multi_section = sections.groupBy("conv_id").count().where("count > 1").drop("count")
    markers = null_safe_join(
        sections, multi_section, ["conv_id"], "left_semi"
    ).selectExpr("*", "'' AS role", "'' AS text")
    rows = assigned_turns.unionByName(system_copies).unionByName(
        markers, allowMissingColumns=True
    )
    return rows.withColumn("copy", expr("section > home")).drop("home")


def format_chats(
    conversations: DataFrame,
    tokenizer: TokenizerFile,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Pack turns (``conv_id``, ``turn``, ``role``, ``text``) into windows, ordered by ``section`` and ``window``.

    A window's ``text`` contains ``n_repeated`` context turns followed by ``n_new`` new turns. Each turn is new in
    exactly one window. The context is the conversation's first system turn plus as much recent history as fits.
    ``loss_spans`` are the code-point ranges of the new assistant texts, so each is a training target exactly once. A
    turn that does not fit even on its own is kept intact in a window flagged ``over_budget``. ``ends_section`` flags
    the last window of a section, and ``only_section`` flags the windows of single-section conversations.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    schema = StructType([conversations.schema["conv_id"], *StructType.fromDDL(WINDOWS)])
    turns = _assign_sections(conversations, budget).repartition("conv_id", "section")
    format_func = partial(
        _format_partition,
        tokenizer=tokenizer,
        budget=budget,
        schema=to_arrow_schema(schema),
    )
    return turns.sortWithinPartitions(
        "conv_id", "section", "turn", "role", "text"
    ).mapInArrow(format_func, schema)
