"""Audit formatted windows to verify that they contain every turn and training target exactly once."""

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.chat_template import parse_turns, unescape
from tillcast.llm.words import iter_text_blocks

DIGEST_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_windows bigint"""
READ_COLUMNS = (
    "conv_id",
    "section",
    "window",
    "text",
    "n_repeated",
    "loss_spans",
    "ends_section",
    "only_section",
)
MAX_WINDOWS_IN_MEMORY = 256


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in islice(
            parse_turns(window["text"]), window["n_repeated"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            totals["loss_chars"] += len(target)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[object, Iterator[dict]]]:
    """Group consecutive rows by ``conv_id`` into ``(conv_id, rows)`` pairs."""
    rows = (
        row
        for batch in batches
        for block in iter_text_blocks(batch["text"])
        for row in batch[block].to_pylist()
    )
    return groupby(rows, key=lambda row: row["conv_id"])


def _digest_if_complete(run: Iterator[dict]) -> Iterable[dict]:
    """Return the digest if ``run`` is a complete, ordered conversation that fits in the buffer, or else its rows."""
    head = list(islice(run, MAX_WINDOWS_IN_MEMORY))
    in_order = all(window["window"] == index for index, window in enumerate(head))
    return (
        [_compute_digest(head)]
        if in_order and head[-1]["ends_section"] and head[-1]["only_section"]
        else chain(head, run)
    )


def _digest_remaining(run: Iterator[dict]) -> Iterable[dict]:
    first = next(run)
    return [first if first["text"] is None else _compute_digest(chain([first], run))]


def _map_conversations(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            {"conv_id": conv_id, **result}
            for conv_id, run in _group_by_conversation(batches)
            for result in func(run)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(results, 1024)
        )

    return df.mapInArrow(map_partition, schema)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests of the new turns and of the text covered by loss spans.

    Turns are parsed from the formatted text and hashed as role and text, each followed by a newline. Windows may be
    in any order. Short conversations that are complete and ordered within a partition are hashed map-side, so only
    the text of the rest is shuffled. SHA-256 cannot be parallelized, so each remaining conversation is streamed
    through a single task without being held in memory.
    """
    digest_schema = StructType.fromDDL(DIGEST_SCHEMA)
    windows = windows.select(*READ_COLUMNS)
    reduced_df = _map_conversations(
        windows,
        _digest_if_complete,
        StructType([*windows.schema.toNullable(), *digest_schema]),
    )
    sorted_df = reduced_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    return _map_conversations(
        sorted_df,
        _digest_remaining,
        StructType([windows.schema["conv_id"], *digest_schema]),
    )
