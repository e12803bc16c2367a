"""Shuffle large numbers of small records as compressed columnar messages.

The overhead of a Spark row is several times the size of an n-gram count. Records are therefore sharded by their
64-bit key, and a task's records for one shard are batched into a single row. Spark still partitions, shuffles and
groups the rows, and each shard is sized to fit in task memory. High shard counts would make these rows small again,
so records are then routed in two hops: first to a relay that merges the tasks' output for a range of shards, and then
to the destination shard.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.llm.arrays import runs
from tillcast.llm.frames import SHUFFLE_CLEANUP_CONF
from tillcast.session import setting
from tillcast.sources.files import ManagedFolder
from tillcast.sources.scratch import WRITE_OPTIONS, new_scratch_path

MESSAGE_SCHEMA = "kind string, sweep int, cell int, sender int, size bigint, columns map<string, binary>"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "sweep": pa.int32(),
        "cell": pa.int32(),
        "sender": pa.int32(),
        "size": pa.int64(),
        "columns": pa.map_(pa.string(), pa.binary()),
    }
)
# Message rows are large and already compressed.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class Message(NamedTuple):
    """A columnar batch of records for one shard. ``size`` is a count Spark can sum without decoding the payload."""

    kind: str
    cell: int
    columns: dict[str, np.ndarray]
    sender: int = 0
    sweep: int = 0
    size: int = 0


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array of hashes (unsigned), counts or indices (signed, non-negative), or floats."""
    dtype = values.dtype
    is_sorted = values.dtype.kind in "iu" and bool((values[1:] >= values[:-1]).all())
    if is_sorted:
        values = np.diff(values, prepend=dtype.type(0))
    if dtype.kind == "i":
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
    # Unsorted hashes only compress when whole values repeat. Everything else benefits from byte shuffling.
    n_planes = 1 if dtype.kind == "u" and not is_sorted else values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, n_planes).T.tobytes()
    return bytes(
        [ord(dtype.char), ord(values.dtype.char), n_planes, is_sorted]
    ) + zstandard.compress(data, 1)


def decompress_array(payload: bytes) -> np.ndarray:
    """Decompress the output of ``compress_array``."""
    dtype, stored_dtype, n_planes, is_sorted = payload[:4]
    data = np.frombuffer(zstandard.decompress(payload[4:]), np.uint8).reshape(
        n_planes, -1
    )
    values = (
        np.stack(data, axis=1)
        .ravel()
        .view(chr(stored_dtype))
        .astype(chr(dtype), copy=False)
    )
    return np.cumsum(values) if is_sorted else values


def _split_by_shard(
    kind: str,
    cells: np.ndarray,
    columns: dict[str, np.ndarray],
    sender: int,
    sweep: int,
) -> Iterator[Message]:
    for start, length in zip(*runs(cells)):
        shard_columns = {
            name: values[start : start + length] for name, values in columns.items()
        }
        yield Message(kind, int(cells[start]), shard_columns, sender, sweep)


@dataclass(frozen=True)
class ShardPartitioner:
    """Assigns records to shards. If ``count`` exceeds ``fan_out``, messages must pass through ``relay_messages``."""

    count: int
    fan_out: int

    @property
    def span(self) -> int:
        """Number of consecutive shards that share a set of relays."""
        return 1 if self.count <= self.fan_out else isqrt(self.count) + 1

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash. The mapping preserves sort order."""
        return ((keys >> 32) * self.count >> 32).view(np.int64)

    def deal(
        self,
        kind: str,
        shard_ids: np.ndarray,
        columns: dict[str, np.ndarray],
        sender: int,
        sweep: int = 0,
    ) -> Iterator[Message]:
        """Split records into messages for their shards or relays. Records must be sorted by shard id."""
        if self.span > 1:
            columns = columns | {"cell": shard_ids}
            shard_ids = shard_ids - shard_ids % self.span + sender % self.span
        return _split_by_shard(kind, shard_ids, columns, sender, sweep)


def serialize_messages(messages: Iterable[Message]) -> Iterator[pa.RecordBatch]:
    """Serialise messages to record batches matching ``MESSAGE_SCHEMA``."""
    rows = (
        message._replace(
            columns={
                name: compress_array(values) for name, values in message.columns.items()
            }
        )._asdict()
        for message in messages
    )
    return (
        pa.RecordBatch.from_pylist(list(batch), MESSAGE_ARROW_SCHEMA)
        for batch in batched(rows, 256)
    )


class ShardInbox:
    """All messages for one shard, deserialised lazily in sender order."""

    def __init__(self, rows: pa.Table):
        self.cell = rows["cell"][0].as_py()
        self._rows = rows

    def parcels(self, kind: str, sweep: int = 0) -> Iterator[Message]:
        """Yield the messages with the given kind and sweep."""
        rows = self._rows
        matches = np.flatnonzero(
            pc.and_(pc.equal(rows["kind"], kind), pc.equal(rows["sweep"], sweep))
        )
        for sender, row_idx in sorted(
            zip(rows["sender"].take(matches).to_pylist(), matches.tolist())
        ):
            columns = {
                name: decompress_array(payload)
                for name, payload in rows["columns"][row_idx].as_py()
            }
            yield Message(kind, self.cell, columns, sender, sweep)

    def topics(self) -> set[tuple[str, int]]:
        """Return the distinct ``(kind, sweep)`` pairs in the inbox."""
        return set(zip(self._rows["kind"].to_pylist(), self._rows["sweep"].to_pylist()))

    def columns(self, kind: str, *names: str, sweep: int = 0) -> list[np.ndarray]:
        """Concatenate columns of matching messages, by sender and then send order. ``names`` may include ``sender``."""
        chunks = defaultdict(list)
        for message in self.parcels(kind, sweep):
            columns = {
                "sender": np.broadcast_to(
                    message.sender, len(message.columns[names[0]])
                )
            } | message.columns
            for name in {*names} | {"sender"} & message.columns.keys():
                chunks[name].append(columns[name])
        order = (
            np.argsort(np.concatenate(chunks["sender"]), kind="stable")
            if "sender" in chunks
            else slice(None)
        )
        return [
            np.concatenate(chunks.pop(name, [np.zeros(0, np.int64)]))[order]
            for name in names
        ]


def map_shards(
    messages: DataFrame,
    cells: int,
    shard_fn: Callable[[ShardInbox], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard's inbox, using one partition per shard."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            yield from shard_fn(ShardInbox(pa.Table.from_batches(shard_batches)))

    return messages.repartitionById(cells, "cell").mapInArrow(process_partition, schema)


def run_superstep(
    messages: DataFrame, cells: int, step_fn: Callable[[ShardInbox], Iterator[Message]]
) -> DataFrame:
    """Apply ``step_fn`` to each shard's inbox and return the outgoing messages."""
    return map_shards(
        messages,
        cells,
        lambda delivery: serialize_messages(step_fn(delivery)),
        MESSAGE_SCHEMA,
    )


def _relay_shard(delivery: ShardInbox) -> Iterator[Message]:
    for kind, sweep in sorted(delivery.topics()):
        names = [*next(delivery.parcels(kind, sweep)).columns, "sender"]
        columns = dict(zip(names, delivery.columns(kind, *names, sweep=sweep)))
        order = np.argsort(columns["cell"], kind="stable")
        columns = {name: values[order] for name, values in columns.items()}
        yield from _split_by_shard(
            kind, columns.pop("cell"), columns, delivery.cell, sweep
        )


def relay_messages(messages: DataFrame, cells: ShardPartitioner) -> DataFrame:
    """Forward messages from ``ShardPartitioner.deal`` to their destination shards if a second hop is needed."""
    return (
        messages
        if cells.span == 1
        else run_superstep(messages, cells.count + cells.span, _relay_shard)
    )


class MessageCheckpoint:
    """Messages eagerly materialised in the shared checkpoint directory, or under ``path`` if given."""

    def __init__(self, messages: DataFrame, path: str | None = None):
        spark = messages.sparkSession
        self._folder = ManagedFolder(
            spark, path or new_scratch_path(spark, "step"), "parcels"
        )
        path = f"{self._folder.path}/rows"
        with setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
            messages.write.options(**WRITE_OPTIONS, **LARGE_ROW_WRITE_OPTIONS).parquet(
                path
            )
        self._table = spark.read.schema(MESSAGE_SCHEMA).parquet(path)

    def __getitem__(self, kind: str) -> DataFrame:
        return self._table.filter(col("kind") == kind)

    def sizes(self) -> dict[str, int]:
        """Return the total ``size`` for each message kind."""
        return dict(self._table.groupBy("kind").sum("size").collect())

    def discard(self) -> None:
        """Delete the checkpoint files. Call this only once nothing will read them again."""
        self._folder.remove()
