"""Run streaming queries over all available input, writing each micro-batch exactly once.

Each job stores its checkpoint and state next to its output. Rerunning it with the same output resumes from the
checkpoint, so it can be scheduled at any frequency.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillcast.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from tillcast.sources import scratch
from tillcast.sources.store import Draft, Snapshot, Store

# For state that grows with the number of sales and must be kept off the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[Draft, DataFrame], None]


def _start_query(
    writer: DataStreamWriter, spark: SparkSession, defaults: Mapping[str, str]
) -> StreamingQuery:
    """Start a query, temporarily applying ``defaults`` to unset session configs. The query copies them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_until_caught_up(
    writer: DataStreamWriter, store: Store, large_state: bool = False
) -> None:
    defaults = {SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(store.spark))} | (
        ROCKSDB_STATE_CONFIG if large_state else {}
    )
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{store.root}/progress"
    ).trigger(availableNow=True)
    query = _start_query(checkpointed_writer, store.spark, defaults)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(stream_df: DataFrame, store: Store, name: str) -> DataFrame:
    """Append a stream to a table using Spark's built-in file sink, and return the full table."""
    path = f"{store.root}/{name}"
    _run_until_caught_up(
        stream_df.writeStream.format("parquet").option("path", path), store
    )
    if name not in store.current():
        with store.draft() as draft:
            draft.adopt(name, path, StructType.fromDDL(stream_df.schema.toDDL()))
            draft.commit()
    return store.current().read(name)


def publish_batch(
    store: Store, handler: BatchHandler, batch_df: DataFrame, batch_id: int
) -> None:
    """Apply ``handler`` to a micro-batch and commit its changes, unless that batch is already committed."""
    with scratch.scope(store.spark), store.draft() as draft:
        # Materialize replayed batches too, because evaluating a batch is what advances the streaming state.
        materialized_df = scratch.materialize(batch_df, "micro-batch", store.spark)
        if batch_id > draft.info.get("batch_id", -1):
            handler(draft, materialized_df)
            draft.commit(batch_id=batch_id)


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    handler: BatchHandler,
    output_mode: str = "append",
    large_state: bool = False,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Snapshot:
    """Commit one version per micro-batch, or empty tables if the stream has had no input yet.

    ``condense`` is a stateless pre-aggregation applied to each batch before it is materialized for ``handler``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_batch(store, handler, condense(batch_df), batch_id)

    _run_until_caught_up(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        store,
        large_state,
    )
    if not store.current().version:
        with scratch.scope(store.spark), store.draft() as draft:
            handler(draft, condense(store.spark.createDataFrame([], stream_df.schema)))
            draft.commit()
    return store.current()
