"""Export sales in date order as CSV shards that each fit in a single worksheet."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
)

from tillcast.operators.ranking import with_global_row_number
from tillcast.sources import scratch
from tillcast.sources.store import Snapshot, Store

log = logging.getLogger(__name__)

SHARDS = "sales_shards"
# A worksheet holds 2^20 rows, including the header.
MAX_SHEET_ROWS = 1_048_575


def export_shards(
    sales_df: DataFrame,
    store: Store,
    position_columns: Sequence[str],
    shard_rows: int = MAX_SHEET_ROWS,
) -> Snapshot:
    """Publish one CSV file per ``shard`` of up to ``shard_rows`` rows, sorted by date with nulls last.

    The shard count is recorded in the snapshot's ``info["shards"]``.
    """
    with scratch.scope(store.spark), store.draft() as draft:
        numbered_df = with_global_row_number(
            sales_df,
            [asc_nulls_last("transaction_date"), *map(col, position_columns)],
            "place",
        )
        sharded_df = numbered_df.withColumn(
            "shard", expr(f"int((place - 1) div {shard_rows} + 1)")
        )
        # Convert empty strings to null, since spreadsheets cannot distinguish them from empty cells.
        exprs = [
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in sales_df.dtypes
        ]
        sorted_df = (
            sharded_df.repartition("shard")
            .sortWithinPartitions("shard", "place")
            .selectExpr(*exprs, "shard")
        )
        draft.write(SHARDS, sorted_df, "csv", partition_by="shard")
        num_shards = -(-numbered_df.count() // shard_rows)
        log.info("exported %d shards to %s", num_shards, store.root)
        return draft.commit(shards=num_shards)


def read_shards(snapshot: Snapshot) -> DataFrame:
    """Read the exported rows with their ``shard`` and a ``row_in_shard`` number based on their order in the file."""
    shards_df = snapshot.read(SHARDS).withColumn(
        "serial", monotonically_increasing_id()
    )
    shard_window = Window.partitionBy("shard").orderBy("serial")
    return shards_df.withColumn("row_in_shard", row_number().over(shard_window)).drop(
        "serial"
    )
