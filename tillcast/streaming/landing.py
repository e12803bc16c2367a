"""The landing folder, where typed sales lines arrive as Parquet files in ``arrived_at`` order.

Streams derive event time from the data: a calendar day's delivery is complete once a line with a later arrival date
is read. A micro-batch may therefore end at any point, even in the middle of a delivery.
"""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillcast.errors import InputError
from tillcast.schema import LINE_SCHEMA
from tillcast.sources import files

# By default, Spark's file source ignores files more than a week older than the newest file it has seen.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = LINE_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read all files under ``folder`` as a stream of sales lines, oldest file first."""
    if not files.exists(spark, folder):
        raise InputError(f"the landing folder {folder} does not exist")
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **NO_AGE_LIMIT, **limit)
        .parquet(folder)
    )


def mark_deliveries_complete(spark: SparkSession, folder: str, end_date: date) -> None:
    """Mark deliveries through ``end_date`` as complete, so the last one is processed without waiting for the next.

    Writes a single sentinel row with no sales data and ``arrived_at`` set to the following midnight.
    """
    midnight = lit((end_date + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    spark.range(0, 1, 1, 1).select(midnight.alias("arrived_at")).write.parquet(
        f"{folder}/closed-{uuid.uuid4().hex}"
    )
