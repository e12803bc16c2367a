"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once are written there as Parquet. Unlike caching, this survives executor loss,
truncates the lineage of downstream plans, and allows column pruning on every read.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillcast.errors import TillcastError
from tillcast.sources.files import ManagedFolder, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A scan cannot split a row group. Small row groups keep downstream partitions balanced even if the write was skewed.
WRITE_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise TillcastError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, cleaned up with the enclosing ``scope`` or, without one, on application exit."""
    folder = _scope.get()
    if folder is None:
        folder = ManagedFolder(spark, shared_folder(spark), "tillcast")
        folder.remove_on_exit()
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder and return its fully qualified path."""
    return qualify_path(
        spark, ManagedFolder(spark, new_scratch_path(spark, label), "files").path
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the ``with`` block on exit. Results must be published before then."""
    folder = ManagedFolder(spark, shared_folder(spark), "tillcast")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    table: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``table`` to scratch storage and read it back using ``spark``, which defaults to the table's session."""
    spark = spark or table.sparkSession
    path = new_scratch_path(spark, label)
    table.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def materialize_with_metrics(
    table: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict]:
    """Materialize ``table`` and return it with the values of the SQL aggregates observed in the same pass."""
    observation = Observation()
    df = materialize(
        table.observe(
            observation, *(expr(sql).alias(name) for name, sql in metrics.items())
        ),
        label,
    )
    return df, observation.get
