"""Readers for input tables."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import InputError
from tillcast.sources import files
from tillcast.sources.store import Store

log = logging.getLogger(__name__)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``, or raise ``InputError`` if it is missing."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise InputError(f"table {name} is missing: nothing at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def _read_candidate(spark: SparkSession, path: str, name: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"', multiLine=True)
    snapshot = Store(spark, path).current()
    return snapshot.read(name) if snapshot.version else spark.read.parquet(path)


def read_first_available(
    spark: SparkSession, candidates: Sequence[str], name: str
) -> DataFrame:
    """Load the first readable candidate path: a store containing ``name``, a Parquet table, or a CSV file."""
    for path in candidates:
        if files.exists(spark, path):
            try:
                return _read_candidate(spark, path, name)
            except (InputError, PySparkException, Py4JJavaError) as error:
                log.warning(
                    "cannot read %s, trying the next candidate: %s", path, error
                )
    raise InputError(f"no readable {name} table among: {', '.join(candidates)}")
