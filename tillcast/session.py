"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has more stages than fit in the default 100-entry codegen cache, and artifact isolation would force
    # each stream to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. If unset in local mode, use one partition per core instead of 200."""
    if spark.conf.get(
        SHUFFLE_PARTITIONS_KEY, None
    ) is None and spark.sparkContext.master.startswith("local"):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    This keeps small actions from leaving the cluster idle. Failures are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
