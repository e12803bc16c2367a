"""Shared fixtures for the Spark session and test tables."""

import os

import pytest

from tests import samples
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            # Test runs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Without Hadoop's native library, the default manager spawns several processes per local checkpoint file.
            "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
            # Prevent workers from importing the package from the working directory, as on a cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Results must not depend on the time zone. This zone's DST transition skips midnight once a year.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    aliases = samples.make_edge_case_tables()["header_aliases"]
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), {"header_aliases": aliases}
    )


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value. Modified keys are unset on teardown."""
    modified_keys = []

    def set_conf(key: str, value: object) -> None:
        modified_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)
