"""Locking, timeouts and retries for scheduled pipeline runs."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import count
from time import sleep
from typing import TypeVar

from pyspark.sql import SparkSession

from tillcast.errors import ConcurrentRunError, InputError, StageError
from tillcast.sources.journal import CommitLog

log = logging.getLogger(__name__)

STALE_LOCK_TIMEOUT = timedelta(hours=24)
MAX_BACKOFF_SECONDS = 120
_CANCEL_INTERVAL_SECONDS = 0.05

Result = TypeVar("Result")


class RunLock:
    """Prevent concurrent runs. The latest commit log record identifies the holder, so a takeover needs no deletes."""

    def __init__(self, commit_log: CommitLog, run_id: str, now: datetime):
        """Acquire the lock. Raise if another run holds it and has not exceeded ``STALE_LOCK_TIMEOUT``."""
        version, lock_state = commit_log.latest()
        if lock_state.get("held_by"):
            if now - datetime.fromisoformat(lock_state["since"]) <= STALE_LOCK_TIMEOUT:
                raise ConcurrentRunError(
                    f"run {lock_state['held_by']} has held the lock since {lock_state['since']}"
                )
            log.warning(
                "taking over the lock that run %s abandoned", lock_state["held_by"]
            )
        self._journal = commit_log
        self._number = commit_log.append(
            {"held_by": run_id, "since": now.isoformat()}, after=version
        )

    def release(self) -> None:
        """Release the lock, unless another run has taken it over."""
        try:
            self._journal.append({"held_by": None}, after=self._number)
        except ConcurrentRunError:
            log.warning("another run took over the lock before this one ended")


def release_stale_lock(commit_log: CommitLog, run_id: str) -> None:
    """Release the lock of a terminated run. Checking ``run_id`` avoids releasing a newer run's lock."""
    version, lock_state = commit_log.latest()
    if lock_state.get("held_by") != run_id:
        raise InputError(f"run {run_id} does not hold the lock")
    commit_log.append({"held_by": None}, after=version)


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """On timeout, cancel only this block's Spark jobs and re-raise the resulting failure as ``TimeoutError``."""
    sc = spark.sparkContext
    job_tag = f"tillcast-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(
            _CANCEL_INTERVAL_SECONDS if timed_out.is_set() else seconds
        ):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"not finished within {seconds} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


@dataclass(frozen=True)
class StagePolicy:
    """Timeout, retry count and linear backoff settings for a pipeline stage."""

    timeout_seconds: float = 12 * 3600
    retries: int = 1
    wait_seconds: float = 30

    def __post_init__(self) -> None:
        if self.timeout_seconds <= 0:
            raise ValueError("the timeout must be positive")
        if self.retries < 0 or self.wait_seconds < 0:
            raise ValueError(
                "the number of retries and the wait before them cannot be negative"
            )

    def run(
        self, spark: SparkSession, stage_name: str, stage_fn: Callable[[], Result]
    ) -> Result:
        """Run an idempotent stage. All failures are retryable, since even a missing input may just be late."""
        for attempt in count(1):
            log.info(
                "stage %s starts, attempt %d of %d",
                stage_name,
                attempt,
                self.retries + 1,
            )
            try:
                with time_limit(spark, self.timeout_seconds):
                    return stage_fn()
            except Exception as error:
                if attempt > self.retries:
                    raise StageError(stage_name, error) from error
                log.warning(
                    "stage %s failed and will be tried again: %s", stage_name, error
                )
                sleep(min(self.wait_seconds * attempt, MAX_BACKOFF_SECONDS))
