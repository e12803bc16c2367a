"""An append-only log of numbered JSON files that backs table versions, locks and run status."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from tillcast.errors import ConcurrentRunError
from tillcast.sources import files


class CommitLog:
    """A log of records numbered consecutively from 1. If writers race for a sequence number, only one succeeds."""

    def __init__(
        self, spark: SparkSession, folder: str, latest_copy: str | None = None
    ):
        """``latest_copy`` is the optional path of a file that mirrors the latest record."""
        self._spark = spark
        self._folder = folder
        self.latest_copy = latest_copy

    def _path(self, seq_num: int) -> str:
        return f"{self._folder}/{seq_num:08d}.json"

    def _is_free(self, seq_num: int) -> bool:
        return not files.exists(self._spark, self._path(seq_num))

    def latest(self) -> tuple[int, dict]:
        """Return the latest sequence number and record, or ``(0, {})`` if the log is empty."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        seq_num = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_free
        )
        return seq_num, self.read(seq_num) if seq_num else {}

    def read(self, seq_num: int) -> dict:
        """Read the record with the given sequence number."""
        return json.loads(files.read_text(self._spark, self._path(seq_num)))

    def append(self, record: dict, after: int) -> int:
        """Append ``record`` at sequence number ``after + 1`` and return that number."""
        payload = json.dumps(record, indent=1, default=str)
        if not files.create_text(self._spark, self._path(after + 1), payload):
            raise ConcurrentRunError(
                f"another run has written to {self._folder} in the meantime"
            )
        if self.latest_copy:
            files.update_text(self._spark, self.latest_copy, payload)
        return after + 1
