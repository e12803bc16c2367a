"""Scheduled refresh job: rebuild under a lock, validate before publishing, and record the run status."""

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from tillcast.operators import validation
from tillcast.plans.export import read_star
from tillcast.plans.rebuild import Rebuild
from tillcast.plans.safeguards import RunLock, StagePolicy
from tillcast.plans.workspace import Workspace

log = logging.getLogger(__name__)

HEALTH = "health"


def check_health(workspace: Workspace) -> dict:
    """Validate the published tables without modifying them and save the results. Raise if any shop is unhealthy."""
    with workspace.health.draft() as draft:
        draft.write(HEALTH, validation.health(read_star(workspace.published.current())))
        return validation.require_healthy(draft.commit().read(HEALTH))


class RefreshJob:
    """A single refresh run. ``run_date`` is used only as a label.

    ``skip_clean`` starts from the existing sales table. ``dry_run`` only validates the published tables and
    writes its status to a separate log.
    """

    def __init__(
        self,
        rebuild: Rebuild,
        run_date: date | None = None,
        *,
        skip_clean: bool = False,
        dry_run: bool = False,
        policy: StagePolicy | None = None,
        clock: Callable[[], datetime] = partial(datetime.now, UTC),
    ):
        self._rebuild = rebuild
        self._workspace = rebuild.workspace
        self._skip_clean = skip_clean
        self._dry_run = dry_run
        self._policy = policy or StagePolicy()
        self._clock = clock
        self._journal = (
            self._workspace.health_status if dry_run else self._workspace.refresh_status
        )
        self._status = {
            "run_id": uuid.uuid4().hex,
            "run_date": run_date or clock().astimezone().date(),
            "mode": "dry_run" if dry_run else "refresh",
        }

    def _record(self, **changes) -> dict:
        self._status |= changes
        self._journal.append(self._status, after=self._journal.latest()[0])
        return self._status

    def _finish(self, status: str, **details) -> dict:
        now = self._clock()
        duration_seconds = round(
            (now - self._status["started_at_utc"]).total_seconds(), 3
        )
        return self._record(
            status=status,
            finished_at_utc=now,
            duration_seconds=duration_seconds,
            **details,
        )

    def begin(self) -> RunLock:
        """Acquire the lock and set the run status to ``running``."""
        lock = RunLock(self._workspace.lock, self._status["run_id"], self._clock())
        self._record(status="running", started_at_utc=self._clock())
        return lock

    def execute(self) -> dict:
        """Run the stages, or only the health check for a dry run, and return the published fact table metrics."""
        if self._dry_run:
            return check_health(self._workspace)
        run_stage = partial(self._policy.run, self._workspace.spark)
        if not self._skip_clean:
            run_stage("clean", self._rebuild.clean)
        run_stage("forecast", self._rebuild.forecast)
        return run_stage("export", partial(self._rebuild.export, validate=True)).info[
            "metrics"
        ]

    def run(self) -> dict:
        """Run the job and return its final status record. Raise only if the lock is held or on an interrupt."""
        lock = self.begin()
        try:
            return self._finish("succeeded", metrics=self.execute())
        except BaseException as error:
            log.error(
                "run %s failed; the last good tables stay published: %s",
                self._status["run_id"],
                error,
            )
            status = self._finish(
                "failed",
                error_type=type(error.__cause__ or error).__name__,
                error=str(error),
            )
            if isinstance(error, Exception):
                return status
            raise
        finally:
            lock.release()
