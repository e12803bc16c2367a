"""Three-stage pipeline from raw files to the published star schema. Each stage reads the previous stage's output."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillcast.errors import InputError, StageError
from tillcast.operators.headers import Aliases
from tillcast.operators.records import Inbox
from tillcast.plans.cleaning import run_cleaning
from tillcast.plans.export import run_export
from tillcast.plans.forecasting import ANOMALY_FLAGS, DAILY_FORECAST, run_forecast
from tillcast.plans.workspace import Workspace
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.store import Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rebuild:
    """A full rebuild and its inputs. Each stage can run independently, and a rerun replaces its previous output.

    ``sales`` lists tables to forecast from instead of the cleaned sales table.
    """

    workspace: Workspace
    inbox: str | Inbox | None = None
    aliases: Aliases | None = None
    sales: Sequence[str] = ()
    settings: ForecastSettings = DEFAULT_SETTINGS

    def required_inbox(self) -> str | Inbox:
        """Return the inbox, or raise ``InputError`` if none was provided."""
        if self.inbox is None:
            raise InputError("cleaning needs an inbox")
        return self.inbox

    def clean(self) -> Snapshot:
        """Publish the cleaned sales table."""
        return run_cleaning(
            self.workspace.spark,
            self.required_inbox(),
            self.workspace.root,
            self.aliases,
        )

    def forecast(self) -> Snapshot:
        """Publish daily forecasts, anomaly flags and the model log."""
        return run_forecast(
            self.workspace.spark, self.workspace.root, self.sales, self.settings
        )

    def forecasts_and_flags(self) -> tuple[DataFrame, DataFrame]:
        """Read the daily forecasts and anomaly flags published by the forecast stage."""
        snapshot = self.workspace.forecasts.current()
        return snapshot.read(DAILY_FORECAST), snapshot.read(ANOMALY_FLAGS)

    def export(self, validate: bool = False) -> Snapshot:
        """Publish the star schema and expose it to the dashboard. ``anomaly_type`` is null on days with no anomaly."""
        forecasts, flags = self.forecasts_and_flags()
        flags = flags.withColumn("anomaly_type", expr("nullif(anomaly_type, '')"))
        snapshot = run_export(forecasts, flags, self.workspace.published, validate)
        self.workspace.dashboard.show(snapshot)
        return snapshot

    def run(self) -> Snapshot:
        """Run all stages in order, stopping at the first failure."""
        for stage in (self.clean, self.forecast, self.export):
            log.info("stage %s starts", stage.__name__)
            try:
                stage()
            except Exception as error:
                raise StageError(stage.__name__, error) from error
        return self.workspace.published.current()
