"""Refit schedule for the periodic models: refit dates, training windows and the fit that serves each day.

All three are derived arithmetically from the day index. Fits do not depend on each other, so they run in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillcast.settings import WARM_UP_DAYS, ForecastSettings


@dataclass(frozen=True)
class RefitCalendar:
    """Schedules refits at the end of warm-up and every ``refit_days`` after, on up to ``history_days`` trailing days.

    Either field may be a column name instead of a number, so that one query plan can evaluate several settings.
    """

    refit_days: int | str
    history_days: int | str

    @classmethod
    def of(cls, settings: ForecastSettings) -> RefitCalendar:
        """Create a calendar from forecast settings."""
        return cls(settings.refit_days, settings.history_days)

    @property
    def fit_keys(self) -> list[str]:
        """The columns that identify a fit."""
        setting_columns = [
            field
            for field in (self.refit_days, self.history_days)
            if isinstance(field, str)
        ]
        return [*setting_columns, "category", "fit_date"]

    def serving_fit_date(self) -> Column:
        """Return the latest refit date strictly before each day, since a day is scored before it is trained on."""
        days_since_fit = f"(day_index - {WARM_UP_DAYS + 1}) % {self.refit_days} + 1"
        return expr(
            f"if(day_index > {WARM_UP_DAYS}, date_sub(date, {days_since_fit}), NULL)"
        )

    def with_fits_trained(self, df: DataFrame) -> DataFrame:
        """Keep rows used to train any refit up to ``last_index``, adding their ``first_fit`` and ``last_fit`` dates."""
        first_offset = f"greatest({WARM_UP_DAYS} - day_index, pmod({WARM_UP_DAYS} - day_index, {self.refit_days}))"
        last_offset = f"least({self.history_days} - 1, last_index - day_index)"
        fit_ranges = df.selectExpr(
            "*",
            f"date_add(date, {first_offset}) AS first_fit",
            f"date_add(date, {last_offset}) AS last_fit",
        )
        return fit_ranges.filter("first_fit <= last_fit").withColumn(
            "last_fit",
            expr(
                f"date_sub(last_fit, datediff(last_fit, first_fit) % {self.refit_days})"
            ),
        )

    def each_fit_trained(self) -> Column:
        """Explode to one row per refit date from ``first_fit`` to ``last_fit``."""
        return expr(
            f"explode(sequence(first_fit, last_fit, make_dt_interval({self.refit_days})))"
        )

    def with_log(self, series: DataFrame) -> DataFrame:
        """Add ``history_size``, ``refit_triggered`` and the ``fit_date`` of the model serving each day."""
        days_since_first_fit = f"(day_index - {WARM_UP_DAYS})"
        return series.withColumns(
            {
                "history_size": expr("day_index + 1"),
                "refit_triggered": expr(
                    f"{days_since_first_fit} >= 0 AND {days_since_first_fit} % {self.refit_days} = 0"
                ),
                "fit_date": self.serving_fit_date(),
            }
        )

    def training_windows(self, series: DataFrame) -> DataFrame:
        """Replicate each day once per refit that trains on it, with that refit's ``fit_date``."""
        return self.with_fits_trained(series).select(
            *series.columns, self.each_fit_trained().alias("fit_date")
        )
