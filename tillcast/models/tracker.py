"""Per-category model state that can be persisted in a state table or a streaming state store."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

from tillcast.models import forest, online, seasonal
from tillcast.settings import SEASON_DAYS, WARM_UP_DAYS, ForecastSettings

STATE_SCHEMA = (
    "last_day int, n_days int, mean_units double, m2 double, weights array<double>, last_refit_day int, "
    "recent_units array<double>, recent_revenue array<double>, recent_prices array<double>, "
    "seasonal_fit array<double>, forest_fit binary"
)
DAILY_RESULT_SCHEMA = (
    "day int, day_index int, units_sold double, revenue double, n_transactions bigint, past_mean double, "
    "past_stddev double, seasonal_naive_forecast double, online_model_forecast double, prophet_forecast double, "
    "isolation_forest_flag boolean"
)


def _weekday(epoch_day):
    """Return the weekday, with Monday as 0. Epoch day 0 (1970-01-01) was a Thursday."""
    return (epoch_day + 3) % 7


def _add_forest_flags(
    results: list[dict], points: list[tuple], trees: forest.IsolationForest | None
) -> list[dict]:
    """Add ``isolation_forest_flag`` to days that share a model. Scoring a batch costs little more than one day."""
    flags = (
        forest.score(trees, np.array(points)) > trees.threshold
        if trees and points
        else [False] * len(points)
    )
    return [
        result | {"isolation_forest_flag": bool(flag)}
        for result, flag in zip(results, flags)
    ]


@dataclass
class CategoryTracker:
    """Bounded-size model state for one category. Fields match ``STATE_SCHEMA``; days count from 1970-01-01."""

    last_day: int | None = None
    n_days: int = 0
    mean_units: float = 0.0
    m2: float = 0.0
    weights: list[float] = field(default_factory=lambda: list(online.INITIAL_WEIGHTS))
    last_refit_day: int | None = None
    recent_units: list[float] = field(default_factory=list)
    recent_revenue: list[float] = field(default_factory=list)
    recent_prices: list[float] = field(default_factory=list)
    seasonal_fit: list[float] | None = None
    forest_fit: bytes | None = None

    def advance(
        self, daily_sales: Iterable[tuple], settings: ForecastSettings, refit: bool
    ) -> Iterator[dict]:
        """Score, then train on, each day after ``last_day``, zero-filling gaps. Yield ``DAILY_RESULT_SCHEMA`` rows.

        ``daily_sales`` holds ``(day, units, revenue, avg_price, n_transactions)`` tuples. If ``refit`` is false, the
        seasonal model and the forest are not fitted, which is much cheaper.
        """
        sales_by_day = {day: metrics for day, *metrics in daily_sales}
        if not sales_by_day:
            return
        saved_trees = trees = self.forest_fit and forest.from_bytes(self.forest_fit)
        results, points = [], []
        for day in range(
            min(sales_by_day) if self.last_day is None else self.last_day + 1,
            max(sales_by_day) + 1,
        ):
            units, revenue, price, n_transactions = sales_by_day.get(
                day, (0.0, 0.0, 0.0, 0)
            )
            day_index, weekday = self.n_days, _weekday(day)
            prediction, self.weights = online.predict_and_update(
                self.weights, day_index, weekday, units
            )
            points.append((units, revenue, price, weekday))
            results.append(
                {
                    "day": day,
                    "day_index": day_index,
                    "units_sold": units,
                    "revenue": revenue,
                    "n_transactions": n_transactions,
                    "past_mean": self.mean_units,
                    "past_stddev": (self.m2 / max(day_index - 1, 1)) ** 0.5,
                    "seasonal_naive_forecast": (
                        self.recent_units[-SEASON_DAYS]
                        if day_index >= SEASON_DAYS
                        else None
                    ),
                    "online_model_forecast": prediction,
                    "prophet_forecast": self.seasonal_fit
                    and seasonal.predict(self.seasonal_fit, day_index, weekday),
                }
            )
            self._remember(day, units, revenue, price, settings.history_days)
            if (
                day_index >= WARM_UP_DAYS
                and (day_index - WARM_UP_DAYS) % settings.refit_days == 0
            ):
                yield from _add_forest_flags(results, points, trees)
                results, points, self.last_refit_day = [], [], day
                trees = self._refit(settings) if refit else trees
        if trees is not saved_trees:
            self.forest_fit = forest.to_bytes(trees)
        yield from _add_forest_flags(results, points, trees)

    def _remember(
        self, day: int, units: float, revenue: float, price: float, history_days: int
    ) -> None:
        self.last_day, self.n_days = day, self.n_days + 1
        delta = units - self.mean_units
        self.mean_units += delta / self.n_days
        self.m2 += delta * delta * (self.n_days - 1) / self.n_days
        for history, value in (
            (self.recent_units, units),
            (self.recent_revenue, revenue),
            (self.recent_prices, price),
        ):
            history.append(value)
            del history[:-history_days]

    def _refit(self, settings: ForecastSettings) -> forest.IsolationForest:
        offsets = np.arange(1 - len(self.recent_units), 1)
        weekdays = _weekday(self.last_day + offsets)
        units = np.array(self.recent_units)
        if settings.periodic_forecast:
            self.seasonal_fit = seasonal.fit(self.n_days - 1 + offsets, weekdays, units)
        return forest.fit(
            np.column_stack([units, self.recent_revenue, self.recent_prices, weekdays]),
            self.n_days - 1,
        )
