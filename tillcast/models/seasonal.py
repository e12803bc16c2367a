"""Seasonal forecast model: a linear trend plus one level per weekday, fitted by ridge regression.

The slope is estimated within weekdays, so weekly seasonality cannot bias it. Batch jobs fit this model with Spark
aggregates (``operators.forecasts.fit_seasonal``); this NumPy equivalent is used for persisted and streaming state.
"""

import numpy as np

# The sum of squared day offsets in a 90-day window. It shrinks the slope by half at 90 days, only slightly at a year,
# and almost to zero in the first three weeks, which are too little history to extrapolate a month ahead.
TREND_PENALTY = 90**3 / 12
# Shrink each weekday's level towards the overall mean by adding this many pseudo-observations at that mean.
WEEKDAY_PENALTY = 2.0


def fit(day_index: np.ndarray, weekday: np.ndarray, units: np.ndarray) -> list[float]:
    """Fit the model and return each weekday's level at day 0 (Monday first), followed by the slope."""
    day_counts = np.bincount(weekday)
    offsets = day_index - (np.bincount(weekday, day_index) / day_counts)[weekday]
    slope = offsets @ units / (offsets @ offsets + TREND_PENALTY)
    detrended = units - slope * day_index
    levels = (np.bincount(weekday, detrended) + WEEKDAY_PENALTY * detrended.mean()) / (
        day_counts + WEEKDAY_PENALTY
    )
    return [*levels.tolist(), float(slope)]


def predict(model: list[float], day_index: int, weekday: int) -> float:
    """Return the fitted model's forecast for one day."""
    return model[weekday] + model[-1] * day_index
