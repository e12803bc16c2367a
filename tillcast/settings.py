"""Constants and settings for the forecasting and anomaly detection models."""

from dataclasses import dataclass

# Days of history required before the online model forecasts and the periodic models are first fitted.
WARM_UP_DAYS = 21
# Lag of the seasonal naive baseline, in days.
SEASON_DAYS = 7
# Minimum days of history for a z-score, and the absolute z-score above which an alert is raised.
Z_MIN_DAYS = 10
Z_THRESHOLD = 2.5
# Fraction of training days that an isolation forest labels as anomalous.
CONTAMINATION = 0.05
# Target coverage of the periodic forecast's prediction interval.
INTERVAL_LEVEL = 0.9

# Model names that dashboards depend on.
BASELINE_MODEL = "seasonal_naive_7d"
PERIODIC_MODEL = "prophet"
ONLINE_MODEL = "online_sgd"
PRODUCTION_MODEL = "production_selection"
NO_MODEL = "warmup_unavailable"

# Forecast column for each model, in order of preference for production.
FORECAST_COLUMNS = {
    BASELINE_MODEL: "seasonal_naive_forecast",
    PERIODIC_MODEL: "prophet_forecast",
    ONLINE_MODEL: "online_model_forecast",
}


@dataclass(frozen=True)
class ForecastSettings:
    """Refit interval and training window for the periodic models, and whether the seasonal model is enabled."""

    refit_days: int = 28
    history_days: int = 365
    periodic_forecast: bool = True

    def __post_init__(self) -> None:
        if self.refit_days < 1:
            raise ValueError(f"refit_days must be at least 1, got {self.refit_days}")
        if self.history_days < WARM_UP_DAYS:
            raise ValueError(
                f"history_days must be at least {WARM_UP_DAYS}, got {self.history_days}"
            )


DEFAULT_SETTINGS = ForecastSettings()
