"""Forecast job: build daily forecasts, anomaly flags and a model log from sales lines, without look-ahead."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr, lit

from tillcast.errors import InputError
from tillcast.functions.numbers import is_finite
from tillcast.operators import anomalies, demand, forecasts
from tillcast.operators.refits import RefitCalendar
from tillcast.operators.star import FLAG_COLUMNS, FORECAST_MEASURES, KEY_COLUMNS
from tillcast.plans.cleaning import SALES
from tillcast.plans.workspace import Workspace
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources import scratch
from tillcast.sources.store import Snapshot
from tillcast.sources.tables import read_first_available

log = logging.getLogger(__name__)

DAILY_FORECAST = "daily_forecast"
ANOMALY_FLAGS = "anomaly_flags"
MODEL_LOG = "model_log"
OUTPUT_COLUMNS = {
    DAILY_FORECAST: (*KEY_COLUMNS, *FORECAST_MEASURES, "n_transactions"),
    ANOMALY_FLAGS: (*KEY_COLUMNS, "actual_units", *FLAG_COLUMNS),
    MODEL_LOG: (*KEY_COLUMNS, "day_index", "history_size", "refit_triggered"),
}


def compute_validated_totals(lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialized daily totals and the counts of used and excluded lines.

    Raises ``InputError`` if there are no usable lines or if their totals are not finite.
    """
    classified = demand.to_sales(lines).withColumn("loss", demand.exclusion_reason())
    totals = scratch.materialize(
        demand.sum_by_day(classified, ["loss"]), "daily-totals"
    )
    all_finite = is_finite("units_sold") & is_finite("revenue") & is_finite("avg_price")
    outcomes = (
        demand.with_avg_price(totals)
        .groupBy(expr("coalesce(loss, 'used') AS outcome"))
        .agg(
            F.sum("n_transactions").alias("lines"), bool_and(all_finite).alias("finite")
        )
    )
    stats_by_outcome = {row.outcome: row for row in outcomes.collect()}
    if "bad_revenue" in stats_by_outcome:
        log.warning(
            "%d sales lines are left out because they have no valid revenue",
            stats_by_outcome["bad_revenue"].lines,
        )
    if "used" not in stats_by_outcome:
        raise InputError(
            "the sales table has no line with a date, a category, a quantity and revenue"
        )
    if not stats_by_outcome["used"].finite:
        raise InputError("a day's units, revenue or price are too large to be finite")
    return totals.filter("loss IS NULL"), {
        outcome: row.lines for outcome, row in stats_by_outcome.items()
    }


def score_series(
    series: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the online and periodic forecasts, both anomaly checks and the model log columns to the daily series."""
    calendar = RefitCalendar.of(settings)
    scored = forecasts.with_online_forecast(
        calendar.with_log(anomalies.with_z_scores(series))
    )
    if settings.periodic_forecast:
        fitted_models = forecasts.fit_seasonal(
            calendar.training_windows(series), calendar
        )
        scored = forecasts.apply_seasonal(scored, fitted_models, calendar)
    else:
        scored = scored.withColumn("prophet_forecast", lit(None).cast("double"))
    return anomalies.combine_flags(
        anomalies.with_forest_flags(
            scored, anomalies.compute_forest_scores(series, calendar)
        )
    )


def run_forecast(
    spark: SparkSession,
    output_path: str,
    sales_paths: Sequence[str] = (),
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> Snapshot:
    """Publish the three forecast tables from the first readable table in ``sales_paths``.

    Reads the cleaning job's output if no paths are given.
    """
    workspace = Workspace(spark, output_path)
    with scratch.scope(spark), workspace.forecasts.draft() as draft:
        totals, line_counts = compute_validated_totals(
            read_first_available(spark, sales_paths or [workspace.cleaned.root], SALES)
        )
        scored = score_series(
            demand.build_series_from_totals(totals), settings
        ).withColumnRenamed("units_sold", "actual_units")
        daily_results = scratch.materialize(scored, "scored-days")
        draft.write_all(
            {
                name: daily_results.select(*columns)
                for name, columns in OUTPUT_COLUMNS.items()
            }
        )
        return draft.commit(lines=line_counts)
