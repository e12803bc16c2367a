"""Baseline, online and seasonal forecasts for a daily series. Each uses only data from before the forecast date."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    expr,
    flatten,
    isnotnull,
    lag,
    lit,
    regr_sxx,
    regr_sxy,
    sort_array,
    unix_date,
    when,
)

from tillcast.functions.columns import first_matching_condition
from tillcast.functions.numbers import round_half_even
from tillcast.models import online
from tillcast.models.seasonal import TREND_PENALTY, WEEKDAY_PENALTY
from tillcast.operators.demand import TOTAL_COLUMNS, build_series_from_totals
from tillcast.operators.refits import RefitCalendar
from tillcast.schema import shop_key_columns
from tillcast.settings import (
    FORECAST_COLUMNS,
    INTERVAL_LEVEL,
    NO_MODEL,
    SEASON_DAYS,
    WARM_UP_DAYS,
)


def postprocess_prediction(prediction: str) -> Column:
    """Clip a raw prediction at zero and round it to two decimals."""
    return round_half_even(expr(f"if({prediction} < 0, 0, {prediction})"), 2)


def online_forecast() -> Column:
    """Return the online model's postprocessed prediction, or null during the warm-up period."""
    return when(
        expr(f"day_index >= {WARM_UP_DAYS}"),
        postprocess_prediction("online_model_forecast"),
    )


def with_baseline(days: DataFrame, units_column: str = "units_sold") -> DataFrame:
    """Add ``seasonal_naive_forecast``: units lagged by seven rows, which is the same weekday in a gap-free series."""
    series_window = Window.partitionBy(*shop_key_columns(days), "category").orderBy(
        "date"
    )
    return days.withColumn(
        "seasonal_naive_forecast", lag(units_column, SEASON_DAYS).over(series_window)
    )


def with_production_forecast(days: DataFrame) -> DataFrame:
    """Add each day's highest-priority non-null forecast and the name of its model."""
    forecast_columns = {
        model: column
        for model, column in FORECAST_COLUMNS.items()
        if column in days.columns
    }
    return days.withColumns(
        {
            "production_forecast": coalesce(*forecast_columns.values()),
            "production_model": first_matching_condition(
                {model: isnotnull(name) for model, name in forecast_columns.items()},
                NO_MODEL,
            ),
        }
    )


def with_features(series: DataFrame) -> DataFrame:
    """Add the online model's features: the trend in years and a cyclical encoding of the weekday."""
    return series.withColumns(
        {
            "trend": expr(f"day_index / {online.DAYS_PER_YEAR}D"),
            "week_sin": expr("sin(2 * pi() * day_of_week / 7)"),
            "week_cos": expr("cos(2 * pi() * day_of_week / 7)"),
        }
    )


def _learn_online(days: pa.Table) -> pa.Table:
    days = days.sort_by("day_index")
    weights, predictions = online.INITIAL_WEIGHTS, []
    for observation in zip(
        *(
            days[name].to_numpy().tolist()
            for name in ("day_index", "day_of_week", "units_sold")
        )
    ):
        prediction, weights = online.predict_and_update(weights, *observation)
        predictions.append(prediction)
    return days.append_column(
        "online_model_forecast", pa.array(predictions, pa.float64())
    )


def with_online_forecast(series: DataFrame) -> DataFrame:
    """Add ``online_model_forecast``. Updates are sequential, so each category is processed in a single task."""
    schema = f"{series.schema.toNullable().toDDL()}, online_model_forecast double"
    predictions = series.groupBy("category").applyInArrow(_learn_online, schema)
    return predictions.withColumn("online_model_forecast", online_forecast())


def fit_seasonal(training_windows: DataFrame, calendar: RefitCalendar) -> DataFrame:
    """Fit the ``slope`` and weekday ``level`` of ``models.seasonal`` per training window, using only aggregates."""
    weekday_stats = training_windows.groupBy(*calendar.fit_keys, "day_of_week").agg(
        count("*").alias("days"),
        F.sum("day_index").alias("sum_x"),
        F.sum("units_sold").alias("sum_y"),
        regr_sxx("units_sold", "day_index").alias("sxx"),
        regr_sxy("units_sold", "day_index").alias("sxy"),
    )
    fit_window = Window.partitionBy(*calendar.fit_keys)
    with_slope = weekday_stats.withColumn(
        "slope",
        F.sum("sxy").over(fit_window) / (F.sum("sxx").over(fit_window) + TREND_PENALTY),
    )
    detrended_sum = expr("sum_y - slope * sum_x")
    pooled_level = F.sum(detrended_sum).over(fit_window) / F.sum("days").over(
        fit_window
    )
    level = (detrended_sum + WEEKDAY_PENALTY * pooled_level) / (
        col("days") + WEEKDAY_PENALTY
    )
    return with_slope.select(
        *calendar.fit_keys, "day_of_week", "slope", level.alias("level")
    )


def apply_seasonal(
    days: DataFrame, coefficients: DataFrame, calendar: RefitCalendar
) -> DataFrame:
    """Add each day's ``fit_date`` and the ``prophet_forecast`` computed from that fit's coefficients."""
    with_fit_date = days.withColumn("fit_date", calendar.serving_fit_date())
    joined = with_fit_date.join(
        coefficients, [*calendar.fit_keys, "day_of_week"], "left"
    )
    return joined.select(
        *with_fit_date.columns,
        postprocess_prediction("level + slope * day_index").alias("prophet_forecast"),
    )


def with_seasonal_forecast(series: DataFrame, calendar: RefitCalendar) -> DataFrame:
    """Add the periodically refitted seasonal forecast, named ``prophet_forecast`` for dashboard compatibility."""
    return apply_seasonal(
        series, fit_seasonal(calendar.training_windows(series), calendar), calendar
    )


def with_interval(days: DataFrame, calendar: RefitCalendar) -> DataFrame:
    """Add a prediction interval around ``prophet_forecast`` with a target coverage of ``INTERVAL_LEVEL``.

    The margin is that quantile of the absolute errors up to the day's refit, looking back one training window. Demand
    is too skewed to assume a normal distribution. Days served by the first fit have no past errors and get null bounds.
    """
    lookback_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("fit_date"))
        .rangeBetween(-calendar.history_days, -1)
    )
    fit_errors = (
        days.dropna(subset="fit_date")
        .groupBy(*calendar.fit_keys)
        .agg(expr("collect_list(abs(units_sold - prophet_forecast)) AS errors"))
    )
    past_errors = fit_errors.withColumn(
        "errors", sort_array(flatten(collect_list("errors").over(lookback_window)))
    )
    rank_sql = f"int(ceil({INTERVAL_LEVEL} * size(errors)))"
    margins = past_errors.selectExpr(
        *calendar.fit_keys, f"get(errors, {rank_sql} - 1) AS margin"
    )
    return days.join(margins, calendar.fit_keys, "left").select(
        *days.columns,
        postprocess_prediction("prophet_forecast - margin").alias("lower_bound"),
        postprocess_prediction("prophet_forecast + margin").alias("upper_bound"),
    )


def forecast_next_day(totals: DataFrame, calendar: RefitCalendar) -> DataFrame:
    """Return every model's forecast for the day after each category's last date."""
    next_days = totals.groupBy("category").agg(date_add(F.max("date"), 1).alias("date"))
    series = build_series_from_totals(
        totals.unionByName(next_days.withColumns(dict.fromkeys(TOTAL_COLUMNS, lit(0))))
    )
    is_latest_fit = f"datediff(date, fit_date) + last_index - day_index BETWEEN 1 AND {calendar.refit_days}"
    coefficients = fit_seasonal(
        calendar.training_windows(series).filter(is_latest_fit), calendar
    )
    forecast_days = with_online_forecast(with_baseline(series)).filter(
        "day_index = last_index"
    )
    return with_production_forecast(
        apply_seasonal(forecast_days, coefficients, calendar)
    )
