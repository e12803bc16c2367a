"""Backtests that evaluate the models and their settings on historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least

from tillcast.functions.columns import first_matching_condition
from tillcast.functions.numbers import percent
from tillcast.operators import demand, forecasts, past_only
from tillcast.operators.dedup import (
    drop_duplicates_by_key,
    with_row_digest,
    with_sale_key,
)
from tillcast.operators.headers import Aliases
from tillcast.operators.parsing import parse_rows
from tillcast.operators.records import RECORD_TO_ROW_COLUMNS, Inbox, MappedInbox
from tillcast.operators.refits import RefitCalendar
from tillcast.operators.repair import get_valid_lines
from tillcast.operators.scopes import with_overall_scope
from tillcast.operators.star import build_scorecard
from tillcast.schema import AMOUNT_COLUMNS
from tillcast.settings import (
    BASELINE_MODEL,
    DEFAULT_SETTINGS,
    FORECAST_COLUMNS,
    ONLINE_MODEL,
    PERIODIC_MODEL,
    WARM_UP_DAYS,
    ForecastSettings,
)
from tillcast.sources.scratch import materialize

# Selects the days on which every model has a forecast.
AFTER_WARM_UP = f"day_index > {WARM_UP_DAYS}"
WAPE_COLUMNS = {
    BASELINE_MODEL: "wape_naive",
    PERIODIC_MODEL: "wape_periodic",
    ONLINE_MODEL: "wape_online",
}


def compute_all_forecasts(
    series: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the baseline, online and periodic forecasts to the daily series."""
    calendar = RefitCalendar.of(settings)
    fitted_models = forecasts.fit_seasonal(calendar.training_windows(series), calendar)
    return forecasts.apply_seasonal(
        forecasts.with_online_forecast(forecasts.with_baseline(series)),
        fitted_models,
        calendar,
    )


def compare_models(
    series: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the three models' WAPE over the same days, per category and overall, and select the ``best_model``."""
    daily_forecasts = with_overall_scope(
        compute_all_forecasts(series, settings).filter(AFTER_WARM_UP)
    )
    errors = daily_forecasts.groupBy("scope", "category").agg(
        count("*").alias("observations"),
        *(
            percent(
                expr(f"sum(abs(units_sold - {FORECAST_COLUMNS[model]}))"),
                F.sum("units_sold"),
            ).alias(wape_column)
            for model, wape_column in WAPE_COLUMNS.items()
        ),
    )
    min_wape = least(*WAPE_COLUMNS.values())
    is_best = {
        model: col(wape_column) == min_wape
        for model, wape_column in WAPE_COLUMNS.items()
    }
    return errors.withColumn("best_model", first_matching_condition(is_best))


def compare_settings(
    series: DataFrame, candidates: Sequence[ForecastSettings]
) -> DataFrame:
    """Report each candidate's training cost (``refits`` and ``training_rows``) and periodic forecast WAPE."""
    settings = ["refit_days", "history_days"]
    calendar = RefitCalendar(*settings)
    candidate_structs = {
        f"({candidate.refit_days} AS refit_days, {candidate.history_days} AS history_days)"
        for candidate in candidates
    }
    grid_sql = f"inline(array({', '.join(sorted(candidate_structs))}))"
    daily_forecasts = calendar.with_log(
        forecasts.with_seasonal_forecast(series.selectExpr("*", grid_sql), calendar)
    )
    # Ensure every candidate has an output row, even if the series is empty.
    with_all_candidates = daily_forecasts.unionByName(
        series.sparkSession.sql(f"SELECT {grid_sql}"), allowMissingColumns=True
    )
    scored_units = expr(f"sum(units_sold) FILTER (WHERE {AFTER_WARM_UP})")
    return with_all_candidates.groupBy(*settings).agg(
        count_if("refit_triggered").alias("refits"),
        expr(
            "sum(if(refit_triggered, least(history_size, history_days), 0)) AS training_rows"
        ),
        count("prophet_forecast").alias("scored_days"),
        percent(expr("sum(abs(units_sold - prophet_forecast))"), scored_units).alias(
            "wape_pct"
        ),
    )


def _dedup_earliest_sales(rows: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate rows, keeping the earliest sale so that a later duplicate cannot replace it."""
    parsed = parse_rows(with_sale_key(with_row_digest(rows))).select(
        "source_file",
        "row_id",
        "sale",
        "category",
        "transaction_date",
        *AMOUNT_COLUMNS,
        "discount_applied",
        "discount_number",
        "price_source",
    )
    valid_lines = get_valid_lines(materialize(parsed, "typed-rows"))
    return drop_duplicates_by_key(
        valid_lines, ["sale"], ["transaction_date", "source_file", "row_id"]
    )


def leakage_free_forecasts(
    inbox: Inbox, aliases: Aliases, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute all daily forecasts from raw files, cleaned without look-ahead so that no sale affects an earlier day.

    Rules that depend on the full history are skipped: customer conflict handling and dropping sparse columns.
    """
    rows = (
        MappedInbox(inbox, aliases)
        .rows(with_traits=True)
        .withColumnsRenamed(RECORD_TO_ROW_COLUMNS)
    )
    lines = past_only.repair_lines(
        _dedup_earliest_sales(rows), RefitCalendar.of(settings)
    )
    return forecasts.with_production_forecast(
        compute_all_forecasts(demand.materialize_daily_series(lines), settings)
    )


def leakage_free_scorecard(
    inbox: Inbox, aliases: Aliases, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the scorecard for ``leakage_free_forecasts`` over the days on which every model has a forecast."""
    daily_forecasts = leakage_free_forecasts(inbox, aliases, settings).filter(
        AFTER_WARM_UP
    )
    return build_scorecard(
        daily_forecasts.withColumnRenamed("units_sold", "actual_units")
    )
