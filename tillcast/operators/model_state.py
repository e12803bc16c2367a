"""Persist per-category model state and update it incrementally without replaying history."""

from dataclasses import fields

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, inline, unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.models.online import WEIGHT_NAMES
from tillcast.models.tracker import DAILY_RESULT_SCHEMA, STATE_SCHEMA, CategoryTracker
from tillcast.operators.anomalies import combine_flags, with_z_score_flags
from tillcast.operators.forecasts import postprocess_prediction, online_forecast
from tillcast.operators.refits import RefitCalendar
from tillcast.session import get_shuffle_partitions
from tillcast.settings import ForecastSettings
from tillcast.sources.scratch import materialize

_DAILY_INPUT_COLUMNS = ("day", "units_sold", "revenue", "avg_price", "n_transactions")
_PASSTHROUGH_COLUMNS = (
    "recent_units",
    "recent_revenue",
    "recent_prices",
    "seasonal_fit",
    "forest_fit",
)


def postprocess_daily_results(
    raw_results: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Round, flag and label a tracker's raw daily results using the same expressions as the batch operators."""
    daily_results = raw_results.withColumns(
        {
            "date": date_from_unix_date("day"),
            "online_model_forecast": online_forecast(),
            "prophet_forecast": postprocess_prediction("prophet_forecast"),
        }
    )
    return (
        RefitCalendar.of(settings)
        .with_log(combine_flags(with_z_score_flags(daily_results)))
        .drop("day")
    )


def _to_state_table(tracker_states: DataFrame) -> DataFrame:
    return tracker_states.selectExpr(
        "category",
        "date_from_unix_date(last_day) AS last_date",
        "n_days",
        "mean_units",
        "m2",
        *(f"weights[{index}] AS {name}" for index, name in enumerate(WEIGHT_NAMES)),
        "date_from_unix_date(last_refit_day) AS last_refit_date",
        *_PASSTHROUGH_COLUMNS,
    )


def _from_state_table(state_table: DataFrame) -> DataFrame:
    return state_table.selectExpr(
        "category",
        "unix_date(last_date) AS last_day",
        "n_days",
        "mean_units",
        "m2",
        f"array({', '.join(WEIGHT_NAMES)}) AS weights",
        "unix_date(last_refit_date) AS last_refit_day",
        *_PASSTHROUGH_COLUMNS,
    )


def advance_state(
    state: DataFrame | None,
    daily_sales: DataFrame,
    settings: ForecastSettings,
    refit: bool,
) -> tuple[DataFrame, DataFrame]:
    """Score and train on ``daily_sales``, resuming from the saved ``state``. Return the scored days and new state.

    Categories with no saved state start from scratch, and days already processed for a category are skipped.
    """
    spark = daily_sales.sparkSession
    schema = StructType.fromDDL(
        f"category string, state struct<{STATE_SCHEMA}>, readings array<struct<{DAILY_RESULT_SCHEMA}>>"
    )
    arrow_schema = to_arrow_schema(schema)
    state_fields = [field.name for field in fields(CategoryTracker)]

    def update_category(
        key: tuple, saved_state: pa.Table, new_days: pa.Table
    ) -> pa.Table:
        tracker = (
            CategoryTracker(**saved_state.select(state_fields).to_pylist()[0])
            if saved_state.num_rows
            else CategoryTracker()
        )
        daily_results = list(
            tracker.advance(
                zip(*(new_days[name].to_pylist() for name in _DAILY_INPUT_COLUMNS)),
                settings,
                refit,
            )
        )
        return pa.table(
            [[key[0].as_py()], [vars(tracker)], [daily_results]], schema=arrow_schema
        )

    saved_state = (
        spark.createDataFrame([], f"category string, {STATE_SCHEMA}")
        if state is None
        else _from_state_table(state)
    )
    new_days = daily_sales.withColumn("day", unix_date("date")).select(
        "category", *_DAILY_INPUT_COLUMNS
    )
    saved_state, new_days = (
        df.repartition(get_shuffle_partitions(spark), "category").groupBy("category")
        for df in (saved_state, new_days)
    )
    updated = materialize(
        saved_state.cogroup(new_days).applyInArrow(update_category, schema),
        "advanced-state",
    )
    scored = postprocess_daily_results(
        updated.select("category", inline("readings")), settings
    )
    return scored, _to_state_table(updated.select("category", "state.*"))
