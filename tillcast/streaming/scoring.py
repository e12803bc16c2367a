"""Forecast each day and flag anomalies as its delivery completes, with per-category models in the state store."""

import warnings
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillcast.models.tracker import DAILY_RESULT_SCHEMA, STATE_SCHEMA, CategoryTracker
from tillcast.operators import demand
from tillcast.operators.model_state import postprocess_daily_results
from tillcast.plans.incremental import SCORED_DAYS
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.store import Store
from tillcast.streaming.demand import SECONDS_PER_DAY
from tillcast.streaming.runner import append_to_table

MILLIS_PER_DAY = 1000 * SECONDS_PER_DAY

# Each category's partial aggregates are keyed by delivery date and sales date, both in days since the Unix epoch.
PARTIAL_AGG_KEYS = ["delivered", "day"]
PARTIAL_AGG_SPECS = {
    "units": ("quantity", "sum"),
    "revenue": ("revenue", "sum"),
    "lines": ("quantity", "count"),
    "price_sum": ("unit_price", "sum"),
    "price_count": ("unit_price", "count"),
}
MAX_BUFFERED_ROWS = 200_000
PARTIAL_AGG_SCHEMA = "delivered int, day int, units double, revenue double, lines bigint, price_sum double, price_count bigint"


def _aggregate_arrow_table(
    table: pa.Table, specs: dict[str, tuple[str, str]]
) -> pa.Table:
    keys = ["category", *PARTIAL_AGG_KEYS]
    aggregated = table.group_by(keys, use_threads=False).aggregate(list(specs.values()))
    return aggregated.select(
        [*keys, *("_".join(spec) for spec in specs.values())]
    ).rename_columns([*keys, *specs])


def _aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        partial_aggs = pa.concat_tables(
            [*buffer, _aggregate_arrow_table(pa.table(batch), PARTIAL_AGG_SPECS)]
        )
        buffer = [
            _aggregate_arrow_table(
                partial_aggs, {name: (name, "sum") for name in PARTIAL_AGG_SPECS}
            )
        ]
        if len(buffer[0]) > MAX_BUFFERED_ROWS:
            yield from buffer.pop().to_batches()
    for partial_aggs in buffer:
        yield from partial_aggs.to_batches()


def _preaggregate_lines(lines: DataFrame) -> DataFrame:
    """Pre-aggregate map-side to avoid shuffling all of a large category's lines to the task that holds its state.

    Spark does not allow an aggregation before a stateful function, so each task aggregates its own partition. Invalid
    lines are kept with a null category, because their arrival times still advance the watermark.
    """
    sales = (
        demand.to_sales(lines)
        .withColumn("usable", isnull(demand.exclusion_reason()))
        .selectExpr(
            "if(usable, category, NULL) AS category",
            "unix_date(date(arrived_at)) AS delivered",
            "if(usable, unix_date(date), 0) AS day",
            "quantity",
            "revenue",
            "unit_price",
        )
    )
    partial_aggs = sales.mapInArrow(
        _aggregate_partition, f"category string, {PARTIAL_AGG_SCHEMA}"
    ).fillna(0)
    # The short delay keeps the in-progress delivery ahead of the watermark.
    timestamped = partial_aggs.withColumn(
        "moment", expr(f"timestamp_seconds(delivered * {SECONDS_PER_DAY}L)")
    )
    return timestamped.withWatermark("moment", "1 second")


def _compute_daily_metrics(parcel: tuple) -> tuple:
    _, day, units, revenue, line_count, price_sum, price_count = parcel
    return (
        day,
        units,
        revenue,
        price_sum / price_count if price_count else units and revenue / units,
        line_count,
    )


def _score_category(
    key: tuple,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
    settings: ForecastSettings,
    refit: bool,
) -> Iterator[pd.DataFrame]:
    # PySpark pads this function's output in a way that makes pandas warn once per batch of groups.
    warnings.filterwarnings(
        "ignore", "The behavior of DataFrame concatenation", FutureWarning
    )
    if key[0] is None:
        return
    pending, *model_state = state.get if state.exists else ([],)
    tracker = CategoryTracker(*model_state)
    totals = {tuple(agg[:2]): agg[2:] for agg in pending}
    for pdf in frames:
        for delivery_day, day, *metrics in zip(
            *(pdf[name].tolist() for name in (*PARTIAL_AGG_KEYS, *PARTIAL_AGG_SPECS))
        ):
            previous = totals.get((delivery_day, day), [0] * len(metrics))
            totals[delivery_day, day] = [
                old + new for old, new in zip(previous, metrics)
            ]

    aggregates = sorted((*agg_key, *metrics) for agg_key, metrics in totals.items())
    current_day = max(
        aggregates[-1][0], -(-state.getCurrentWatermarkMs() // MILLIS_PER_DAY)
    )
    results = []
    for delivery_day, delivery_aggs in groupby(aggregates, key=lambda agg: agg[0]):
        if delivery_day < current_day:
            results.extend(
                tracker.advance(
                    map(_compute_daily_metrics, delivery_aggs), settings, refit
                )
            )

    pending = [agg for agg in aggregates if agg[0] == current_day]
    state.update((pending, *vars(tracker).values()))
    if pending:
        state.setTimeoutTimestamp(current_day * MILLIS_PER_DAY)
    if results:
        yield pd.DataFrame(results).assign(category=key[0])


def scored_days(
    lines: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS, refit: bool = True
) -> DataFrame:
    """Return a stream of forecasts and anomaly flags, emitted once per category and day, including days without sales.

    Each day is scored before the models are updated with it. Late lines for an already processed day are ignored. If
    ``refit`` is false, the seasonal and forest models are skipped.
    """
    results = (
        _preaggregate_lines(lines)
        .groupBy("category")
        .applyInPandasWithState(
            partial(_score_category, settings=settings, refit=refit),
            outputStructType=f"{DAILY_RESULT_SCHEMA}, category string",
            stateStructType=f"waiting array<struct<{PARTIAL_AGG_SCHEMA}>>, {STATE_SCHEMA}",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    return postprocess_daily_results(results, settings)


def append_scored_days(
    lines: DataFrame,
    store: Store,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    refit: bool = True,
) -> DataFrame:
    """Append the output of ``scored_days`` to the ``scored_days`` table, and return that table."""
    return append_to_table(scored_days(lines, settings, refit), store, SCORED_DAYS)
