"""Test forecasts and anomaly detection against hand-computed values, brute-force results and unseen data."""

import math
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, run_sql
from tests.samples import get_column_values, day, lines, make_sale, make_weekly_sales
from tillcast.models import forest, online, seasonal
from tillcast.models.tracker import CategoryTracker
from tillcast.operators import anomalies, demand, forecasts, incidents
from tillcast.operators.model_state import advance_state
from tillcast.operators.refits import RefitCalendar
from tillcast.plans.backtest import compute_all_forecasts
from tillcast.plans.forecasting import score_series
from tillcast.queries import demand as queries
from tillcast.queries import demand_sql
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings

SCORE_COLUMNS = (
    "date",
    "category",
    "online_model_forecast",
    "prophet_forecast",
    "z_score",
    "isolation_forest_flag",
    "anomaly_type",
    "refit_triggered",
    "fit_date",
)


def test_fills_missing_days_only_within_category_date_range(spark):
    series = demand.build_daily_series(
        lines(
            spark,
            [
                make_sale(0, 3.0),
                make_sale(3, 5.0, selling_price=None),
                make_sale(9, -1.0),
            ],
        )
    )
    assert get_column_values(series, "units_sold", "date") == [3, 0, 0, 5]
    assert get_column_values(series, "avg_price", "date") == [10, 0, 0, 10]


@pytest.mark.parametrize(
    ("units", "last"),
    [
        ([*range(1, 11), 20], (4.79, "demand_spike_zscore")),
        ([*range(21, 31), 0], (-8.42, "low_demand_zscore")),
        ([0.1] * 10 + [99], (None, "")),
        ([0.1 + 0.2, 0.3] * 5 + [99], (None, "")),
    ],
)
def test_z_score_requires_ten_prior_days_with_nonzero_variance(spark, units, last):
    series = demand.build_daily_series(
        lines(
            spark, [make_sale(n, float(quantity)) for n, quantity in enumerate(units)]
        )
    )
    scored_df = (
        anomalies.with_z_scores(series)
        .orderBy("date")
        .select("z_score", "anomaly_type")
    )
    assert scored_df.collect() == [(None, "")] * 10 + [last]


def test_online_model_predicts_before_updating_weights():
    prediction, weights = online.predict_and_update(online.INITIAL_WEIGHTS, 0, 0, 100.0)
    assert (prediction, weights) == (0, [0, 0, 1, 0, 1])
    assert online.predict_and_update(weights, 1, 1, 0.0)[0] == pytest.approx(
        1 + math.cos(math.tau / 7)
    )


def test_seasonal_slope_matches_ridge_regression():
    index = np.arange(40, 240)
    units = (
        5
        + 0.3 * index
        + 8 * (index % 7 == 5)
        + np.random.default_rng(1).normal(size=200)
    )
    design = np.column_stack([np.eye(7)[index % 7], index])
    coefficients = np.linalg.solve(
        design.T @ design + np.diag([0] * 7 + [seasonal.TREND_PENALTY]),
        design.T @ units,
    )
    model = seasonal.fit(index, index % 7, units)
    assert model[-1] == pytest.approx(coefficients[-1])
    assert model[5] - model[4] == pytest.approx(8, abs=1)


def test_isolation_forest_detects_outliers_after_serialization_round_trip():
    features = np.random.default_rng(2).normal(size=(2365, 4))
    model = forest.from_bytes(forest.to_bytes(forest.fit(features[:365], 21)))
    assert np.quantile(forest.score(model, features[:365]), 0.95) == model.threshold
    assert 0.03 < np.mean(forest.score(model, features[365:]) > model.threshold) < 0.09
    assert forest.score(model, np.array([[9.0, 1e300, 0, 0]]))[0] > model.threshold


def test_isolation_forest_does_not_flag_constant_series():
    model = forest.fit(np.ones((22, 4)), 21)
    assert not forest.score(model, np.ones((1, 4)))[0] > model.threshold


def test_scores_have_no_leakage_from_future_days_or_other_categories(spark):
    sales = make_weekly_sales(80)
    modified_sales = [
        *sales[:60],
        make_sale(60, 999.0),
        make_sale(61, 0.0),
        *make_weekly_sales(40, "Jam"),
    ]
    before, after = (
        score_series(demand.build_daily_series(lines(spark, rows)))
        .where("category = 'Tea'")
        .select(*SCORE_COLUMNS)
        .toArrow()
        for rows in (sales, modified_sales)
    )
    assert_same_rows(after.sort_by("date")[:60], before.sort_by("date")[:60])
    assert_same_rows(
        *(
            scores.sort_by("date").select(SCORE_COLUMNS[:4])[60:61]
            for scores in (before, after)
        )
    )


@pytest.mark.parametrize(
    "settings",
    [DEFAULT_SETTINGS, ForecastSettings(5, 21), ForecastSettings(40, 30, False)],
)
def test_resuming_from_saved_state_matches_single_batch_run(spark, settings):
    series = demand.materialize_daily_series(
        lines(spark, make_weekly_sales(110)[::2] + make_weekly_sales(90, "Jam")[50:])
    )
    first_df, state = advance_state(
        None, series.where(col("date") < day(35)), settings, refit=True
    )
    second_df, _ = advance_state(state, series, settings, refit=True)
    assert_same_rows(
        first_df.union(second_df).select(*SCORE_COLUMNS),
        score_series(series, settings).select(*SCORE_COLUMNS),
    )


def test_next_day_forecast_matches_backtest(spark):
    history_lengths = {"New": 3, "Warm": 21, "Refit": 22, "Due": 49, "Long": 70}
    history_df, extended_df = (
        lines(
            spark,
            [
                sale
                for category, days in history_lengths.items()
                for sale in make_weekly_sales(days + extra_days, category)
            ],
        )
        for extra_days in (0, 1)
    )
    columns = (*SCORE_COLUMNS[:4], "seasonal_naive_forecast")
    forecast_df = forecasts.forecast_next_day(
        demand.daily_totals(history_df), RefitCalendar.of(DEFAULT_SETTINGS)
    )
    backtest_df = compute_all_forecasts(demand.build_daily_series(extended_df)).where(
        "day_index = last_index"
    )
    assert_same_rows(forecast_df.select(*columns), backtest_df.select(*columns))


def test_sales_gap_is_stockout_only_after_steady_demand(spark):
    steady_sales = [make_sale(n, 3.0) for n in (*range(28), 33, 35)]
    sparse_sales = [make_sale(n, category="Jam") for n in (0, 40)]
    stockouts_df = incidents.find_stockout_periods(
        demand.daily_totals(
            lines(spark, steady_sales + sparse_sales + make_weekly_sales(36, "Bread"))
        )
    )
    assert stockouts_df.collect() == [("Tea", day(28), day(32), 5, False, 5.0, 15.0)]


@pytest.mark.parametrize("fields", [{"refit_days": 0}, {"history_days": 20}])
def test_rejects_invalid_settings(fields):
    with pytest.raises(ValueError, match=next(iter(fields))):
        ForecastSettings(**fields)


class TestOnSampleSales:
    @pytest.fixture(scope="class")
    @classmethod
    def days(cls, sample_dir):
        """Return each day that has a fitted model, with that model's training window statistics."""
        return run_sql(
            f"""
            SELECT date, category, fit_date, units_sold, revenue, mean_units, most_units, most_revenue
            FROM ({demand_sql.DAILY_DEMAND_SERIES}) NATURAL JOIN ({demand_sql.MODEL_REFIT_LOG}) NATURAL JOIN (
                SELECT category, fit_date, avg(units) AS mean_units, max(units) AS most_units,
                       max(revenue) AS most_revenue
                FROM ({demand_sql.REFIT_TRAINING_WINDOWS}) GROUP BY ALL)""",
            sample_dir,
        ).to_pandas()

    def test_periodic_forecast_is_competitive_with_baseline_and_has_90_percent_coverage(
        self, spark, sample_dir, days
    ):
        result = queries.periodic_forecast_intervals(spark, sample_dir).toPandas()
        scored = days.merge(result.dropna(subset="prophet_forecast"))
        assert len(scored) == len(days) == result.prophet_forecast.count()
        assert (
            scored.eval("abs(units - prophet_forecast)").sum()
            < 1.05 * scored.eval("abs(units - mean_units)").sum()
        )
        intervals = scored.dropna(subset="lower_bound")
        assert len(intervals) > 0.9 * len(scored)
        assert (
            0.85
            < intervals.units.between(
                intervals.lower_bound, intervals.upper_bound
            ).mean()
            < 0.95
        )

    def test_isolation_forest_has_low_flag_rate_but_detects_most_new_maxima(
        self, spark, sample_dir, days
    ):
        result = queries.isolation_forest_anomalies(spark, sample_dir).toPandas()
        scored = days.merge(result.dropna(subset="anomaly_score"))
        assert len(scored) == len(days) == result.anomaly_score.count()
        assert scored.groupby(["category", "fit_date"]).threshold.nunique().max() == 1
        assert 0.02 < scored.isolation_forest_flag.mean() < 0.12
        assert (
            scored.query(
                "units_sold > most_units and revenue > most_revenue"
            ).isolation_forest_flag.mean()
            > 0.7
        )


def test_tracker_batches_scoring_per_fit_and_serializes_only_latest_forest(monkeypatch):
    units_sold = np.random.default_rng(5).poisson(4, 120).astype(float).tolist()
    daily_rows = [
        (day_index, units, 3 * units, 3.0, 1)
        for day_index, units in enumerate(units_sold)
    ]
    incremental_tracker = CategoryTracker()
    batch_tracker = CategoryTracker()
    expected = [
        result
        for row in daily_rows
        for result in incremental_tracker.advance([row], DEFAULT_SETTINGS, refit=True)
    ]
    for name in ("score", "to_bytes"):
        monkeypatch.setattr(forest, name, Mock(wraps=getattr(forest, name)))
    assert (
        list(batch_tracker.advance(daily_rows, DEFAULT_SETTINGS, refit=True))
        == expected
    )
    assert batch_tracker == incremental_tracker and any(
        result["isolation_forest_flag"] for result in expected
    )
    assert (forest.score.call_count, forest.to_bytes.call_count) == (4, 1)


def test_forest_fit_deduplicates_rows_but_preserves_their_weight(monkeypatch):
    day_indices = np.arange(365)
    units = np.where(day_indices % 10 == 0, day_indices + 1.0, 0)
    features = np.column_stack([units, 3 * units, 3 * (units > 0), day_indices % 7])
    monkeypatch.setattr(forest, "_grow", Mock(wraps=forest._grow))
    model = forest.fit(features, 364)
    assert len(forest._grow.call_args.args[0]) == 37 + 7
    assert (
        model.threshold
        == np.quantile(forest.score(model, features), 0.95)
        == pytest.approx(0.6648806727192885, rel=1e-12)
    )
