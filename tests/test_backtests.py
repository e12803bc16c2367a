"""Test backtest results against aggregates computed in pandas."""

import pytest

from tests.comparing import assert_same_rows
from tests.samples import SCHEMAS, day, lines, make_sale, make_weekly_sales
from tillcast.aliases import default_aliases
from tillcast.operators.demand import materialize_daily_series
from tillcast.operators.headers import Aliases
from tillcast.operators.records import Inbox
from tillcast.plans import backtest
from tillcast.settings import DEFAULT_SETTINGS, FORECAST_COLUMNS, ForecastSettings


@pytest.fixture(scope="module")
def series(spark):
    zero_sales = [make_sale(n, 0.0, category="Unsold") for n in (0, 30)]
    return materialize_daily_series(
        lines(
            spark,
            make_weekly_sales(100, "ALL") + make_weekly_sales(10, "New") + zero_sales,
        )
    )


@pytest.fixture(scope="module")
def wapes(series):
    forecasts_pdf = (
        backtest.compute_all_forecasts(series).toPandas().query("day_index >= 22")
    )
    errors = {
        model: (forecasts_pdf.units_sold - forecasts_pdf[name]).abs().sum()
        for model, name in FORECAST_COLUMNS.items()
    }
    return {
        model: 100 * error / forecasts_pdf.units_sold.sum()
        for model, error in errors.items()
    }


def test_models_are_compared_on_the_same_days(series, wapes):
    rows = {
        (row.scope, row.category): row
        for row in backtest.compare_models(series).collect()
    }
    assert {key: row.observations for key, row in rows.items()} == {
        ("category", "ALL"): 78,
        ("category", "Unsold"): 9,
        ("overall", "ALL"): 87,
    }
    overall = rows["overall", "ALL"]
    assert {
        model: overall[name] for model, name in backtest.WAPE_COLUMNS.items()
    } == pytest.approx(wapes)
    assert overall.best_model == min(wapes, key=wapes.get)
    assert rows["category", "Unsold"].best_model is None


def test_settings_are_compared_by_cost_and_error(series, wapes):
    candidates = [DEFAULT_SETTINGS, ForecastSettings(70, 30)]
    infrequent_refit_row, default_row = (
        backtest.compare_settings(series, candidates).sort("refits").collect()
    )
    assert infrequent_refit_row[:5] == (70, 30, 3, 22 + 30 + 22, 87)
    assert default_row == (
        28,
        365,
        4,
        22 + 50 + 78 + 22,
        87,
        pytest.approx(wapes["prophet"]),
    )


def test_leakage_free_backtest_ignores_future_records(spark):
    history = [
        f"T{n},tea,{day(n)},{'' if n == 30 else 900 if n == 31 else 3 + n % 4},2.5,{n % 2}"
        for n in range(60)
    ]
    # With whole-file statistics, these would win id deduplication, shift outlier bounds and turn discount flags into percentages.
    future = [f"T{n},tea,{day(60)},700,90,15" for n in range(300)]
    header = ["order id", "category", "date", "qty", "unit price", "discount"]
    files_df = spark.createDataFrame([("a.csv", None, header)], SCHEMAS["inbox_files"])

    def backtest_first_60_days(csv_records: list[str]):
        records_df = spark.createDataFrame(
            [(n, "a.csv", text) for n, text in enumerate(csv_records)],
            SCHEMAS["inbox_records"],
        )
        forecasts_df = backtest.leakage_free_forecasts(
            Inbox(files_df, records_df), Aliases.load(default_aliases(spark))
        )
        return forecasts_df.drop("last_index").toArrow().sort_by("date")[:60]

    baseline = backtest_first_60_days(history)
    assert baseline["units_sold"].to_pylist()[30:32] == [4, 8]
    assert_same_rows(backtest_first_60_days(future + history), baseline)
