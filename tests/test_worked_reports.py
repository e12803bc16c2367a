"""Test reports against hand-computed results on small synthetic tables."""

import pytest

from tests.samples import day, with_line_ids, make_sale, make_weekly_sales, write_tables
from tillcast.operators import repair
from tillcast.plans.export import REJECTED_SHOPS, run_export
from tillcast.queries import demand, ledger, runs, shops, text_rows
from tillcast.sources.store import Store
from tillcast.sources.tables import read_table


def get_sorted_rows(df, *columns) -> list[tuple]:
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ),
        key=str,
    )


def make_daily_row(shop_id: int, day_offset: int, **values) -> dict:
    return {"shop_id": shop_id, "date": day(day_offset), "category": "Tea"} | values


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write four shops: valid (1), mismatched keys (2), insufficient history (3), previously published data only (4)."""
    units = [10.0] * 7 + [14.0, 6.0]
    online = {6: 8.0, 7: 10.0, 8: 12.0}
    periodic = {8: 7.0}
    forecasts = [
        make_daily_row(
            1,
            n,
            actual_units=units_sold,
            revenue=2 * units_sold,
            online_model_forecast=online.get(n),
            prophet_forecast=periodic.get(n),
        )
        for n, units_sold in enumerate(units)
    ]
    flags = [
        make_daily_row(
            1, n, z_score_flag=n == 7, isolation_forest_flag=n >= 7, any_anomaly=n >= 7
        )
        for n in range(9)
    ]
    facts = [
        (2, 0, 9.0, 3.0, True),
        (2, 1, 1.0, -4.0, True),
        (2, 2, 6.0, 0.5, False),
        (2, 7, 8.0, 3.0, True),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shops"),
        {
            "shop_forecasts": [
                *forecasts,
                make_daily_row(2, 0),
                make_daily_row(2, 1),
                make_daily_row(2, 1),
                make_daily_row(3, 5, category="Jam", actual_units=1.0),
            ],
            "shop_flags": [
                *flags,
                make_daily_row(2, 1),
                make_daily_row(2, 2),
                make_daily_row(3, 5, category="Jam"),
            ],
            "published_facts": [
                make_daily_row(
                    shop_id,
                    n,
                    actual_units=units_sold,
                    production_forecast=5.0,
                    z_score=z,
                    any_anomaly=flag,
                )
                for shop_id, n, units_sold, z, flag in [
                    *facts,
                    (4, 0, 10.0, None, True),
                ]
            ],
            "published_dates": [
                make_daily_row(2, 0),
                make_daily_row(2, 0),
                make_daily_row(2, 1),
                make_daily_row(2, 7),
                make_daily_row(4, 0),
            ],
        },
    )


def test_model_scorecard(spark, shop_dir):
    scorecard_df = shops.model_scorecard(spark, shop_dir)
    expected = [
        ("online_sgd", 3, 4, 4.3205, 40),
        ("production_selection", 3, 3.3333, 3.4641, 33.3333),
        ("prophet", 1, 1, 1, 16.6667),
        ("seasonal_naive_7d", 2, 4, 4, 40),
    ]
    for scope in (
        "scope = 'overall' AND category = 'ALL'",
        "scope = 'category' AND category = 'Tea'",
    ):
        assert (
            get_sorted_rows(
                scorecard_df.where(scope),
                "model",
                "observations",
                "mae",
                "rmse",
                "wape_pct",
            )
            == expected
        )


def test_kpi_by_category(spark, shop_dir):
    assert get_sorted_rows(shops.kpi_by_category(spark, shop_dir)) == [
        (1, "Tea", 90, 180, 10, 2, 9, 1, 3.333333333, 22.2),
        (3, "Jam", 1, 0, 1, 0, 1, None, None, 0),
    ]


def test_date_dimension(spark, shop_dir):
    dates = get_sorted_rows(shops.date_dimension(spark, shop_dir))
    assert len(dates) == 10
    assert dates[6:8] == [
        (1, day(6), 2024, 1, "Jan", 1, "Sun", True),
        (1, day(7), 2024, 1, "Jan", 2, "Mon", False),
    ]


def test_champion_selection_uses_dates_common_to_all_models(spark, shop_dir):
    assert get_sorted_rows(shops.champion_model_selection(spark, shop_dir)) == [
        (1, "Tea", 1, "prophet", 1, 4)
    ]


def test_alerts_are_ranked_per_shop(spark, shop_dir):
    assert get_sorted_rows(
        shops.anomaly_alert_table(spark, shop_dir),
        "shop_id",
        "date",
        "forecast_error",
        "severity_rank",
    ) == [
        (2, day(0), 4, 2),
        (2, day(1), -4, 1),
        (2, day(7), 3, 2),
        (4, day(0), 5, None),
    ]


def test_consecutive_alerts_are_grouped_into_one_episode(spark, shop_dir):
    assert get_sorted_rows(
        shops.anomaly_episodes(spark, shop_dir).drop("category")
    ) == [
        (2, day(0), day(1), 2, 10, 0, 4),
        (2, day(7), day(7), 1, 8, 3, 3),
        (4, day(0), day(0), 1, 10, 5, None),
    ]


def test_anomaly_totals(spark, shop_dir):
    assert get_sorted_rows(shops.anomaly_totals(spark, shop_dir)) == [
        ("category", "Jam", 1, 0, 0, 0, 0, 0),
        ("category", "Tea", 11, 1, 2, 1, 2, 18.181818182),
        ("overall", "ALL", 12, 1, 2, 1, 2, 16.666666667),
    ]


def test_weekly_report_excludes_facts_missing_from_date_dimension(spark, shop_dir):
    assert get_sorted_rows(shops.actual_vs_forecast_by_week(spark, shop_dir)) == [
        ("Tea", day(0), 2, 3, 20, 15, 3, 65),
        ("Tea", day(7), 1, 1, 8, 5, 1, 37.5),
    ]


def test_reports_unmatched_and_duplicate_join_keys(spark, shop_dir):
    assert get_sorted_rows(
        shops.stage_key_differences(spark, shop_dir).drop("category")
    ) == [
        (2, day(0), 1, 0, "forecast_only"),
        (2, day(1), 2, 1, "duplicate"),
        (2, day(2), 0, 1, "flag_only"),
    ]


def test_refresh_publishes_or_rolls_back_per_shop(spark, shop_dir):
    assert get_sorted_rows(shops.refresh_with_rollback(spark, shop_dir)) == [
        (1, "published", "new", 9, day(0), day(8)),
        (2, "export_failed", "old", 4, day(0), day(7)),
        (3, "validation_failed", "none", 0, None, None),
        (4, "export_failed", "old", 1, day(0), day(0)),
    ]


def test_export_reports_rejected_shops(spark, shop_dir, tmp_path):
    inputs = (
        read_table(spark, shop_dir, name) for name in ("shop_forecasts", "shop_flags")
    )
    rejected_df = run_export(*inputs, Store(spark, str(tmp_path))).read(REJECTED_SHOPS)
    assert get_sorted_rows(
        rejected_df, "shop_id", "forecast_rows", "flag_rows", "surplus_rows"
    ) == [(2, 3, 2, 1)]


def test_quarantine_publishes_valid_lines_and_rejection_counts(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "store"))
    monkeypatch.setattr(ledger, "scratch_store", lambda *_: store)
    sales = [
        make_sale(category=" Tea "),
        make_sale(0, -1.0),
        make_sale(0, 0.0),
        make_sale(category=" ", source_file="b.csv"),
    ]
    ledger.quarantine_invalid_rows(
        spark, write_tables(tmp_path, {"ledger_lines": with_line_ids(sales)})
    )
    assert get_sorted_rows(
        store.current().read("kept_lines"), "line_id", "category"
    ) == [(1, "Tea")]
    assert get_sorted_rows(store.current().read("rejection_counts")) == [
        ("a.csv", "impossible_quantity", 2),
        ("b.csv", "missing_category", 1),
    ]


def test_late_sales_add_days_change_units_and_raise_alerts(spark, tmp_path):
    late_sales = [
        make_sale(-1, 10.0, arrived=20),
        make_sale(3, 1.0, arrived=20),
        make_sale(12, 50.0, arrived=20),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "ledger_lines": with_line_ids(
                [make_sale(n, 10.0 + n % 2) for n in range(14)] + late_sales
            )
        },
    )
    assert get_sorted_rows(
        demand.late_sales_restatement(spark, data_dir).drop("category")
    ) == [
        (day(-1), None, 10, None, False, "new_day"),
        (day(12), 10, 60, False, True, "alert_raised"),
        (day(3), 11, 12, False, False, "units_only"),
    ]


def test_alert_breakdown_includes_only_stores_with_sales_as_of_alert_date(
    spark, tmp_path
):
    baseline_sales = [
        make_sale(n, 4.0 + 2 * (n % 2), location=" North") for n in range(10)
    ] + [make_sale(2, 10.0)]
    sales = [
        *baseline_sales,
        make_sale(10, 46.0, location="North"),
        make_sale(11, 5.0, location="South"),
    ]
    assert get_sorted_rows(
        demand.alert_store_breakdown(
            spark, write_tables(tmp_path, {"ledger_lines": with_line_ids(sales)})
        )
    ) == [
        (day(10), "Tea", "North", "demand_spike_zscore", 46, 5, 41, 102.5),
        (day(10), "Tea", "Unknown", "demand_spike_zscore", 0, 1, -1, -2.5),
    ]


def test_stockouts_ignore_closed_days_and_sales_spikes_and_include_ongoing_periods(
    spark, tmp_path
):
    trading_days = [n for n in range(70) if n not in (30, 41)]
    sales = [make_sale(n, category="Bread") for n in trading_days] * 10
    sales += [make_sale(n, 2.0) for n in trading_days if n not in (40, 42)] * 10
    sales += [make_sale(n, category="Jam") for n in trading_days if n < 60]
    sales += [make_sale(45, category="Burst")] * 200 + [make_sale(65, category="Burst")]
    assert get_sorted_rows(
        demand.stockout_periods(
            spark, write_tables(tmp_path, {"ledger_lines": with_line_ids(sales)})
        )
    ) == [
        ("Jam", day(60), day(69), 10, True, 10, 10),
        ("Tea", day(40), day(42), 2, False, 20, 40),
    ]


def till_rows(*rows: dict) -> dict:
    defaults = {
        "source_file": "a.csv",
        "category": "tea",
        "transaction_date": "2024-01-01",
        "selling_price": "2",
    }
    return {
        "till_rows": [
            defaults | {"row_id": n, "transaction_id": str(n)} | row
            for n, row in enumerate(rows, 1)
        ]
    }


def test_imputed_share_deduplicates_sales_across_files(spark, tmp_path):
    duplicate_row = {"source_file": "b.csv", "transaction_id": "1", "quantity": "2"}
    data_dir = write_tables(
        tmp_path, till_rows({"quantity": "2"}, {"quantity": "4"}, {}, duplicate_row)
    )
    assert get_sorted_rows(text_rows.imputed_demand_share(spark, data_dir)) == [
        (day(0), "Tea", 3, 1, 9, 3, 33.333333333)
    ]


def test_imputed_share_matches_units_for_every_alert(spark, sample_dir):
    alerts = get_sorted_rows(
        text_rows.raw_rows_to_demand_alerts(spark, sample_dir),
        "date",
        "category",
        "units",
    )
    daily_demand = get_sorted_rows(
        text_rows.imputed_demand_share(spark, sample_dir),
        "date",
        "category",
        "units_sold",
    )
    assert alerts and set(alerts) <= set(daily_demand)


def test_change_log_records_each_cleaning_step_per_value(spark, tmp_path):
    raw_values = [("1", "2"), ("2", "4"), ("3", "6"), ("100", "200"), (None, None)]
    data_dir = write_tables(
        tmp_path,
        till_rows(
            *({"quantity": units, "total_spent": total} for units, total in raw_values)
        ),
    )
    changes_df = text_rows.cleaning_change_log(spark, data_dir)
    assert get_sorted_rows(changes_df.drop("source_file")) == [
        (4, "quantity", "capped", 100, 4.5),
        (4, "quantity", "rounded", 4.5, 4),
        (4, "total_spent", "rebuilt", 200, 8),
        (5, "quantity", "imputed", None, 2.5),
        (5, "quantity", "rounded", 2.5, 2),
        (5, "total_spent", "rebuilt", None, 4),
    ]
    assert get_sorted_rows(repair.count_capped_values(changes_df)) == [
        ("a.csv", "quantity", 1)
    ]


@pytest.mark.parametrize(
    ("days", "outcome"),
    [(22, ("succeeded", 22, 1, day(0), day(21))), (21, ("failed", *[None] * 4))],
)
def test_refresh_without_cleaning_requires_history_longer_than_warmup(
    spark, tmp_path, days, outcome
):
    status_df = runs.refresh_without_cleaning(
        spark,
        write_tables(
            tmp_path, {"ledger_lines": with_line_ids(make_weekly_sales(days))}
        ),
    )
    assert get_sorted_rows(
        status_df,
        "status",
        "fact_rows",
        "category_count",
        "min_data_date",
        "max_data_date",
    ) == [outcome]


def test_periodic_forecast_has_linear_trend_and_weekly_seasonality_and_beats_mean_baseline(
    spark, tmp_path
):
    sales = [
        sale
        for category_index in range(10)
        for sale in make_weekly_sales(120, f"Category {category_index}")
    ]
    data_dir = write_tables(tmp_path, {"ledger_lines": with_line_ids(sales)})
    forecasts = (
        demand.periodic_seasonal_forecast(spark, data_dir)
        .toPandas()
        .sort_values(["category", "date"])
    )
    means = forecasts.assign(
        mean=forecasts.groupby("category").units.transform(
            lambda units: units.expanding().mean()
        )
    )
    forecasts = forecasts.merge(
        means[["category", "date", "mean"]].rename(columns={"date": "fit_date"})
    )
    for _, fit_forecasts in forecasts.groupby(["category", "fit_date"]):
        weekly_diffs = fit_forecasts.prophet_forecast.diff(7).dropna()
        assert weekly_diffs.max() - weekly_diffs.min() <= 0.0201
    assert (forecasts.units - forecasts.prophet_forecast).abs().sum() < 0.5 * (
        forecasts.units - forecasts["mean"]
    ).abs().sum()
