"""Test the forecast job, the export, and the scheduled run's validation, retries and timeouts."""

from unittest.mock import Mock

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.samples import lines, make_sale, write_tables
from tillcast.errors import InputError, StageError, ValidationError
from tillcast.operators.demand import daily_totals
from tillcast.plans.export import run_export
from tillcast.plans.forecasting import compute_validated_totals
from tillcast.plans.safeguards import StagePolicy
from tillcast.queries import runs
from tillcast.queries.demand_sql import (
    IS_REFIT,
    SERIES,
    online_forecast_sql,
    z_scores_sql,
)


def test_forecast_job_output_matches_component_results(spark, odd_dir):
    expected = run_sql(
        f"""
        SELECT date, category, units AS actual_units, revenue, n_transactions, online_model_forecast, z_score,
               z_score_flag, day_index, {IS_REFIT} AS refit_triggered
        FROM {online_forecast_sql(z_scores_sql(SERIES))}""",
        odd_dir,
    )
    scored_df = runs.forecast_and_flag_days(spark, odd_dir)
    assert_same_rows(scored_df.select(*expected.column_names), expected)
    for row in scored_df.collect():
        assert (row.prophet_forecast is None) == (row.day_index < 22)
        assert (
            row.any_anomaly
            == (row.z_score_flag or row.isolation_forest_flag)
            == bool(row.anomaly_type)
        )


@pytest.mark.parametrize(
    ("sales", "dropped", "message"),
    [
        ([make_sale()], ["quantity"], "lacks required columns: quantity"),
        (
            [make_sale()],
            ["total_spent", "selling_price", "price_per_unit", "cost_price"],
            "needs total_spent",
        ),
        ([make_sale(total_spent=None)], [], "no line with"),
        ([make_sale(total_spent=1.7e308)] * 2, [], "finite"),
    ],
)
def test_rejects_invalid_model_input(spark, sales, dropped, message):
    with pytest.raises(InputError, match=message):
        compute_validated_totals(lines(spark, sales).drop(*dropped))


def test_lines_without_revenue_are_reported_not_counted_as_zero(spark, caplog):
    assert compute_validated_totals(
        lines(spark, [make_sale(), make_sale(total_spent=None)])
    )[1] == {"used": 1, "bad_revenue": 1}
    assert "no valid revenue" in caplog.text


def test_revenue_is_derived_when_total_spent_column_is_missing(spark):
    assert (
        daily_totals(
            lines(spark, [make_sale(0, 3.0, cost_price=1.0)]).drop("total_spent")
        )
        .first()
        .revenue
        == 30
    )


def test_failed_stage_is_retried_once(spark):
    policy = StagePolicy(wait_seconds=0)
    for error_type in (OSError, InputError, ValidationError):
        assert (
            policy.run(spark, "flaky", Mock(side_effect=[error_type, "done"])) == "done"
        )
    with pytest.raises(StageError, match="flaky"):
        policy.run(spark, "flaky", Mock(side_effect=[OSError, OSError, "too late"]))


def test_stage_timeout_cancels_spark_jobs(spark):
    slow_df = spark.range(10**15).selectExpr("max(hash(id))")
    with pytest.raises(StageError, match="not finished within"):
        StagePolicy(timeout_seconds=0.5, retries=0).run(spark, "slow", slow_df.collect)
    assert spark.range(3).count() == 3
