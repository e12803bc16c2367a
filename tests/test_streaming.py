"""Test that streaming jobs match their batch equivalents regardless of micro-batch boundaries and restarts."""

import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.samples import (
    make_arrow_table,
    get_column_values,
    day,
    lines,
    with_line_ids,
    make_sale,
    make_weekly_sales,
)
from tillcast.operators import star
from tillcast.operators.demand import build_daily_series
from tillcast.plans.forecasting import score_series
from tillcast.queries.demand_sql import (
    DELIVERED_LINES,
    ON_TIME_SERIES,
    SERIES,
    online_forecast_sql,
    usable_lines_sql,
    z_scores_sql,
)
from tillcast.queries.fragments_sql import trim_to_null
from tillcast.sources.store import Store
from tillcast.streaming import demand, scoring, transactions
from tillcast.streaming.landing import mark_deliveries_complete, read_landing
from tillcast.streaming.runner import publish_batch


class StreamHarness:
    """Manage the landing directory and output store for a single streaming job."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "landing"
        self.store = Store(spark, str(folder / "output"))
        self.folder.mkdir()

    def land(self, *tables) -> None:
        for table in tables:
            file_index = len(list(self.folder.iterdir()))
            pq.write_table(table, self.folder / f"{file_index}.parquet")
            os.utime(
                self.folder / f"{file_index}.parquet",
                (0, time.time() - 3600 + file_index),
            )

    def run(self, job):
        return job(
            read_landing(self.spark, str(self.folder), files_per_batch=1), self.store
        )

    def replay(self, data_dir: str, job, close: bool = False):
        """Replay the ledger in three micro-batches split mid-delivery, restarting the job after the first."""
        ledger = pq.read_table(f"{data_dir}/ledger_lines.parquet")
        ledger = ledger.sort_by([("arrived_at", "ascending"), ("line_id", "ascending")])
        arrival_dates = [
            timestamp.date() for timestamp in ledger["arrived_at"].to_pylist()
        ]
        first_split, second_split = (
            next(
                n
                for n in range(start, len(arrival_dates))
                if arrival_dates[n] == arrival_dates[n - 1]
            )
            for start in (500, 1100)
        )
        self.land(ledger[:first_split])
        self.run(job)
        self.land(ledger[first_split:second_split], ledger[second_split:])
        if close:
            mark_deliveries_complete(self.spark, str(self.folder), arrival_dates[-1])
        return self.run(job)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def assert_matches_sql(actual_df, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_deduplicates_by_transaction_id(feed, odd_dir):
    assert_matches_sql(
        feed.replay(odd_dir, transactions.pass_first_arrivals, close=True),
        f"""
        FROM (SELECT * REPLACE ({trim_to_null("transaction_id")} AS transaction_id) FROM ledger_lines)
        QUALIFY transaction_id IS NULL
            OR row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, line_id) = 1
    """,
        odd_dir,
    )


def test_late_sales_are_routed_to_separate_table(feed, odd_dir):
    late_df = feed.replay(odd_dir, transactions.divert_late_sales)
    assert_matches_sql(
        late_df,
        f"SELECT line_id, last_date - date AS days_behind FROM {DELIVERED_LINES} WHERE late",
        odd_dir,
    )


def test_daily_demand_includes_all_late_arriving_lines(feed, odd_dir):
    sql = f"SELECT date, category, units AS units_sold, revenue, avg_price FROM {SERIES} WHERE n_transactions > 0"
    assert_matches_sql(feed.replay(odd_dir, demand.keep_daily_demand), sql, odd_dir)


def test_daily_windows_close_after_grace_period(feed, odd_dir):
    assert_matches_sql(
        feed.replay(odd_dir, demand.append_closed_days),
        f"""
        SELECT date, category, sum(quantity) AS units_sold, count(*) AS n_transactions FROM {usable_lines_sql()}
        WHERE arrived_at < date + 3 AND date + 3 <= (SELECT max(arrived_at) FROM ledger_lines) GROUP BY ALL""",
        odd_dir,
    )


def test_future_dated_sale_does_not_close_windows_early(feed):
    feed.land(
        make_arrow_table(
            "ledger_lines",
            with_line_ids([make_sale(0), make_sale(1), make_sale(400, arrived=3)]),
        )
    )
    assert get_column_values(feed.run(demand.append_closed_days), "date", "date") == [
        day(0)
    ]


def test_streaming_star_schema_matches_batch_result(feed, odd_dir):
    snapshot = feed.replay(odd_dir, demand.keep_star_schema)
    sql_by_table = {
        star.FACTS: f"SELECT date, category, units AS actual_units, week_before AS production_forecast FROM {SERIES}",
        star.KPIS: f"SELECT category, sum(units) AS total_units, count(*) AS total_days FROM {SERIES} GROUP BY ALL",
        star.DATES: f"SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM {SERIES}",
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(snapshot.read(name), sql, odd_dir)


def test_incremental_facts_and_kpis_match_full_recompute(feed, odd_dir):
    snapshot = feed.replay(odd_dir, demand.keep_star_schema)
    assert_matches_sql(
        snapshot.read(star.FACTS),
        f"SELECT date, category, z_score_flag AS any_anomaly FROM {z_scores_sql(SERIES)}",
        odd_dir,
    )
    recomputed_df = star.build_kpis(
        snapshot.read(star.FACTS).selectExpr(
            "*", "double(NULL) AS forecast_error_prophet"
        )
    )
    assert_same_rows(snapshot.read(star.KPIS).drop("last_date"), recomputed_df)


@pytest.mark.parametrize(
    ("job", "table"),
    [(demand.keep_star_schema, star.FACTS), (demand.keep_daily_demand, "daily_demand")],
)
def test_latest_day_batch_needs_no_state_store_or_old_partitions(feed, job, table):
    sales = make_arrow_table("ledger_lines", with_line_ids(make_weekly_sales(80)))
    feed.land(sales[:79])
    feed.run(job)
    # Corrupt the January and February partitions so that any attempt to read them fails.
    for partition_dir in feed.store.current().paths(table, ["202401", "202402"]):
        for part_file in Path(partition_dir).glob("*.parquet"):
            part_file.write_bytes(b"unreadable")
    feed.land(sales[79:])
    feed.run(job)
    assert get_column_values(
        feed.store.current().read(table, ["202403"]), "date", "date"
    ) == [day(n) for n in range(60, 80)]
    assert not Path(feed.store.root, "progress", "state").exists()


def test_scores_each_day_once_using_on_time_lines(feed, odd_dir):
    job = partial(scoring.append_scored_days, refit=False)
    feed.replay(odd_dir, job, close=True)
    assert_matches_sql(
        feed.run(job),
        f"""
        SELECT date, category, units AS units_sold, day_index, online_model_forecast, z_score, anomaly_type
        FROM {online_forecast_sql(z_scores_sql(ON_TIME_SERIES))}""",
        odd_dir,
    )


def test_streaming_refits_match_batch_refits(spark, feed):
    sales = make_weekly_sales(90)
    ledger = make_arrow_table("ledger_lines", with_line_ids(sales))
    feed.land(ledger[:30], ledger[30:])
    mark_deliveries_complete(spark, str(feed.folder), day(90))
    columns = (
        "date",
        "fit_date",
        "refit_triggered",
        "prophet_forecast",
        "isolation_forest_flag",
    )
    batch_df = score_series(build_daily_series(lines(spark, sales)))
    assert_same_rows(
        feed.run(scoring.append_scored_days).select(*columns), batch_df.select(*columns)
    )


@pytest.mark.parametrize("job", [demand.keep_daily_demand, scoring.append_scored_days])
def test_empty_stream_produces_empty_table(feed, job):
    assert feed.run(job).count() == 0


def test_publish_batch_is_idempotent(spark, feed):
    for batch_id in (0, 0, 1):
        publish_batch(
            feed.store,
            lambda draft, batch_df: draft.append("rows", batch_df),
            spark.range(3),
            batch_id,
        )
    assert feed.store.current().read("rows").count() == 6
